"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries in sorted order, excluding those that Spark treats as hidden."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Jobs list their output on every batch, so fetch all paths from the JVM in a single call.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (entry.rpartition("/")[2] for entry in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def make_session_folder(spark: SparkSession, folder: str) -> None:
    """Create a temporary folder that is deleted on application exit. It must not already exist."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def remove_session_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder created by ``make_session_folder``. Other paths are ignored."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)


def commit_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a fully written staging folder to its final path, making it visible to readers."""
    file_system, source = _resolve_path(spark, staging_path)
    _, destination = _resolve_path(spark, target_path)
    if file_system.exists(destination):
        raise FileExistsError(target_path)
    if not file_system.rename(source, destination):
        raise OSError(f"could not rename {staging_path} to {target_path}")


def _resolve_path(spark: SparkSession, location: str):
    path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
