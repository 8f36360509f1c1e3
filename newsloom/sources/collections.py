"""Interchangeable document collections backed by a document store or a folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.storage import files
from newsloom.storage.batch_folder import BatchFolder


@dataclass(frozen=True)
class FolderCollection:
    """A collection stored under ``<root>/<database>/<name>``, with exactly-once batch writes."""

    root: str
    database: str
    name: str
    format: str = "json"

    def insert(self, documents: DataFrame, label: str) -> None:
        self.folder(documents.schema).append(documents, label)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read all documents, inferring the schema if none is given."""
        if schema is None and files.list_names(spark, self._path):
            return spark.read.load(self._path, self.format, recursiveFileLookup=True)
        return self.folder(schema or "_id string").read(spark)

    def folder(self, schema: StructType | str) -> BatchFolder:
        return BatchFolder(self._path, schema, self.format)

    @property
    def _path(self) -> str:
        return f"{self.root}/{self.database}/{self.name}"


@dataclass(frozen=True)
class ConnectorCollection:
    """A collection accessed through a Spark connector such as ``mongodb``.

    ``options`` holds the connection settings. Documents have a deterministic ``_id``, so replaying
    a batch is idempotent if the store upserts on that key.
    """

    format: str
    database: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def insert(self, documents: DataFrame, label: str) -> None:
        documents.write.format(self.format).mode("append").options(
            **self._address()
        ).save()

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read all documents, letting the connector infer the schema if none is given."""
        return spark.read.options(**self._address()).load(
            format=self.format, schema=schema
        )

    def _address(self) -> dict[str, str]:
        return {"database": self.database, "collection": self.name, **self.options}


Collection = FolderCollection | ConnectorCollection


def open_collection(namespace: str, options: Mapping[str, str]) -> Collection:
    """Open the collection ``database.name``.

    The collection is file-backed if the ``path`` option is set, and connector-backed otherwise.
    The ``format`` option specifies the file format or the connector.
    """
    database, _, name = namespace.partition(".")
    if not database or not name:
        raise ValueError(f"expected database.name, not {namespace!r}")
    if "path" in options:
        return FolderCollection(
            options["path"], database, name, options.get("format", "json")
        )
    if "format" not in options:
        raise ValueError("a collection needs the option 'path' or 'format'")
    connector_options = {
        key: value for key, value in options.items() if key != "format"
    }
    return ConnectorCollection(options["format"], database, name, connector_options)
