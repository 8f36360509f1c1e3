"""Incrementally maintained counts of news documents by source and sentiment class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stack, struct, try_divide, when

from newsloom.operators.documents import fill_missing_report_groups

GROUP = ["source", "sentiment_feedback"]

# Use decimal sums so that subtracting a replaced document's sentiment loses no precision.
_SUM_TYPE = "decimal(38,18)"

SCHEMA = (
    "source string, sentiment_feedback string, docs bigint, mean_sentiment double, "
    f"newest_export_id bigint, scored bigint, off_scale bigint, sentiment_sum {_SUM_TYPE}"
)


def compute_counts(documents: DataFrame) -> DataFrame:
    """Compute each group's aggregates from its current documents."""
    deltas = fill_missing_report_groups(documents).select(
        *GROUP, "sentiment", "export_id", *_tallies()
    )
    return deltas.groupBy(*GROUP).agg(
        avg("sentiment").alias("mean_sentiment"),
        F.max("export_id").alias("newest_export_id"),
        *_sum_columns(),
    )


def update_counts(
    counts: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Update the aggregates to reflect an upsert of ``incoming`` documents into ``existing``.

    A group is flagged ``unsure`` and must be recomputed with ``compute_counts`` if its latest
    document was removed and no newer one added, or if it has a sentiment outside [-1, 1], which is
    excluded from its sum.
    """
    version = struct("export_id", "sentiment", *GROUP)
    joined = incoming.select("doc_id", version.alias("new")).join(
        existing.select("doc_id", version.alias("old")), "doc_id", "left"
    )
    upserts = joined.filter(
        col("old").isNull() | (col("new.export_id") > col("old.export_id"))
    )
    stacked = stack(lit(2), lit(True), "new", lit(False), "old").alias(
        "enters", "version"
    )
    changes = (
        upserts.select(stacked)
        .filter(col("version").isNotNull())
        .select("enters", "version.*")
    )

    is_addition = col("enters")
    deltas = fill_missing_report_groups(changes).select(
        *GROUP,
        when(is_addition, col("export_id")).alias("newest_export_id"),
        when(~is_addition, col("export_id")).alias("newest_lost"),
        *_tallies(is_addition),
    )
    merged = (
        counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*GROUP)
        .agg(
            F.max("newest_export_id").alias("newest_export_id"),
            F.max("newest_export_id").eqNullSafe(F.max("newest_lost")).alias("unsure"),
            *_sum_columns(),
        )
    )
    return merged.filter(col("docs") > 0).withColumns(
        {
            "mean_sentiment": try_divide(col("sentiment_sum").cast("double"), "scored"),
            "unsure": col("unsure") | (col("off_scale") > 0),
        }
    )


def _tallies(is_addition: Column | None = None) -> list[Column]:
    """Return a document's deltas to its group's totals, negated where ``is_addition`` is false."""
    in_range = F.abs("sentiment") <= 1
    deltas = {
        "docs": lit(1),
        "scored": col("sentiment").isNotNull().cast("int"),
        "off_scale": in_range.eqNullSafe(False).cast("int"),
        "sentiment_sum": when(in_range, col("sentiment")).otherwise(0).cast(_SUM_TYPE),
    }
    is_addition = lit(True) if is_addition is None else is_addition
    return [
        when(is_addition, value).otherwise(-value).alias(name)
        for name, value in deltas.items()
    ]


def _sum_columns() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("docs", "scored", "off_scale", "sentiment_sum")
    ]
