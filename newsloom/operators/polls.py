"""Track headlines across successive polls and check whether their pages were fetched on time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    stack,
    struct,
    transform,
    upper,
    when,
)

from newsloom.functions.dates import period_number, seconds_between
from newsloom.operators.history import assign_range_blocks, with_preceding_aggregates
from newsloom.operators.responses import entries, with_entry_list
from newsloom.operators.skew import Aggregate
from newsloom.storage.scratch import materialize

FETCH_DEADLINE_SECONDS = 600


def headline_lifetimes(polls: DataFrame) -> DataFrame:
    """Compute poll count, first and last seen times, best rank and streaks per country and URL.

    Only successful polls count. ``spells`` is the number of streaks; a new streak starts when the
    URL was absent from the previous poll.
    """
    successful = with_entry_list(polls).filter(col("entries").isNotNull())
    urls = transform("entries", lambda entry: entry["url"])
    poll_urls = materialize(
        successful.select("country", "polled_at", "poll_id", urls.alias("urls")), "urls"
    )
    snapshot = struct("polled_at", "poll_id", "urls")
    with_previous = _with_earlier_polls(poll_urls, previous=(F.max, snapshot))
    url = col("url")
    return (
        with_previous.withColumn("url", explode(array_distinct(array_compact("urls"))))
        .groupBy("country", "url")
        .agg(
            count("*").alias("polls"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.min(array_position("urls", url) - 1).cast("int").alias("best_place"),
            count_if(~array_contains("previous.urls", url).eqNullSafe(True)).alias(
                "spells"
            ),
        )
    )


def country_propagation(polls: DataFrame) -> DataFrame:
    """Compute the headline count and mean delay for each origin and follower country.

    The origin is the country where a headline appeared first. Ties go to the lower poll id.
    """
    arrivals = (
        entries(polls)
        .groupBy(col("entry")["url"].alias("url"), upper("country").alias("follower"))
        .agg(F.min(struct("polled_at", "poll_id")).alias("arrival"))
        .filter(col("url").isNotNull())
    )
    # Each window partition has at most one row per country.
    first_arrival = F.min(struct("arrival", "follower")).over(Window.partitionBy("url"))
    delay = seconds_between(col("first.arrival.polled_at"), col("arrival.polled_at"))
    return (
        arrivals.withColumn("first", first_arrival)
        .filter(col("follower") != col("first.follower"))
        .groupBy(col("first.follower").alias("origin"), "follower")
        .agg(
            count("*").alias("headlines"),
            (F.sum(delay).cast("double") / count("*")).alias("mean_delay_seconds"),
        )
    )


def outages(polls: DataFrame) -> DataFrame:
    """Return each run of consecutive failed polls per country, with its start, length and recovery.

    Grouping by the previous successful poll puts a run's failures in the same group as the success
    that ends it. ``recovered_at`` is null for an ongoing outage.
    """
    sort_key = struct("polled_at", "poll_id")
    is_success = col("is_good")
    statuses = with_entry_list(polls).select(
        upper("country").alias("country"),
        "polled_at",
        "poll_id",
        col("entries").isNotNull().alias("is_good"),
    )
    last_success = (F.max, when(is_success, sort_key))
    with_last_success = _with_earlier_polls(
        materialize(statuses, "polls"), since=last_success
    )
    runs = with_last_success.groupBy("country", "since").agg(
        F.min(sort_key)["poll_id"].alias("first_poll_id"),
        F.min("polled_at").alias("started_at"),
        count_if(~is_success).alias("failed_polls"),
        F.max(when(is_success, col("polled_at"))).alias("recovered_at"),
    )
    return runs.filter(col("failed_polls") > 0).drop("since")


def deadline_bucket(timestamp: Column, deadline_seconds: int) -> Column:
    """Bucket timestamps by the deadline length, so any match is in the same or the next bucket."""
    return period_number(timestamp, deadline_seconds)


def fetches_within_deadline(
    poll_entries: DataFrame,
    fetches: DataFrame,
    deadline_seconds: int = FETCH_DEADLINE_SECONDS,
) -> DataFrame:
    """For each poll entry, count the fetches of its URL within the deadline and return the first.

    This avoids a range join, which would be quadratic for a frequently polled URL. Each entry emits
    a marker at the start of its interval and one at the end, in the next time bucket. Within a URL
    and bucket, the start marker counts the fetches after it and the end marker those before it.
    Events are sorted in one-second blocks, so a hot URL is spread over many tasks. ``fetches``
    must be deduplicated.
    """
    backwards, forwards = lit(-1), lit(1)
    deadline = col("polled_at") + expr(f"INTERVAL '{deadline_seconds}' SECOND")
    bounds = stack(lit(2), "polled_at", backwards, deadline, forwards).alias(
        "at", "direction"
    )
    events = fetches.select(
        "url",
        col("fetched_at").alias("at"),
        explode(array(backwards, forwards)).alias("direction"),
        struct("fetched_at", "fetch_id", "http_status").alias("fetch"),
    ).unionByName(
        poll_entries.select("poll_id", "entry_no", "url", bounds),
        allowMissingColumns=True,
    )

    epoch_seconds = seconds_between(
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col("at")
    )
    is_marker = col("fetch").isNull()
    bucketed = events.withColumns(
        {
            "period": deadline_bucket(col("at"), deadline_seconds),
            "position": col("direction") * epoch_seconds,
            "is_marker": is_marker,
        }
    )
    running_counts = with_preceding_aggregates(
        bucketed,
        ["url", "period", "direction"],
        ["position", "is_marker"],
        floor("position").cast("long"),
        count=(F.sum, (~is_marker).cast("long")),
        first=(F.min, col("fetch")),
    )
    return (
        running_counts.filter("is_marker")
        .groupBy("poll_id", "entry_no", "url")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("fetches"),
            F.min("first").alias("first"),
        )
        .withColumns(
            {
                "fetch_id": col("first.fetch_id"),
                "fetch_status": col("first.http_status"),
            }
        )
        .drop("first")
    )


def _with_earlier_polls(
    polls: DataFrame, **aggregates: tuple[Aggregate, Column]
) -> DataFrame:
    """Add aggregates over a country's earlier polls, using blocks to avoid a single-task sort."""
    order_by = ["polled_at", "poll_id"]
    blocks = materialize(
        assign_range_blocks(polls, ["country", *order_by]), "poll-blocks"
    )
    return with_preceding_aggregates(
        blocks, ["country"], order_by, col("block"), **aggregates
    )
