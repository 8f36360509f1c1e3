"""Parse saved search filters, match them to archived articles and summarize their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from newsloom.functions.dates import iso_date
from newsloom.functions.text import extract_quoted_phrases
from newsloom.functions.urls import get_query_parameter
from newsloom.operators import responses as answers
from newsloom.operators.history import id_block, with_preceding_aggregates
from newsloom.operators.pairs import bucket_pairs
from newsloom.operators.phrases import PhraseFinder
from newsloom.operators.skew import join_in_one_pass, lookup_join
from newsloom.storage.scratch import materialize


def request_conditions(requests: DataFrame) -> DataFrame:
    """Parse each request's URL into typed filter columns. The API key is never read."""

    def get_param(name: str) -> Column:
        return get_query_parameter("request_url", name)

    return requests.withColumns(
        {
            "q": get_param("q"),
            "phrases": extract_quoted_phrases(get_param("q")),
            "category": get_param("category"),
            "topic": get_param("topic"),
            "source_group": get_param("sourceGroup"),
            "lang": get_param("language"),
            "from_date": iso_date(get_param("from")),
            "to_date": iso_date(get_param("to")),
            "show_reprints": ~get_param("showReprints").eqNullSafe("false"),
        }
    )


def with_first_request(requests: DataFrame) -> DataFrame:
    """Add ``first_request_id``, the lowest id with the same URL, to identify duplicate requests."""
    first_ids = requests.groupBy("request_url").agg(
        F.min("request_id").alias("first_request_id")
    )
    return lookup_join(requests, first_ids, ["request_url"], "request_id")


def request_phrases(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct lowercased phrase quoted anywhere in its URL."""
    phrases = transform(
        extract_quoted_phrases("request_url"), lambda phrase: lower(phrase)
    )
    return requests.select(
        "request_id", explode(array_distinct(phrases)).alias("phrase")
    )


def match_articles(
    requests: DataFrame, articles: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return one row per request and archived record that satisfies all of its filters.

    Each request gets blocking keys (``anchor``), one of which every match must share: its phrases,
    falling back to its first word, its category or its topic. An equi-join on the blocking key
    produces candidate pairs, and the remaining filters are applied to those pairs.
    """
    queries = _with_blocking_keys(requests)
    finder = PhraseFinder(
        queries.select(explode(concat("any_of", "all_of")).alias("phrase"))
    )
    text = lower(concat_ws(" ", "title", "description", "content"))
    source_groups = outlets.select("source_domain", "source_group")
    records = finder.search(articles, "record_id", found=text)
    records = join_in_one_pass(records, source_groups, ["source_domain"], "left")
    join_keys = concat(
        _blocking_keys("q", col("found")),
        _blocking_keys("category", array("category")),
        _blocking_keys("topic", coalesce(array_distinct("topics"), array())),
        array(lit("")),
    )
    keyed_records = records.select(
        "record_id",
        "article_id",
        explode(join_keys).alias("anchor"),
        struct(
            "found",
            "lang",
            "category",
            "topics",
            "source_group",
            "reprint",
            iso_date(substring("published_date", 1, 10)).alias("day"),
        ).alias("record"),
    )
    return (
        join_in_one_pass(keyed_records, queries, ["anchor"])
        .filter(_meets_conditions(col("record")))
        .select("request_id", "record_id", "article_id")
    )


def running_totals(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count responses, failures and articles per request, with a running article total per job."""
    counts = (
        answers.with_entry_list(responses)
        .groupBy("request_id")
        .agg(
            count("*").alias("responses"),
            count_if(~answers.is_successful()).alias("failed"),
            F.sum(answers.entry_count()).alias("articles"),
        )
    )
    stats = requests.select("request_id", "job_name").join(counts, "request_id", "left")
    stats = materialize(stats.fillna(0, ["responses", "failed", "articles"]), "yields")
    article_count = col("articles")
    cumulative = with_preceding_aggregates(
        stats,
        ["job_name"],
        ["request_id"],
        id_block("request_id"),
        before=(F.sum, article_count),
    )
    running_total = coalesce(col("before") + article_count, article_count)
    return cumulative.select(*stats.columns, running_total.alias("running_total"))


def request_overlaps(responses: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of results for each pair of requests that share an article."""
    request_articles = materialize(
        answers.entries(responses)
        .select("request_id", col("entry")["articleId"].alias("article_id"))
        .filter(col("article_id").isNotNull())
        .distinct(),
        "request-articles",
    )
    overlap = (
        bucket_pairs(request_articles, ["article_id"], "request_id")
        .groupBy(
            col("a.request_id").alias("request_a"),
            col("b.request_id").alias("request_b"),
        )
        .agg(count("*").alias("shared"))
    )
    sizes = request_articles.groupBy("request_id").count()
    for side in "ab":
        overlap = overlap.join(
            sizes.toDF(f"request_{side}", f"articles_{side}"), f"request_{side}"
        )
    union_size = col("articles_a") + col("articles_b") - col("shared")
    return overlap.select(
        "request_a",
        "request_b",
        "articles_a",
        "articles_b",
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def _with_blocking_keys(requests: DataFrame) -> DataFrame:
    words = array_remove(split(lower(coalesce("q", lit(""))), " "), "")
    conditions = request_conditions(requests).withColumns(
        {
            "any_of": array_distinct(
                transform("phrases", lambda phrase: lower(phrase))
            ),
            "all_of": when(size("phrases") == 0, words).otherwise(array()),
        }
    )
    join_keys = (
        when(size("any_of") > 0, _blocking_keys("q", col("any_of")))
        .when(size("all_of") > 0, _blocking_keys("q", F.slice("all_of", 1, 1)))
        .when(
            col("category").isNotNull(), _blocking_keys("category", array("category"))
        )
        .when(col("topic").isNotNull(), _blocking_keys("topic", array("topic")))
        .otherwise(array(lit("")))
    )
    return conditions.withColumn("anchor", explode(join_keys)).drop(
        "request_url", "q", "phrases"
    )


def _blocking_keys(prefix: str, values: Column) -> Column:
    return transform(
        array_compact(values), lambda value: concat(lit(f"{prefix}="), value)
    )


def _meets_conditions(record: Column) -> Column:
    def check_if_set(name: str, predicate: Column) -> Column:
        return col(name).isNull() | predicate

    # Avoid duplicates: a record with several of a request's phrases matches only on the first.
    first_phrase = get(
        _blocking_keys("q", array_intersect("any_of", record["found"])), 0
    )
    return (
        check_if_set("from_date", record["day"] >= col("from_date"))
        & check_if_set("to_date", record["day"] <= col("to_date"))
        & check_if_set("lang", record["lang"] == col("lang"))
        & check_if_set("category", record["category"] == col("category"))
        & check_if_set("topic", array_contains(record["topics"], col("topic")))
        & check_if_set("source_group", record["source_group"] == col("source_group"))
        & (col("show_reprints") | ~record["reprint"].eqNullSafe(True))
        & ((size("any_of") == 0) | (col("anchor") == first_phrase))
        & (size(array_except("all_of", record["found"])) == 0)
    )
