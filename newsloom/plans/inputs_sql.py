"""DuckDB SQL fragments shared by the query modules."""

FLAGS = "true AS _extract_binary_content, true AS _reduce_whitespace, true AS _run_ml_inference"


def json_object(text: str) -> str:
    """Build SQL that parses ``text`` as a JSON object, yielding null for anything else."""
    parsed = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def json_string(document: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, yielding null for anything else."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def iso_date(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def terms(text: str) -> str:
    tokens = rf"regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{Nd}}]+')"
    return f"list_transform({tokens}, lambda run: lower(run))"


def word_set(text: str) -> str:
    tokens = rf"regexp_extract_all(coalesce({text}, ''), '[^\p{{Z}}\t-\r\x85]+')"
    return f"list_sort(list_distinct({tokens}))"


def signature(words: str) -> str:
    hashes = f"list_transform({words}, lambda word: sha256(word || '_' || i))"
    return f"list_transform(range(10), lambda i: list_min({hashes}))"


def url_parameter(name: str) -> str:
    """Build SQL that extracts the last value of a query parameter from ``request_url``."""
    query_string = r"regexp_extract(request_url, '(?s)\?(.*)', 1)"
    return f"regexp_extract_all('&' || {query_string}, '&{name}=([^&]*)', 1)[-1]"


def messages(table: str) -> str:
    """Build a subquery that parses each message's JSON object as ``value`` (null if malformed)."""
    decoded = f"SELECT *, TRY(decode(msg_value)) AS text FROM {table}"
    return f"(SELECT *, {json_object('text')} AS value FROM ({decoded}))"


def entries(table: str, condition: str = "http_status = 200") -> str:
    """Build a subquery that explodes response article objects into ``entry_no`` and ``entry``."""
    return f"""(
        SELECT * FROM (
            SELECT *, generate_subscripts(elements, 1)::INT - 1 AS entry_no,
                   unnest(elements) AS entry
            FROM (SELECT * EXCLUDE (body),
                         json_extract({json_object("body")}, '$.articles[*]') AS elements
                  FROM {table} WHERE {condition}))
        WHERE json_type(entry) = 'OBJECT')"""


def scored(relation: str, text: str, score_col: str = "sentiment") -> str:
    """Build a subquery adding a sentiment score and matched word count (``<score_col>_words``)."""
    return f"""(
        WITH unscored AS (SELECT *, {text} AS scored_text FROM {relation}),
        tallies AS (
            SELECT scored_text, count(*) AS matched, sum(polarity * 100)::BIGINT AS hundredths
            FROM (SELECT scored_text,
                         unnest(regexp_extract_all(lower(scored_text), '[a-z]+')) AS word
                  FROM (SELECT DISTINCT scored_text FROM unscored))
            JOIN polarity_words USING (word)
            GROUP BY ALL)
        SELECT unscored.* EXCLUDE (scored_text), coalesce(matched, 0)::INT AS {score_col}_words,
               coalesce(hundredths::DOUBLE / (100 * matched), 0) AS {score_col}
        FROM unscored LEFT JOIN tallies USING (scored_text))"""


def sentiment_class(threshold: float | str) -> str:
    return (
        f"CASE WHEN sentiment > {threshold} THEN 'Positive' "
        f"WHEN sentiment < -{threshold} THEN 'Negative' ELSE 'Neutral' END"
    )


def tone_summary(threshold: float) -> str:
    return f"""
        count(*) FILTER (sentiment > {threshold}) AS positive,
        count(*) FILTER (sentiment < -{threshold}) AS negative,
        count(*) FILTER (abs(sentiment) <= {threshold}) AS neutral,
        avg(sentiment) AS mean_sentiment"""


SOURCE_DOMAIN = (
    "CASE WHEN json_exists(entry, '$.source.domain') THEN entry ->> '$.source.domain' "
    "ELSE 'N/A' END"
)

REQUEST_PHRASES = """(
    SELECT DISTINCT request_id,
           lower(unnest(regexp_extract_all(request_url, '"([^"]*)"', 1))) AS phrase
    FROM search_requests)"""

INDEXED_NEWS = f"""(
    SELECT * EXCLUDE (number), CASE WHEN isfinite(number) THEN number END AS sentiment
    FROM (
        SELECT export_id, coalesce(d ->> '$.articleID."$oid"', d ->> 'articleID') AS doc_id,
               d ->> 'source' AS source, d ->> 'title' AS title, d ->> 'content' AS content,
               d ->> 'sentiment_feedback' AS sentiment_feedback,
               TRY_CAST(coalesce(d ->> '$.sentiment."$numberInt"',
                                 d ->> '$.sentiment."$numberDouble"',
                                 (d -> 'sentiment')::VARCHAR) AS DOUBLE) AS number
        FROM (SELECT export_id, {json_object("doc")} AS d FROM news_docs))
    WHERE doc_id IS NOT NULL
    QUALIFY export_id = max(export_id) OVER (PARTITION BY doc_id))"""
