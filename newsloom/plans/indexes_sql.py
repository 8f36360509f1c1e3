"""DuckDB SQL equivalents of the exact ``indexes`` queries."""

from newsloom.plans.inputs_sql import (
    FLAGS,
    INDEXED_NEWS,
    REQUEST_PHRASES,
    iso_date,
    json_object,
    json_string,
    url_parameter,
    terms,
)

_OID = '"$oid"'


def _with_doc_id(table: str) -> str:
    doc_id = (
        f"coalesce({json_string('d', '$._id')}, {json_string('d', f'$._id.{_OID}')})"
    )
    return f"""(
        SELECT *, {doc_id} AS doc_id FROM (SELECT *, {json_object("doc")} AS d FROM {table})
        WHERE doc_id IS NOT NULL)"""


def _date_text(value: str) -> str:
    timestamp = (
        f"""epoch_ms(TRY_CAST(({value}) ->> '$."$date"."$numberLong"' AS BIGINT))"""
    )
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def _integer(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^[+-]?\d+$') AS INT)"


def _normalised_field(key: str) -> str:
    normalised = (
        rf"trim(regexp_replace(payload ->> '{key}', '[ \t-\r]+', ' ', 'g'), ' ')"
    )
    should_normalise = "(payload -> '_reduce_whitespace')::VARCHAR = 'true'"
    return f"CASE WHEN {should_normalise} THEN {normalised} ELSE payload ->> '{key}' END AS {key}"


COLLECTION_MIRROR_SYNC = f"""
    SELECT doc_id, 'demo' AS index_name, max(export_id) AS export_id,
           arg_max(doc, export_id) AS doc, count(*) AS writes
    FROM {_with_doc_id("film_docs")} GROUP BY doc_id
"""

_RUNTIME = """coalesce(d ->> '$.runtime."$numberInt"', (d -> 'runtime')::VARCHAR)"""

FILM_INDEX_LOAD = f"""
    SELECT doc_id, 'demo' AS index_name, {json_string("d", "$.title")} AS title,
           CASE WHEN NOT json_exists(d, '$.writers') THEN []
                WHEN json_type(d, '$.writers') = 'ARRAY' THEN d ->> '$.writers[*]' END AS author,
           coalesce({json_string("d", "$.released")}, {_date_text("d -> 'released'")})
               AS release_date,
           {_integer(_RUNTIME)} AS runtime,
           CASE WHEN json_type(d, '$.genres') = 'ARRAY' THEN d ->> '$.genres[*]' END AS genres,
           {json_string("d", "$.plot")} AS plot, {json_string("d", "$.fullplot")} AS fullplot,
           {FLAGS}
    FROM {_with_doc_id("film_docs")}
    QUALIFY export_id = max(export_id) OVER (PARTITION BY doc_id)
"""

NEWS_INDEX_LOAD = f"""
    SELECT doc_id, 'news' AS index_name, doc_id AS article_id, source, title, content,
           sentiment_feedback, sentiment, {FLAGS}
    FROM {INDEXED_NEWS}
"""

_VALID_PAIRS = f"""(
    WITH lines AS (
        SELECT batch_id, line_no, {json_object("line_text")} AS line
        FROM (SELECT DISTINCT * FROM bulk_lines))
    SELECT a.batch_id, a.line_no, {json_string("a.line", "$.index._index")} AS index_name,
           {json_string("a.line", "$.index._id")} AS doc_id, p.line AS payload
    FROM lines a JOIN lines p ON p.batch_id = a.batch_id AND p.line_no = a.line_no + 1
    WHERE a.line_no % 2 <> 0
      AND index_name IS NOT NULL AND doc_id IS NOT NULL AND payload IS NOT NULL)"""

_APPLIED_PAIRS = f"""(
    SELECT * FROM {_VALID_PAIRS}
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id
                               ORDER BY batch_id DESC, line_no DESC) = 1)"""

BULK_REQUEST_REPORT = f"""
    WITH writes AS (
        SELECT batch_id, line_no,
               row_number() OVER (PARTITION BY index_name, doc_id ORDER BY batch_id, line_no) AS nth
        FROM {_VALID_PAIRS})
    SELECT batch_id, count(*) FILTER (nth = 1) AS created, count(*) FILTER (nth > 1) AS updated,
           count(*) FILTER (nth IS NULL) AS failed
    FROM (SELECT DISTINCT batch_id, line_no - 1 + line_no % 2 AS line_no FROM bulk_lines)
    LEFT JOIN writes USING (batch_id, line_no)
    GROUP BY batch_id
"""

BOOK_BULK_INDEX_LOAD = f"""
    SELECT index_name, doc_id, {_normalised_field("name")}, {_normalised_field("author")},
           {iso_date("payload ->> 'release_date'")} AS release_date,
           {_integer("(payload -> 'page_count')::VARCHAR")} AS page_count
    FROM {_APPLIED_PAIRS}
"""

BOOK_INDEX_SEARCH = f"""
    SELECT doc_id, count(*)::INT AS hits, list_sort(list(DISTINCT key)) AS matched_fields
    FROM (SELECT doc_id, field.key, unnest({terms("field.value ->> '$'")}) AS term
          FROM {_APPLIED_PAIRS}, json_each(payload) AS field
          WHERE index_name = 'books' AND field.type = 'VARCHAR')
    WHERE term = 'snow' GROUP BY doc_id
"""

EXTENDED_JSON_NORMALISE = f"""
    WITH documents AS (
        SELECT 'films' AS collection, export_id, {json_object("doc")} AS d FROM film_docs
        UNION ALL
        SELECT 'news', export_id, {json_object("doc")} FROM news_docs),
    kinds AS (
        SELECT collection, export_id, field.key AS field_name, field.value AS v,
               CASE WHEN list_contains(json_keys(v), '$oid') THEN 'oid'
                    WHEN list_contains(json_keys(v), '$date') THEN 'date'
                    WHEN list_contains(json_keys(v), '$numberInt') THEN 'int'
                    WHEN list_contains(json_keys(v), '$numberDouble') THEN 'double'
                    WHEN field.type = 'VARCHAR' THEN 'string'
                    WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN field.type = 'NULL' THEN 'null'
                    ELSE 'other' END AS kind
        FROM documents, json_each(d) AS field)
    SELECT collection, export_id, field_name, kind,
           CASE kind WHEN 'oid' THEN {json_string("v", f"$.{_OID}")}
                     WHEN 'date' THEN {_date_text("v")}
                     WHEN 'string' THEN v ->> '$' END AS text_value,
           CASE kind WHEN 'int' THEN TRY_CAST(regexp_extract(v ->> '$."$numberInt"',
                                                             '^[+-]?[0-9]+$') AS DOUBLE)
                     WHEN 'double' THEN TRY_CAST(v ->> '$."$numberDouble"' AS DOUBLE)
                     WHEN 'number' THEN v::DOUBLE END AS number_value,
           CASE kind WHEN 'other' THEN v::VARCHAR END AS json_value
    FROM kinds
"""

COLLECTION_CHANGE_FEED = f"""
    SELECT export_id, doc_id,
           CASE WHEN row_number() OVER history = 1 THEN 'insert' ELSE 'update' END AS change_type,
           (row_number() OVER history)::INT AS version_no,
           lag(export_id) OVER history AS previous_export_id
    FROM (SELECT * FROM {_with_doc_id("news_docs")}
          QUALIFY doc IS DISTINCT FROM lag(doc) OVER (PARTITION BY doc_id ORDER BY export_id))
    WINDOW history AS (PARTITION BY doc_id ORDER BY export_id)
"""

_GROUPED_NEWS = f"""(
    SELECT coalesce(source, 'N/A') AS outlet, coalesce(sentiment_feedback, 'Unscored') AS class,
           sentiment, export_id
    FROM {INDEXED_NEWS})"""

NEWS_INDEX_DASHBOARD = f"""
    SELECT ['source_class', 'source', 'class', 'total'][grouping(outlet, class) + 1] AS grain,
           coalesce(outlet, '*') AS source, coalesce(class, '*') AS sentiment_feedback,
           count(*) AS docs, count(sentiment) AS scored, avg(sentiment) AS mean_sentiment,
           min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment
    FROM {_GROUPED_NEWS} GROUP BY CUBE (outlet, class) HAVING count(*) > 0
"""

STREAM_INDEX_LIVE_COUNTS = f"""
    SELECT outlet AS source, class AS sentiment_feedback, count(*) AS docs,
           avg(sentiment) AS mean_sentiment, max(export_id) AS newest_export_id
    FROM {_GROUPED_NEWS} GROUP BY ALL
"""

NEWS_INVERTED_INDEX = f"""
    WITH fields AS (
        SELECT doc_id, unnest(['title', 'content']) AS field_name,
               unnest([{terms("title")}, {terms("content")}]) AS terms
        FROM {INDEXED_NEWS})
    SELECT term, field_name, doc_id, count(*)::INT AS term_count,
           list(place ORDER BY place) AS positions,
           count(*) OVER (PARTITION BY term, field_name) AS doc_count
    FROM (SELECT doc_id, field_name, unnest(terms) AS term,
                 generate_subscripts(terms, 1)::INT - 1 AS place
          FROM fields)
    GROUP BY term, field_name, doc_id
"""

NEWS_RANKED_SEARCH = f"""
    WITH texts AS (
        SELECT doc_id, terms, len(terms) / avg(len(terms)) OVER () AS relative_length,
               count(*) OVER () AS total
        FROM (SELECT doc_id, {terms("title")} || {terms("content")} AS terms FROM {INDEXED_NEWS})),
    uses AS (
        SELECT doc_id, term, relative_length, total, count(*) AS f,
               count(*) OVER (PARTITION BY term) AS n
        FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM texts)
        GROUP BY doc_id, term, relative_length, total),
    scores AS (
        SELECT request_id, doc_id,
               sum(ln(1 + (total - n + 0.5) / (n + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
        FROM (SELECT DISTINCT request_id, unnest({terms(url_parameter("q"))}) AS term
              FROM search_requests)
        JOIN uses USING (term) WHERE term <> 'or' GROUP BY ALL)
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id))::INT
               AS place,
           doc_id, score
    FROM scores QUALIFY place <= 10
"""

NEWS_PHRASE_LOOKUP = f"""
    WITH phrases AS (SELECT DISTINCT phrase, {terms("phrase")} AS wanted FROM {REQUEST_PHRASES}),
    fields AS (
        SELECT doc_id, unnest(['title', 'content']) AS field_name,
               unnest([{terms("title")}, {terms("content")}]) AS terms
        FROM {INDEXED_NEWS}),
    places AS (
        SELECT *, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM fields)
    SELECT phrase, doc_id, field_name, count(*) AS occurrences,
           min(place - 1)::INT AS first_position
    FROM places JOIN phrases ON term = wanted[1]
    WHERE terms[place : place + len(wanted) - 1] = wanted
    GROUP BY ALL
"""

NEWS_SEARCH_FACETS = f"""
    WITH phrases AS (
        SELECT DISTINCT phrase, ' ' || array_to_string({terms("phrase")}, ' ') || ' ' AS run
        FROM {REQUEST_PHRASES} WHERE len({terms("phrase")}) > 0),
    texts AS (
        SELECT source, coalesce(sentiment_feedback, 'Unscored') AS class,
               ' ' || array_to_string({terms("title")}, ' ') || ' ' AS title_run,
               ' ' || array_to_string({terms("content")}, ' ') || ' ' AS content_run
        FROM {INDEXED_NEWS})
    SELECT phrase, class AS sentiment_feedback, count(*) AS docs,
           count(*) FILTER (contains(title_run, run)) AS title_docs,
           count(DISTINCT source) AS sources
    FROM phrases JOIN texts ON contains(title_run, run) OR contains(content_run, run)
    GROUP BY ALL
"""
