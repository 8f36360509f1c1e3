"""DuckDB SQL equivalents of the exact queries in ``archive``."""

from newsloom.plans.inputs_sql import scored, terms

ARTICLE_PUBLISH_TIMES = r"""
    WITH parts AS (
        SELECT record_id, ingested_at, unnest(regexp_extract(
                   published_date,
                   '^(\d{4}-\d\d-\d\d)(?:(T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                       || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
                   ['day', 'clock', 'sign', 'hours', 'minutes']))
        FROM articles)
    SELECT record_id,
           TRY_CAST(day || clock AS TIMESTAMP)
               - to_minutes(coalesce(60 * TRY_CAST(sign || hours AS INT)
                                     + TRY_CAST(sign || minutes AS INT), 0)) AS published_at,
           floor((epoch_us(ingested_at) - epoch_us(published_at)) / 1e6)::BIGINT AS delay_seconds
    FROM parts
"""

ARTICLE_LATEST_UPSERT = """
    SELECT article_id, record_id, title, content, url, source_domain, deliveries, versions,
           first_ingested_at
    FROM articles
    JOIN (SELECT max(record_id) AS record_id, count(*) AS deliveries,
                 count(DISTINCT [title, content]) AS versions, min(ingested_at) AS first_ingested_at
          FROM articles WHERE article_id IS NOT NULL GROUP BY article_id) USING (record_id)
"""

ARTICLE_REVISIONS = f"""
    SELECT record_id, article_id, lag(record_id) OVER history AS previous_record_id,
           title IS DISTINCT FROM lag(title) OVER history AS title_changed,
           content IS DISTINCT FROM lag(content) OVER history AS content_changed,
           sentiment - lag(sentiment) OVER history AS sentiment_shift
    FROM {scored("articles", "content")} WHERE article_id IS NOT NULL
    WINDOW history AS (PARTITION BY article_id ORDER BY record_id)
    QUALIFY previous_record_id IS NOT NULL AND (title_changed OR content_changed)
"""

TRENDING_TITLE_TERMS = f"""
    WITH days AS (SELECT ingested_at::DATE AS day, count(*) AS total FROM articles GROUP BY ALL),
    counts AS (
        SELECT day, term, count(*) AS records
        FROM (SELECT ingested_at::DATE AS day, unnest(list_distinct({terms("title")})) AS term
              FROM articles)
        GROUP BY ALL),
    compared AS (
        SELECT now.*, total * (1 + (SELECT coalesce(sum(records), 0) FROM counts past
                                    WHERE past.term = now.term
                                      AND now.day - past.day BETWEEN 1 AND 7))
                      / (1 + (SELECT sum(total) FROM days past
                              WHERE now.day - past.day BETWEEN 1 AND 7)) AS expected
        FROM counts now JOIN days USING (day) WHERE records >= 3)
    SELECT day AS ingest_day,
           (row_number() OVER (PARTITION BY day ORDER BY round(surprise, 9) DESC, term))::INT
               AS place,
           term, records, expected, surprise
    FROM (SELECT *, (records - expected) / sqrt(expected) AS surprise FROM compared)
    WHERE surprise > 0 QUALIFY place <= 10
"""
