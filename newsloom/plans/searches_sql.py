"""DuckDB SQL equivalents of the exact queries in ``searches``."""

from newsloom.plans.inputs_sql import (
    SOURCE_DOMAIN,
    entries,
    iso_date,
    json_object,
    url_parameter,
    scored,
    sentiment_class,
)

_ARTICLE_FIELDS = """
    entry ->> 'articleId' AS article_id, entry ->> 'title' AS title,
    entry ->> 'description' AS description, entry ->> 'content' AS content,
    entry ->> 'pubDate' AS published_date, entry ->> 'url' AS url"""

TOPIC_SEARCH_INGEST = f"""
    SELECT response_id, entry_no, {_ARTICLE_FIELDS}, {SOURCE_DOMAIN} AS source_domain
    FROM {entries("search_responses")} JOIN search_requests USING (request_id)
    WHERE job_name = 'topic' AND list_has_all(json_keys(entry), ['title', 'url'])
"""

WEEKLY_SEARCH_FANOUT = f"""
    SELECT unnest(['sampling', 'hashing']) AS topic, response_id, entry_no, {_ARTICLE_FIELDS}
    FROM {entries("search_responses", "true")} JOIN search_requests USING (request_id)
    WHERE job_name = 'weekly'
      AND list_has_all(json_keys(entry),
                       ['articleId', 'title', 'description', 'content', 'pubDate', 'url'])
"""

_LATEST_DELIVERIES = f"""(
    SELECT entry ->> 'articleId' AS doc_id, {SOURCE_DOMAIN} AS source, entry ->> 'title' AS title,
           coalesce(entry ->> 'content', 'No Content') AS content,
           count(*) OVER (PARTITION BY doc_id) AS deliveries
    FROM {entries("search_responses")}
    WHERE doc_id IS NOT NULL AND list_has_all(json_keys(entry), ['title', 'url'])
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY response_id DESC, entry_no DESC) = 1)"""

SEARCH_TO_INDEX_END_TO_END = f"""
    SELECT doc_id, source, title, content, sentiment,
           {sentiment_class(0.5)} AS sentiment_feedback, deliveries
    FROM {scored(_LATEST_DELIVERIES, "content")}
"""

REQUEST_URL_PARAMETERS = f"""
    SELECT request_id, {url_parameter("q")} AS q,
           regexp_extract_all(coalesce(q, ''), '"([^"]*)"', 1) AS phrases,
           {url_parameter("category")} AS category, {url_parameter("topic")} AS topic,
           {url_parameter("sourceGroup")} AS source_group, {url_parameter("language")} AS lang,
           {iso_date(url_parameter("from"))} AS from_date, {iso_date(url_parameter("to"))} AS to_date,
           {url_parameter("showReprints")} IS DISTINCT FROM 'false' AS show_reprints,
           min(request_id) OVER (PARTITION BY request_url) AS first_request_id
    FROM search_requests
"""

REQUEST_ARTICLE_MATCH = f"""
    WITH a AS (
        SELECT *, lower(concat_ws(' ', title, description, content)) AS text,
               {iso_date("left(published_date, 10)")} AS day
        FROM articles LEFT JOIN outlets USING (source_domain))
    SELECT r.request_id, a.record_id, a.article_id
    FROM ({REQUEST_URL_PARAMETERS}) r
    JOIN a
      ON (r.from_date IS NULL OR a.day >= r.from_date)
     AND (r.to_date IS NULL OR a.day <= r.to_date)
     AND (r.lang IS NULL OR a.lang = r.lang)
     AND (r.category IS NULL OR a.category = r.category)
     AND (r.topic IS NULL OR list_contains(a.topics, r.topic))
     AND (r.source_group IS NULL OR a.source_group = r.source_group)
     AND (r.show_reprints OR a.reprint IS NOT TRUE)
     AND CASE WHEN r.q IS NULL THEN true
              WHEN len(r.phrases) > 0
              THEN list_bool_or(list_transform(r.phrases, lambda p: contains(a.text, lower(p))))
              ELSE list_bool_and(list_transform(string_split(lower(r.q), ' '),
                                                lambda w: contains(a.text, w))) END
"""

REQUEST_RUNNING_TOTALS = f"""
    WITH answered AS (
        SELECT request_id, count(*) AS n, count(*) FILTER (http_status IS DISTINCT FROM 200) AS bad
        FROM search_responses GROUP BY ALL),
    found AS (SELECT request_id, count(*) AS n FROM {entries("search_responses")} GROUP BY ALL)
    SELECT request_id, job_name, coalesce(answered.n, 0) AS responses, coalesce(bad, 0) AS failed,
           coalesce(found.n, 0) AS articles,
           (sum(coalesce(found.n, 0)) OVER (PARTITION BY job_name ORDER BY request_id))::BIGINT
               AS running_total
    FROM search_requests LEFT JOIN answered USING (request_id) LEFT JOIN found USING (request_id)
"""

REQUEST_OVERLAP = f"""
    WITH brought AS (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS n
        FROM (SELECT DISTINCT request_id, entry ->> 'articleId' AS article_id
              FROM {entries("search_responses")} WHERE article_id IS NOT NULL))
    SELECT a.request_id AS request_a, b.request_id AS request_b, a.n AS articles_a,
           b.n AS articles_b, count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM brought a JOIN brought b ON a.article_id = b.article_id AND a.request_id < b.request_id
    GROUP BY a.request_id, b.request_id, a.n, b.n
"""

FAILED_RESPONSE_REPORT = f"""
    WITH answers AS (
        SELECT 'search' AS feed, request_id::VARCHAR AS subject, fetched_at AS moment, http_status,
               {json_object("body")} AS answer
        FROM search_responses
        UNION ALL
        SELECT 'headlines', upper(country), polled_at, http_status, {json_object("body")}
        FROM headline_polls),
    judged AS (
        SELECT *, count(*) OVER (PARTITION BY feed, subject) AS total,
               CASE WHEN http_status IS NULL THEN 'no_answer'
                    WHEN http_status <> 200 THEN 'http_' || http_status
                    WHEN answer IS NULL THEN 'bad_body'
                    WHEN json_type(answer, '$.articles') IS DISTINCT FROM 'ARRAY' THEN 'no_array'
                    WHEN json_array_length(answer, '$.articles') = 0 THEN 'empty' END AS reason
        FROM answers)
    SELECT feed, subject, reason, count(*) AS responses, count(*) / max(total) AS share,
           min(moment) AS first_at, max(moment) AS last_at
    FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""
