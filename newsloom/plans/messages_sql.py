"""DuckDB SQL equivalents of the exact queries in ``messages``."""

from newsloom.plans.inputs_sql import REQUEST_PHRASES, messages, scored

_ARTICLES = messages("article_messages")
_HEADLINES = messages("headline_messages")

_BOTH_TOPICS = f"""(
    SELECT 'articles' AS topic, 'title' AS title_key, * FROM {_ARTICLES}
    UNION ALL
    SELECT 'headlines', 'headline', * FROM {_HEADLINES})"""

MESSAGE_QUARANTINE = rf"""
    SELECT topic, message_id,
           CASE WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t-\r]*') THEN 'empty'
                WHEN text IS NULL THEN 'bad_encoding'
                WHEN NOT json_valid(text) THEN 'bad_json'
                WHEN value IS NULL THEN 'not_object'
                WHEN NOT list_has_all(json_keys(value), ['content', title_key]) THEN 'missing_field'
                ELSE 'ok' END AS verdict,
           octet_length(msg_value)::INT AS value_bytes
    FROM {_BOTH_TOPICS}
"""

MESSAGE_FIELD_PROFILE = f"""
    WITH readable AS (
        SELECT topic, message_id, value, count(*) OVER (PARTITION BY topic) AS total
        FROM {_BOTH_TOPICS} WHERE value IS NOT NULL)
    SELECT topic, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           count(*) AS messages, count(*) / max(total) AS share, min(message_id) AS first_message_id
    FROM readable, json_each(readable.value) AS field
    GROUP BY ALL
"""

TOPIC_PARTITION_HEALTH = f"""
    SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (micros > 600e6) AS late,
           max(micros) / 1e6 AS worst_lateness_seconds, count(*) / max(in_topic) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic,
                 epoch_us(max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY message_id))
                     - epoch_us(sent_at) AS micros
          FROM {_BOTH_TOPICS})
    GROUP BY ALL
"""

UNIFIED_ARTICLE_RECORDS = f"""
    SELECT 'articles' AS topic, message_id, value ->> 'articleID' AS article_id,
           NULL::VARCHAR AS outlet_id, value ->> 'sourceDomain' AS source_domain,
           value ->> 'title' AS title, value ->> 'description' AS description,
           value ->> 'content' AS content, value ->> 'url' AS url,
           value ->> 'publishedDate' AS published_date
    FROM {_ARTICLES} WHERE value IS NOT NULL
    UNION ALL
    SELECT 'headlines', message_id, NULL, value ->> 'id', NULL,
           coalesce(value ->> 'headline', value ->> 'Headline'), NULL,
           coalesce(value ->> 'content', value ->> 'Full Content'),
           coalesce(value ->> 'url', value ->> 'URL'), NULL
    FROM {_HEADLINES} WHERE value IS NOT NULL
"""

STREAM_FROM_LATEST = f"""
    SELECT message_id, value ->> 'id' AS id, value ->> 'headline' AS headline,
           value ->> 'url' AS url, value ->> 'content' AS content
    FROM {_HEADLINES} WHERE sent_at >= TIMESTAMP '2025-02-08 00:00:00'
"""

CONSUMER_GROUP_RESUME = """
    SELECT unnest(['sampling', 'hashing']) AS group_name, partition_no, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           min(message_id) AS first_message_id, max(message_id) AS last_message_id
    FROM article_messages GROUP BY partition_no
"""

STREAM_FIRST_SEEN_HEADLINES = f"""
    SELECT value ->> 'url' AS url, message_id, sent_at, value ->> 'id' AS id,
           value ->> 'headline' AS headline, value ->> 'content' AS content
    FROM {_HEADLINES} WHERE url IS NOT NULL
    QUALIFY message_id = min(message_id) OVER (PARTITION BY url)
"""

STREAM_PHRASE_ALERTS = f"""
    SELECT message_id, request_id, list(phrase ORDER BY phrase) AS phrases, sentiment
    FROM (SELECT message_id, sentiment, lower(value ->> 'title') AS title,
                 lower(value ->> 'content') AS content
          FROM {scored(_ARTICLES, "value ->> 'content'")})
    JOIN {REQUEST_PHRASES}
      ON phrase <> '' AND (contains(title, phrase) OR contains(content, phrase))
    GROUP BY ALL
"""
