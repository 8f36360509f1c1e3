"""DuckDB SQL equivalents of the exact ``copies`` queries, where expressible in SQL."""

from newsloom.plans.inputs_sql import messages, signature, word_set

_WITH_WORDS = f"(SELECT *, {word_set('content')} AS words FROM articles)"
_WITH_SIGNATURES = f"(SELECT *, {signature('words')} AS signature FROM {_WITH_WORDS} WHERE len(words) > 0)"
_TEXTS = f"(SELECT min(record_id) AS text_id, words, signature FROM {_WITH_SIGNATURES} GROUP BY ALL)"

_SHARED_WORD_COUNT = "len(list_intersect(a.words, b.words))"
_JACCARD = (
    f"{_SHARED_WORD_COUNT} / (len(a.words) + len(b.words) - {_SHARED_WORD_COUNT})"
)

MINHASH_SIGNATURES = f"""
    SELECT record_id, len(words)::INT AS distinct_words,
           CASE WHEN len(words) > 0 THEN {signature("words")} END AS signature
    FROM {_WITH_WORDS}
"""

STREAM_REPEAT_STORY_ALERTS = f"""
    SELECT message_id, first(message_id) OVER story AS first_message_id, title,
           content = first(content) OVER story AS same_content
    FROM (SELECT message_id, value ->> 'title' AS title, value ->> 'content' AS content,
                 {word_set("content")} AS words
          FROM {messages("article_messages")})
    WHERE len(words) > 0
    WINDOW story AS (PARTITION BY {signature("words")} ORDER BY message_id)
    QUALIFY message_id > first_message_id
"""

_BANDS = "unnest([0, 1]) AS band, unnest([signature[1:5], signature[6:10]]) AS bucket"

_IS_BOILERPLATE = "(content = 'Article body not found.' OR content ^@ 'Failed to retrieve article from ')"

STREAM_ARCHIVE_MATCHES = f"""
    WITH arrived AS (
        SELECT message_id, {signature("words")} AS signature, {_IS_BOILERPLATE} AS stock_notice
        FROM (SELECT message_id, value ->> 'content' AS content,
                     {word_set("value ->> 'content'")} AS words
              FROM {messages("article_messages")})
        WHERE len(words) > 0)
    SELECT message_id, min(record_id) AS record_id, count(DISTINCT band)::INT AS known_bands,
           stock_notice
    FROM (SELECT message_id, stock_notice, {_BANDS} FROM arrived)
    JOIN (SELECT record_id, {_BANDS} FROM {_WITH_SIGNATURES}) USING (band, bucket)
    GROUP BY ALL
"""

REPRINT_FLAG_AUDIT = f"""
    SELECT coalesce(source_domain, 'N/A') AS source, count(*) AS records,
           count(*) FILTER (reprint) AS flagged, count(*) FILTER (is_repeat) AS repeats,
           avg(is_repeat::INT) FILTER (reprint) AS precision,
           avg((reprint IS TRUE)::INT) FILTER (is_repeat) AS recall,
           count(*) FILTER (is_repeat AND {_IS_BOILERPLATE}) AS stock_repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY signature ORDER BY record_id) > 1 AS is_repeat
          FROM {_WITH_SIGNATURES})
    GROUP BY ALL
"""

SIGNATURE_GROUPS = f"""
    SELECT min(record_id) AS first_record_id, first(title ORDER BY record_id) AS title,
           count(*) AS records, count(DISTINCT content) AS contents,
           count(DISTINCT source_domain) AS sources, min(ingested_at) AS first_at,
           max(ingested_at) AS last_at
    FROM {_WITH_SIGNATURES} GROUP BY signature HAVING count(*) > 1
"""

BANDING_COST_PROFILE = f"""
    WITH choices AS (SELECT unnest([1, 2, 3, 5, 10]) AS bands),
    cut AS (
        SELECT signature, bands, 10 // bands AS size, unnest(range(bands)) AS band
        FROM (SELECT signature, unnest([1, 2, 3, 5, 10]) AS bands FROM {_TEXTS})),
    sizes AS (
        SELECT bands, count(*) AS n FROM cut
        GROUP BY bands, band, signature[band * size + 1 : (band + 1) * size])
    SELECT bands, 10 // bands AS band_size, count(n) AS buckets,
           count(*) FILTER (n > 1) AS shared_buckets, coalesce(max(n), 0) AS largest_bucket,
           coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS pair_count
    FROM choices LEFT JOIN sizes USING (bands) GROUP BY bands
"""

BAND_CANDIDATE_PAIRS = f"""
    WITH members AS (SELECT *, {_BANDS} FROM {_TEXTS})
    SELECT DISTINCT a.text_id AS text_a, b.text_id AS text_b,
           len(list_filter(range(1, 11), lambda i: a.signature[i] = b.signature[i]))::INT
               AS agreeing_hashes,
           {_JACCARD} AS jaccard
    FROM members a JOIN members b USING (band, bucket) WHERE a.text_id < b.text_id
"""

SYNDICATION_LINKS = f"""
    WITH runs AS (
        SELECT signature, lower(source_domain) AS follower, ingested_at,
               first(follower) OVER story AS origin, first(ingested_at) OVER story AS began
        FROM {_WITH_SIGNATURES} WHERE len(words) >= 20 AND source_domain <> 'N/A'
        WINDOW story AS (PARTITION BY signature ORDER BY ingested_at, record_id))
    SELECT origin, follower, count(*) AS stories, avg(micros) / 1e6 AS mean_delay_seconds
    FROM (SELECT signature, origin, follower, min(epoch_us(ingested_at) - epoch_us(began)) AS micros
          FROM runs WHERE follower <> origin GROUP BY ALL)
    GROUP BY ALL
"""

RELATED_ARTICLES = f"""
    WITH worded AS (SELECT record_id, category, words FROM {_WITH_WORDS} WHERE len(words) > 0),
    compared AS (
        SELECT a.category, a.record_id AS probe_id, b.text_id, {_JACCARD} AS jaccard
        FROM (SELECT * FROM worded WHERE category IS NOT NULL
              QUALIFY record_id = max(record_id) OVER (PARTITION BY category)) a
        JOIN (SELECT min(record_id) AS text_id, words FROM worded GROUP BY words) b
          ON a.words <> b.words)
    SELECT category,
           (row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, text_id))::INT AS place,
           probe_id, text_id, jaccard
    FROM compared WHERE jaccard > 0 QUALIFY place <= 10
"""

STORY_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([text_a, text_b]) AS one, unnest([text_b, text_a]) AS other
        FROM ({BAND_CANDIDATE_PAIRS}) WHERE jaccard >= 0.8),
    reached (one, other) AS (
        SELECT * FROM links
        UNION
        SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other),
    named AS (
        SELECT record_id, CASE WHEN len(words) = 0 THEN record_id
                               ELSE min(record_id) OVER (PARTITION BY words) END AS text_id
        FROM {_WITH_WORDS})
    SELECT record_id, coalesce(lowest, text_id) AS story_id,
           count(*) OVER (PARTITION BY story_id) AS story_size
    FROM named
    LEFT JOIN (SELECT one AS text_id, min(other) AS lowest FROM reached GROUP BY one)
        USING (text_id)
"""
