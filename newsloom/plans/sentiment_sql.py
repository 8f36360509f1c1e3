"""DuckDB SQL equivalents of the exact queries in ``sentiment``."""

from newsloom.plans.inputs_sql import (
    INDEXED_NEWS,
    entries,
    messages,
    scored,
    sentiment_class,
    tone_summary,
)

_ARTICLES = """(
    SELECT * REPLACE (coalesce(category, 'N/A') AS category),
           coalesce(source_domain, 'N/A') AS source, ingested_at::DATE AS ingest_day
    FROM articles)"""
_SCORED_ARTICLES = scored(_ARTICLES, "content")

_HEADLINES = f"""(
    SELECT message_id, sent_at, value ->> 'id' AS id, value ->> 'headline' AS headline,
           value ->> 'url' AS url, value ->> 'content' AS content
    FROM {messages("headline_messages")})"""
_SCORED_HEADLINES = scored(_HEADLINES, "content")

_BOTH_CLASSES = (
    f"{sentiment_class(0)} AS sign_class, {sentiment_class(0.5)} AS strict_class"
)

ARTICLE_SENTIMENT_BACKFILL = f"""
    SELECT record_id, sentiment_words AS matched_words, sentiment, {_BOTH_CLASSES}
    FROM {_SCORED_ARTICLES}
"""

SENTIMENT_BY_SOURCE = f"""
    SELECT source, outlet_name, source_group, count(*) AS records, {tone_summary(0.5)},
           stddev_pop(sentiment) AS sd_sentiment
    FROM {_SCORED_ARTICLES} LEFT JOIN outlets ON outlets.source_domain = source
    GROUP BY ALL
"""

SENTIMENT_DAILY_TREND = f"""
    SELECT DISTINCT category, ingest_day,
           count(*) OVER today AS records, avg(sentiment) OVER today AS mean_sentiment,
           count(*) OVER seven_days AS week_records,
           avg(sentiment) OVER seven_days AS week_sentiment
    FROM {_SCORED_ARTICLES}
    WINDOW today AS (PARTITION BY category, ingest_day),
           seven_days AS (PARTITION BY category ORDER BY ingest_day
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

SENTIMENT_DAILY_SHIFTS = f"""
    SELECT * EXCLUDE (variance),
           CASE WHEN round(variance, 9) > 0
                THEN (mean_sentiment - past_sentiment)
                     / sqrt(variance / records + variance / past_records)
                ELSE 0 END AS z_score
    FROM (
        SELECT DISTINCT ON (category, ingest_day) category, ingest_day,
               count(*) OVER today AS records, avg(sentiment) OVER today AS mean_sentiment,
               count(*) OVER past AS past_records, avg(sentiment) OVER past AS past_sentiment,
               var_pop(sentiment) OVER together AS variance
        FROM {_SCORED_ARTICLES}
        WINDOW today AS (PARTITION BY category, ingest_day),
               past AS (PARTITION BY category ORDER BY ingest_day
                        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
               together AS (PARTITION BY category ORDER BY ingest_day
                            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW))
    WHERE past_records > 0
"""

_REQUEST_ARTICLES = f"""(
    SELECT request_id, entry ->> 'articleId' AS article_id, entry ->> 'content' AS content
    FROM {entries("search_responses")} WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, article_id
                               ORDER BY response_id DESC, entry_no DESC) = 1)"""

SENTIMENT_BY_REQUEST = f"""
    SELECT request_id, job_name, count(article_id) AS articles, {tone_summary(0.5)}
    FROM search_requests LEFT JOIN {scored(_REQUEST_ARTICLES, "content")} USING (request_id)
    GROUP BY ALL
"""

_DAILY_HEADLINES = f"""(
    SELECT upper(country) AS code, polled_at::DATE AS poll_day, entry ->> 'url' AS url,
           entry ->> 'title' AS title
    FROM {entries("headline_polls")} WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, poll_day, url
                               ORDER BY poll_id DESC, entry_no DESC) = 1)"""

SENTIMENT_BY_COUNTRY = f"""
    SELECT code AS country, poll_day, count(*) AS headlines, {tone_summary(0)}
    FROM {scored(_DAILY_HEADLINES, "title")} GROUP BY ALL
"""

_LABELLED_NEWS = scored(
    f"(SELECT content, sentiment_feedback, sentiment AS stored_score FROM {INDEXED_NEWS})",
    "content",
)

CLASS_RULE_AGREEMENT = f"""
    SELECT *, docs / sum(docs) OVER (PARTITION BY stored_class) AS share
    FROM (SELECT coalesce(sentiment_feedback, 'Unscored') AS stored_class, {_BOTH_CLASSES},
                 count(*) AS docs
          FROM {_LABELLED_NEWS} GROUP BY ALL)
"""

CLASS_MARGIN_CALIBRATION = f"""
    SELECT margin, sum(size)::BIGINT AS docs, sum(agreeing) / sum(size) AS accuracy,
           avg(agreeing / size) AS mean_recall
    FROM (SELECT margin, sentiment_feedback, count(*) AS size,
                 count(*) FILTER (sentiment_feedback = {sentiment_class("margin")}) AS agreeing
          FROM (SELECT *, unnest(range(20)) / 20 AS margin FROM {_LABELLED_NEWS})
          WHERE sentiment_feedback IN ('Positive', 'Negative', 'Neutral') GROUP BY ALL)
    GROUP BY ALL
"""

LEXICON_SUGGESTIONS = f"""
    WITH gaps AS (
        SELECT content, stored_score - sentiment - avg(stored_score - sentiment) OVER () AS gap
        FROM {_LABELLED_NEWS} WHERE abs(stored_score) <= 1),
    words AS (
        SELECT word, count(*) AS docs, avg(gap) AS mean_gap,
               round(avg(gap) * sqrt(count(*)), 9) AS evidence
        FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(content), '[a-z]+'))) AS word,
                     gap
              FROM gaps)
        ANTI JOIN polarity_words USING (word) GROUP BY ALL)
    SELECT if(evidence > 0, 'Positive', 'Negative') AS direction,
           row_number() OVER (PARTITION BY evidence > 0 ORDER BY abs(evidence) DESC, word)::INT
               AS place,
           word, docs, mean_gap
    FROM words WHERE evidence != 0 QUALIFY place <= 50
"""

TITLE_CONTENT_TONE_GAP = f"""
    SELECT record_id, source_domain, title, title_score, content_score,
           title_score - content_score AS gap
    FROM {scored(scored("articles", "title", "title_score"), "content", "content_score")}
    WHERE sign(title_score) * sign(content_score) = -1
"""

SENTIMENT_WEIGHTIEST_WORDS = f"""
    WITH weighted AS (
        SELECT category, CASE WHEN polarity > 0 THEN 'Positive' ELSE 'Negative' END AS direction,
               word, count(*) AS occurrences, count(DISTINCT record_id) AS records,
               sum(polarity) AS exact_weight
        FROM (SELECT category, record_id,
                     unnest(regexp_extract_all(lower(content), '[a-z]+')) AS word
              FROM {_ARTICLES})
        JOIN polarity_words USING (word) WHERE polarity <> 0 GROUP BY ALL)
    SELECT category, direction,
           (row_number() OVER (PARTITION BY category, direction
                               ORDER BY abs(exact_weight) DESC, word))::INT AS place,
           word, occurrences, records, exact_weight::DOUBLE AS weight
    FROM weighted QUALIFY place <= 10
"""

SENTIMENT_EXTREMES = f"""
    SELECT ingest_day, {sentiment_class(0.5)} AS direction,
           (row_number() OVER (PARTITION BY ingest_day, direction
                               ORDER BY abs(sentiment) DESC, sentiment_words DESC, record_id))::INT
               AS place,
           record_id, title, sentiment, sentiment_words AS matched_words
    FROM (SELECT * FROM {_SCORED_ARTICLES}
          QUALIFY record_id = min(record_id) OVER (PARTITION BY ingest_day, content))
    WHERE abs(sentiment) > 0.5
    QUALIFY place <= 5
"""

HEADLINE_SENTIMENT_JSON_SINK = f"""
    SELECT * EXCLUDE (score, category), {{'score': score, 'category': category}} AS sentiment,
           score AS sentiment_score, category AS sentiment_category
    FROM (SELECT message_id, id, headline, url, content, sentiment::FLOAT AS score,
                 {sentiment_class(0)} AS category
          FROM {_SCORED_HEADLINES})
"""

STREAM_HOURLY_SENTIMENT = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages, {tone_summary(0)}
    FROM {_SCORED_HEADLINES} GROUP BY ALL
"""

STREAM_OUTLET_RUNNING_SENTIMENT = f"""
    SELECT outlet, count(*) AS messages, avg(sentiment) AS mean_sentiment,
           count(*) FILTER (sentiment * sign_before < 0) AS flips,
           max(message_id) AS last_message_id, last(headline ORDER BY message_id) AS last_headline
    FROM (SELECT *, coalesce(id, 'None') AS outlet,
                 lag(nullif(sign(sentiment), 0) IGNORE NULLS)
                     OVER (PARTITION BY outlet ORDER BY message_id) AS sign_before
          FROM {_SCORED_HEADLINES})
    GROUP BY outlet
"""
