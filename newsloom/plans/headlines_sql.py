"""DuckDB SQL equivalents of the ``headlines`` queries that do not require page text."""

from newsloom.plans.inputs_sql import entries, json_object

_ENTRIES = entries("headline_polls")
_IS_SUCCESSFUL = (
    f"http_status = 200 AND json_type({json_object('body')}, '$.articles') = 'ARRAY'"
)

HEADLINE_POLL_LISTING = f"""
    SELECT poll_id, entry_no, upper(country) AS country, polled_at, entry ->> 'title' AS headline,
           entry ->> 'description' AS description, entry ->> 'content' AS content
    FROM {_ENTRIES}
"""

STREAM_COUNTRY_TOTALS = f"""
    SELECT upper(country) AS country, count(*) AS polls,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
           coalesce(sum(n), 0)::BIGINT AS articles, max(polled_at) FILTER (n > 0) AS last_success_at
    FROM headline_polls
    LEFT JOIN (SELECT poll_id, count(*) AS n FROM {_ENTRIES} GROUP BY ALL) USING (poll_id)
    GROUP BY upper(country)
"""

STREAM_POLL_FETCH_JOIN = f"""
    SELECT poll_id, entry_no, e.url, count(f.fetch_id) AS fetches,
           first(f.fetch_id ORDER BY fetched_at, f.fetch_id) AS fetch_id,
           first(f.http_status ORDER BY fetched_at, f.fetch_id) AS fetch_status
    FROM (SELECT poll_id, entry_no, polled_at, entry ->> 'url' AS url FROM {_ENTRIES}) e
    LEFT JOIN (SELECT DISTINCT * FROM page_fetches) f
      ON f.url = e.url AND fetched_at BETWEEN polled_at AND polled_at + INTERVAL 10 MINUTE
    WHERE e.url IS NOT NULL
    GROUP BY poll_id, entry_no, e.url
"""

HEADLINE_LIFETIMES = f"""
    WITH good AS (
        SELECT poll_id, row_number() OVER (PARTITION BY country ORDER BY polled_at, poll_id) AS turn
        FROM headline_polls WHERE {_IS_SUCCESSFUL}),
    shown AS (
        SELECT country, entry ->> 'url' AS url, turn, polled_at, min(entry_no) AS place
        FROM {_ENTRIES} JOIN good USING (poll_id) WHERE url IS NOT NULL GROUP BY ALL)
    SELECT country, url, count(*) AS polls, min(polled_at) AS first_seen,
           max(polled_at) AS last_seen, min(place) AS best_place, count(DISTINCT spell) AS spells
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY country, url ORDER BY turn) AS spell
          FROM shown)
    GROUP BY ALL
"""

POLL_OUTAGES = f"""
    WITH checked AS (
        SELECT upper(country) AS country, polled_at, poll_id, ({_IS_SUCCESSFUL}) IS TRUE AS good
        FROM headline_polls),
    placed AS (
        SELECT *, count(*) FILTER (good) OVER turns AS run, lead(polled_at) OVER turns AS next_at
        FROM checked WINDOW turns AS (PARTITION BY country ORDER BY polled_at, poll_id))
    SELECT country, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
           min(polled_at) AS started_at, count(*) AS failed_polls,
           last(next_at ORDER BY polled_at, poll_id) AS recovered_at
    FROM placed WHERE NOT good GROUP BY country, run
"""

HEADLINE_COUNTRY_SPREAD = f"""
    WITH shown AS (
        SELECT entry ->> 'url' AS url, upper(country) AS follower, polled_at,
               first(follower) OVER headline AS origin, first(polled_at) OVER headline AS began
        FROM {_ENTRIES} WHERE url IS NOT NULL
        WINDOW headline AS (PARTITION BY url ORDER BY polled_at, poll_id))
    SELECT origin, follower, count(*) AS headlines, avg(micros) / 1e6 AS mean_delay_seconds
    FROM (SELECT url, origin, follower, min(epoch_us(polled_at) - epoch_us(began)) AS micros
          FROM shown WHERE follower <> origin GROUP BY ALL)
    GROUP BY ALL
"""

SCRAPE_OUTCOMES_BY_HOST = r"""
    WITH fetched AS (
        SELECT url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
               coalesce(http_status < 400, false) AS answered,
               regexp_matches(
                   regexp_replace(coalesce(html, ''),
                                  '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>',
                                  '', 'g'),
                   '(?i)<article[\s/>]') AS has_article
        FROM (SELECT DISTINCT * FROM page_fetches))
    SELECT host, count(*) AS fetches, count(DISTINCT url) AS urls,
           count(*) FILTER (NOT answered) AS failed,
           count(*) FILTER (answered AND NOT has_article) AS no_article,
           count(*) FILTER (answered AND has_article) AS with_article,
           with_article / fetches AS success_rate
    FROM fetched GROUP BY host
"""
