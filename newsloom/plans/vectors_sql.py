"""DuckDB SQL equivalents of the queries in ``vectors`` that do not use feature hashing."""

from newsloom.plans.inputs_sql import terms

CONTENT_TOKENS = r"""
    SELECT record_id,
           CASE WHEN trimmed = '' AND content <> '' THEN []
                ELSE string_split(regexp_replace(trimmed, '[\t-\r]', ' ', 'g'), ' ') END AS tokens,
           len(tokens)::INT AS token_count, list_unique(tokens)::INT AS distinct_tokens
    FROM (SELECT *, regexp_replace(lower(coalesce(content, 'No Content')), '[ \t-\r]+$', '')
                        AS trimmed
          FROM articles)
"""

ARTICLE_KEYWORDS = f"""
    WITH weighted AS (
        SELECT record_id, term, count(*)::INT AS term_count,
               count(*) * ln(((SELECT count(*) FROM articles) + 1)
                             / (count(*) OVER (PARTITION BY term) + 1)) AS weight
        FROM (SELECT record_id, unnest({terms("content")}) AS term FROM articles)
        GROUP BY record_id, term)
    SELECT record_id,
           (row_number() OVER (PARTITION BY record_id ORDER BY round(weight, 9) DESC, term))::INT
               AS place,
           term, term_count, weight
    FROM weighted QUALIFY place <= 5
"""
