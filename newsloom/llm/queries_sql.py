"""DuckDB reference SQL for the deterministic corpus queries.

Each statement computes its result by brute force on the words themselves, without fingerprints,
sketches, blocking or trees, so it is only suitable for small tables. Ids must be unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"[^\x20\x09-\x0D]+"
_LOWER_WORDS = (
    "regexp_extract_all("
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD}')"
)
_PLAIN_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"

# Compute each node's connected component and link count from ``nodes`` and bidirectional ``links``.
_CLASSES = """
    reached(id, root) AS (
        SELECT id, id FROM nodes UNION SELECT other, root FROM reached JOIN links USING (id)),
    classes AS (
        SELECT id, component_id, coalesce(partners, 0) AS n_links
        FROM (SELECT id, min(root) AS component_id FROM reached GROUP BY id)
        LEFT JOIN (SELECT id, count(*) AS partners FROM links GROUP BY id) USING (id))"""


def _build_shingles_sql(table: str, key: str, words: str) -> str:
    """Build SQL returning one row per ``id`` and distinct ``shingle``, with the set's ``size``."""
    return f"""
        SELECT id, len(shingles) AS size, unnest(shingles) AS shingle
        FROM (
            SELECT id, list_distinct([
                array_to_string(words[i + 1 : i + 5], ' ')
                FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
            FROM (SELECT {key} AS id, {words} AS words FROM {table}))"""


BENCHMARK_CONTAMINATION = f"""
    WITH held AS ({_build_shingles_sql("documents", "doc_id", _PLAIN_WORDS)}),
    sought AS ({_build_shingles_sql("benchmark", "item_id", _PLAIN_WORDS)}),
    contained AS (
        SELECT held.id AS doc_id, sought.id AS item_id, count(*) / sought.size AS share
        FROM held JOIN sought USING (shingle)
        GROUP BY held.id, sought.id, sought.size
        HAVING share >= 0.75
        UNION
        SELECT doc_id, item_id, 1
        FROM (SELECT doc_id, array_to_string({_PLAIN_WORDS}, ' ') AS plain FROM documents),
             (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark)
        WHERE len(words) BETWEEN 1 AND 4
          AND contains(' ' || plain || ' ', ' ' || array_to_string(words, ' ') || ' '))
    SELECT doc_id, count(share) > 0 AS contaminated,
           coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
           coalesce(max(share), 0) AS containment
    FROM documents LEFT JOIN contained USING (doc_id)
    GROUP BY doc_id"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents)),
    passages AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS whole
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    starts AS (
        SELECT doc_id, word, place,
               whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM passages),
    judged AS (
        SELECT *, bool_or(repeats) OVER behind AS removed
        FROM starts
        WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE nodes AS (SELECT doc_id AS id FROM documents),
    held AS MATERIALIZED ({_build_shingles_sql("documents", "doc_id", _LOWER_WORDS)}),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM held a JOIN held b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    {_CLASSES}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, n_links
    FROM classes LEFT JOIN (SELECT DISTINCT id, size FROM held) USING (id)"""

REPEATED_LINE_REMOVAL = f"""
    WITH placed AS (
        SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)),
    filled AS (
        SELECT doc_id, place, bare, len(regexp_extract_all(bare, '{_WORD}')) AS words,
               count(DISTINCT doc_id) OVER (PARTITION BY bare) AS holders,
               row_number() OVER (PARTITION BY doc_id ORDER BY place) AS nth
        FROM (SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS bare
              FROM placed)
        WHERE bare <> ''),
    runs AS (
        SELECT doc_id, min(place) AS place, max(place) AS last_place,
               list(bare ORDER BY nth) AS run, false AS whole
        FROM filled, range(1, 4) AS sizes(size), range(3) AS steps(step)
        WHERE step < size
        GROUP BY doc_id, size, nth - step
        HAVING count(*) = size AND (size = 3 OR sum(words) >= 10 OR max(holders) >= 10)
        UNION ALL
        SELECT doc_id, min(place), max(place), list(bare ORDER BY nth), true
        FROM filled
        GROUP BY doc_id),
    later AS (
        FROM runs
        QUALIFY row_number() OVER (PARTITION BY run, whole ORDER BY doc_id, place) > 1),
    cut AS (
        SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS removed
        FROM later),
    rest AS (
        SELECT doc_id, count(*) AS lines, count(removed) AS lost,
               coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '')
                   AS kept
        FROM placed LEFT JOIN cut USING (doc_id, place)
        GROUP BY doc_id)
    SELECT documents.* REPLACE (kept AS text),
           coalesce(lines, 0) AS n_lines, coalesce(lost, 0) AS n_removed
    FROM documents LEFT JOIN rest USING (doc_id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
        WHERE CASE WHEN len(a.vector) = len(b.vector)
                   THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
    {_CLASSES}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes"""
