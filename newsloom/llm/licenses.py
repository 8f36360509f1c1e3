"""Detect each file's license from its own notice or the nearest ancestor folder's license file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams, computed as a join on terms. IDF is based on the licenses alone, so a file's result does
not depend on the other files scanned. Notices are deduplicated before matching.
A keyword prefilter limits which passages are scored. It takes enough keywords from each template
that a passage without any cannot reach the threshold. Passages with too few terms in the template
vocabulary are pruned for the same reason.
"""

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.arrays import value_counts
from newsloom.functions.columns import let
from newsloom.llm.corpus import materialize_and_free_shuffles, hash128
from newsloom.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import repartition_small_scan

UNRECOGNISED = "unrecognised"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:[/*#;%!<>-]++[ \t]*+)?"
_COPYRIGHT_PREFIX_PATTERN = r"(?im)^(?:copyright *+(?:\(c\)|©|\d)|©)"
_COPYRIGHT_PATTERN = (
    _COPYRIGHT_PREFIX_PATTERN + r".*?(?:$|(?=all rights|licen[sc]ed|released))"
)
_CLAUSE_SEPARATOR_PATTERN = r"[.;]\s|\s[-–—|]\s|[()]"
_PARAGRAPH_SEPARATOR_PATTERN = r"\n\s*\n(?!\d\. )"
_WORD_PATTERN = r"\d++(?:\.\d++)?|\p{L}++"

# These match most prose, so the prefilter only uses them when a template has no better keywords.
_STOP_WORDS = frozenset(
    "a all an and any are as at be but by can do for from if in into is it its may no nor not of "
    "on one or so that the this to under was will with you your".split()
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.6
) -> DataFrame:
    """Return the ``license`` and its origin for each row of ``doc_id``, ``path`` and ``text``.

    Candidate notices are every line and paragraph in the file, the text after the holder in a
    copyright line, and the full text of a license file such as ``LICENSE`` or ``COPYING``.

    A file gets the license of its best match with a ``similarity`` of at least ``threshold``; a
    license grant takes precedence over "all rights reserved". A file with no match inherits from
    the license file in its own folder or the nearest ancestor. A license file with no match is
    ``unrecognised``, which is also inherited. ``origin`` is ``own``, ``inherited`` or ``none``, and
    ``license_path`` is the file the license was detected in.

    Ties are broken by license name, then by path. Null or empty text has no notice, and text is
    never truncated. A row with a null path neither inherits nor propagates a license. Duplicate
    rows and rows with null ids each produce a result. Other columns are ignored. Empty input
    returns no rows.
    """
    if templates is None:
        templates = common_templates(files.sparkSession)
    templates = materialize_and_free_shuffles(
        templates.select("license", "text").dropna().distinct(), "templates"
    )
    keywords = _select_prefilter_terms(templates, threshold)
    vocabulary = [
        term
        for (term,) in _term_frequencies(templates).select("term").distinct().collect()
    ]
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    path_parts = array_remove(split("path", "/"), "")
    scanned = repartition_small_scan(files.select("doc_id", "path", "text")).select(
        "doc_id",
        "path",
        is_license_file.alias("governs"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        _extract_notices(
            coalesce("text", lit("")), is_license_file, keywords, vocabulary, threshold
        ).alias("notices"),
    )
    scanned = materialize_and_free_shuffles(
        scanned.withColumn("wording", hash128("notices")), "notices"
    )
    best_matches = materialize_and_free_shuffles(
        _find_best_matches(scanned, templates, threshold), "license-matches"
    )
    fallback_match = when(
        col("governs"), _build_match_struct(lit(UNRECOGNISED), lit(0.0))
    )
    own_match = coalesce("match", fallback_match).withField("license_path", col("path"))
    file_licenses = lookup_join(
        scanned.drop("notices"), best_matches, ["wording"], "path", "left"
    )
    file_licenses = materialize_and_free_shuffles(
        file_licenses.select(
            "doc_id", "path", "governs", "folder", own_match.alias("own")
        ),
        "files",
    )

    folder_licenses = materialize_and_free_shuffles(
        _resolve_folder_licenses(file_licenses), "folder-licenses"
    )
    resolved_match = coalesce("own", "inherited")
    origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return lookup_join(
        file_licenses, folder_licenses, ["folder"], "path", "left"
    ).select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        origin.otherwise("none").alias("origin"),
        (1 - resolved_match["distance"]).alias("similarity"),
        resolved_match["license_path"].alias("license_path"),
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _select_prefilter_terms(templates: DataFrame, threshold: float) -> list[str]:
    """Select keywords such that any passage matching a template contains at least one.

    Cosine similarity is bounded by the fraction of the template's norm in the shared terms. Words
    are taken from each template, long and rare ones first, until the remaining fraction is below
    ``threshold``.
    """
    rows = templates.select("license", _words("text")).collect()
    template_terms = [
        (spdx, Counter([*zip(words), *zip(words, words[1:])])) for spdx, words in rows
    ]
    doc_freqs = Counter(
        term
        for _, term in {
            (spdx, term) for spdx, terms in template_terms for term in terms
        }
    )
    num_licenses = len({spdx for spdx, _ in rows})
    idf = {
        term: math.log((1 + num_licenses) / (1 + count)) + 1
        for term, count in doc_freqs.items()
    }
    keywords = set()
    for _, terms in template_terms:
        squared_weights = Counter()
        for term, count in terms.items():
            most_selective = max(
                (w not in _STOP_WORDS, len(w) * idf[(w,)], w) for w in term
            )
            squared_weights[most_selective] += ((1 + math.log(count)) * idf[term]) ** 2
        cumulative = 0.0
        limit = (threshold**2 - 1e-9) * squared_weights.total()
        for (*_, word), squared_weight in sorted(squared_weights.items()):
            cumulative += squared_weight
            if cumulative >= limit:
                keywords.add(word)
    return sorted(keywords)


def _extract_notices(
    text: Column,
    is_license_file: Column,
    keywords: list[str],
    vocabulary: list[int],
    threshold: float,
) -> Column:
    """Extract candidate notices, stripping comment markers and copyright holder names."""
    keyword_tail_pattern = (
        rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}}).*"
    )

    def has_keyword(passage: Column) -> Column:
        return exists(_words(passage), lambda word: word.isin(keywords))

    def squared_norm(terms: Column) -> Column:
        return aggregate(
            terms, lit(0.0), lambda acc, t: acc + (1 + log(t["count"])) ** 2
        )

    def has_enough_overlap(terms: Column) -> Column:
        # Out-of-vocabulary terms have the highest IDF, so this fraction bounds the squared cosine.
        overlap = squared_norm(F.filter(terms, lambda t: t["term"].isin(vocabulary)))
        return overlap >= (threshold**2 - 1e-9) * squared_norm(terms)

    def is_candidate(passage: Column) -> Column:
        terms = value_counts(_terms(passage)).cast(
            "array<struct<term:long,count:long>>"
        )
        return has_keyword(passage) & let(terms, has_enough_overlap)

    def extract_after_holder(copyright_line: Column) -> Column:
        clauses = array_prepend(
            split(copyright_line, _CLAUSE_SEPARATOR_PATTERN), copyright_line
        )
        return transform(
            clauses,
            lambda clause: regexp_extract(lower(clause), keyword_tail_pattern, 0),
        )

    def extract_passages(body: Column) -> Column:
        passages = array_union(
            split(body, "\n"), split(body, _PARAGRAPH_SEPARATOR_PATTERN)
        )
        full_text = array_compact(array(when(is_license_file, body)))
        return array_union(F.filter(passages, is_candidate), full_text)

    def extract_candidates(uncommented: Column) -> Column:
        copyright_lines = regexp_extract_all(
            uncommented, lit(_COPYRIGHT_PREFIX_PATTERN + "(.*)"), 1
        )
        inline_notices = F.filter(
            flatten(transform(copyright_lines, extract_after_holder)), has_keyword
        )
        return array_union(
            let(regexp_replace(uncommented, _COPYRIGHT_PATTERN, ""), extract_passages),
            inline_notices,
        )

    uncommented = regexp_replace(text, _COMMENT_PREFIX_PATTERN, "")
    return when(
        is_license_file | has_keyword(text), let(uncommented, extract_candidates)
    ).otherwise(array())


def _build_match_struct(
    spdx: Column, cosine: Column, score: Column | None = None
) -> Column:
    """Build a match struct whose ascending sort order puts the best match first.

    Among qualifying matches the higher ``score`` wins, so a full header outranks one of its lines.
    """
    rank = (
        when(spdx == UNRECOGNISED, 2).when(spdx == ALL_RIGHTS_RESERVED, 1).otherwise(0)
    )
    return struct(
        rank.alias("rank"),
        F.round(-(cosine if score is None else score), 9).alias("doubt"),
        F.round(1 - cosine, 9).alias("distance"),
        spdx.alias("license"),
    )


def _terms(text: Column | str) -> Column:
    """Return the hashes of a text's unigrams and bigrams."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return transform(
            concat(words, array_compact(bigrams)), lambda term: xxhash64(term)
        )

    return let(_words(text), hash_ngrams)


def _term_frequencies(texts: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per ``text`` and ``term``, with the log-scaled term frequency ``tf``."""
    terms = _terms("text")
    term_counts = texts.select(
        *keys, inline(value_counts(terms)).alias("term", "count")
    )
    return term_counts.withColumn("tf", 1 + log("count")).drop("count")


def _find_best_matches(
    scanned: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``match`` per notice set hash (``wording``), omitting unmatched sets."""
    exploded_notices = scanned.select(
        "wording", explode("notices").alias("text")
    ).distinct()
    exploded_notices = materialize_and_free_shuffles(
        exploded_notices.withColumn("notice", xxhash64("text")), "wordings"
    )
    notices = exploded_notices.select("notice", "text").distinct()
    candidates_by_notice = (
        _cosine_similarities(notices, templates)
        .filter(col("cosine") >= threshold)
        .groupBy("notice")
    )
    spdx, cosine = col("license"), col("cosine")
    weighted_match = _build_match_struct(spdx, cosine, cosine * col("product"))
    matches = materialize_and_free_shuffles(
        candidates_by_notice.agg(
            min_by(weighted_match, _build_match_struct(spdx, cosine)).alias("match")
        ),
        "matches",
    )
    matched = lookup_join(exploded_notices.drop("text"), matches, ["notice"], "wording")
    return matched.groupBy("wording").agg(F.min("match").alias("match"))


def _cosine_similarities(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``notice``, ``license``, ``cosine`` and dot ``product`` for pairs sharing a term."""
    num_licenses = templates.select("license").distinct().count()

    def idf(doc_freq: Column) -> Column:
        return log((1 + num_licenses) / (1 + doc_freq)) + 1

    template_terms = _term_frequencies(
        templates, "license", xxhash64("license", "text").alias("template")
    )
    idf_weights = template_terms.groupBy("term").agg(
        idf(count_distinct("license")).alias("idf")
    )
    template_tfidf = template_terms.join(idf_weights, "term").withColumn(
        "weight", col("tf") * col("idf")
    )
    template_norms = template_tfidf.groupBy("template").agg(
        F.sum(col("weight") ** 2).alias("square")
    )
    postings = (
        template_tfidf.join(template_norms, "template")
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("license", "template", "square", "weight")).alias(
                "postings"
            )
        )
    )

    notice_terms = materialize_and_free_shuffles(
        _term_frequencies(notices, "notice"), "notice-terms"
    )
    joined = lookup_join(
        notice_terms,
        materialize_and_free_shuffles(postings, "postings"),
        ["term"],
        "notice",
        "left",
    )
    joined = joined.withColumn("own", col("tf") * coalesce("idf", idf(lit(0))))
    notice_norms = joined.groupBy("notice").agg(
        F.sum(col("own") ** 2).alias("own_square")
    )
    dot_products = (
        joined.select("notice", "own", inline("postings"))
        .groupBy("notice", "license", "template", "square")
        .agg(F.sum(col("own") * col("weight")).alias("product"))
    )
    cosine = col("product") / sqrt(col("own_square") * col("square"))
    return dot_products.join(notice_norms, "notice").withColumn("cosine", cosine)


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Return the ``inherited`` license per ``folder``, from the deepest license file on its path."""
    license_files_by_folder = files.filter("governs").groupBy(
        col("folder").alias("ancestor")
    )
    licensed_folders = materialize_and_free_shuffles(
        license_files_by_folder.agg(F.min("own").alias("inherited")), "licensed-folders"
    )
    prefixes = transform(
        sequence(lit(0), size("folder")), lambda n: F.slice("folder", 1, n)
    )
    folders = files.select("folder").dropna().distinct()
    ancestors = folders.select(
        "folder", posexplode(prefixes).alias("depth", "ancestor")
    )
    licensed_ancestors = lookup_join(
        ancestors, licensed_folders, ["ancestor"], "folder"
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("inherited", "depth").alias("inherited")
    )
