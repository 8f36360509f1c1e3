"""Unoptimized plain-Python reference implementations of the library's computations."""

import hashlib
import json
import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import regex


def table(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a raw table, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def or_default(value: str | None, default: str = "N/A") -> str:
    return default if value is None else value


def group_articles_by(data_dir: str, column: str) -> dict[str, list[dict]]:
    return group_by(table(data_dir, "articles"), lambda row: or_default(row[column]))


def parse_json_object(value: bytes | str | None) -> dict | None:
    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        text = value.decode() if isinstance(value, bytes) else value
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=",:", ensure_ascii=False)


def extract_message_fields(message: dict, *keys: str) -> tuple:
    fields = parse_json_object(message["msg_value"]) or {}
    return tuple(as_text(fields.get(key)) for key in keys)


def make_sentiment_scorer(data_dir: str) -> Callable[[str | None], float]:
    lexicon = {
        row["word"]: Fraction(row["polarity"])
        for row in table(data_dir, "polarity_words")
    }

    def score(text: str | None) -> float:
        polarities = [
            lexicon[word]
            for word in re.findall("[a-z]+", (text or "").lower())
            if word in lexicon
        ]
        return float(sum(polarities) / len(polarities)) if polarities else 0.0

    return score


def classify_sentiment(score: float, margin: float) -> str:
    return (
        "Positive" if score > margin else "Negative" if score < -margin else "Neutral"
    )


def terms(text: str | None) -> list[str]:
    return [term.lower() for term in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]


def words(text: str | None) -> frozenset[str]:
    return frozenset(regex.findall(r"\P{White_Space}+", text or ""))


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


def signature(text: str | None, hashes: int = 10) -> list:
    return [
        min((_sha256_int(f"{w}_{i}") for w in words(text)), default=math.inf)
        for i in range(hashes)
    ]


def compute_bucket_hashes(text: str | None, bands: int, hashes: int = 10) -> list[str]:
    minhashes = signature(text, hashes)
    band_size = hashes // bands
    signature_bands = [
        minhashes[start : start + band_size]
        for start in range(0, bands * band_size, band_size)
    ]
    return [f"{_sha256_int(repr(band)):064x}" for band in signature_bands]


def tokens(content: str | None) -> list[str]:
    text = or_default(content, "No Content").lower()
    trimmed = text.rstrip(" \t\n\v\f\r")
    return re.split("[ \t-\r]", trimmed) if trimmed or not text else []


@cache
def slot(token: str) -> int:
    """Return a token's feature index: the low ten bits of 32-bit MurmurHash3 with seed 42."""
    data, state = token.encode(), 42

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    for start in range(0, len(data), 4):
        (block,) = struct.unpack("<I", data[start : start + 4].ljust(4, b"\0"))
        state ^= rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        if start + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
        state = (state ^ state >> shift) * factor % 2**32
    return state % 1024


def build_count_matrix(token_lists: list[list[str]]) -> np.ndarray:
    counts = np.zeros((len(token_lists), 1024))
    for row, doc_tokens in enumerate(token_lists):
        for feature_index, count in Counter(map(slot, doc_tokens)).items():
            counts[row, feature_index] = count
    return counts


def idf(counts: np.ndarray) -> np.ndarray:
    return np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))


def compute_tfidf_vectors(data_dir: str) -> dict[int, np.ndarray]:
    """Return an L2-normalized TF-IDF vector per distinct content, keyed by its lowest record ID."""
    articles = [
        row for row in table(data_dir, "articles") if row["content"] is not None
    ]
    unique_articles = [
        group[0] for group in group_by(articles, lambda row: row["content"]).values()
    ]
    counts = build_count_matrix(
        [list(filter(None, tokens(row["content"]))) for row in unique_articles]
    )
    return {
        row["record_id"]: vector / np.linalg.norm(vector)
        for row, vector in zip(unique_articles, counts * idf(counts))
        if vector.any()
    }


def pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squared_distances = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squared_distances, 0))


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the lowest node ID in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@cache
def _sha256_int(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest(), "big")
