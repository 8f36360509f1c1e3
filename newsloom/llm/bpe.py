"""Byte-level BPE encoding and decoding with vectorized NumPy merge rounds.

The symbols of all distinct words in a batch are stored in one flat array. Each round merges the
lowest-ranked pair in every word, then looks up the ranks of the new pairs by binary search over
the sorted pair keys. Token ids and decoded texts match those of the ``tokenizers`` library.

Rows are processed independently with no shuffle, so duplicate rows, null ids and other columns
pass through; an input column with the same name as an output is replaced. Null and empty texts
both encode to an empty list. Texts are never truncated, and an empty input returns no rows.
"""

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from newsloom.llm.corpus import broadcast, with_derived_columns
from newsloom.llm.piece_memo import PieceCache
from newsloom.llm.ragged import (
    get_bytes_and_offsets,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    to_binary_array,
    to_list_array,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max

# English contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Tokenizer model options that would change the token ids in ways not implemented here.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairCodec:
    """Byte-level BPE codec for a tokenizer file. Table sizes depend only on the vocabulary."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._size = max([*vocabulary.values(), *self._added.values()]) + 1
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pair_keys = [
            vocabulary[left] * self._size + vocabulary[right] for left, right in merges
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        # A sentinel greater than every pair key keeps binary search results in bounds.
        self._keys = np.sort([*pair_keys, self._size**2])
        self._ranks = np.append(np.argsort(pair_keys), _NO_MERGE).astype(np.int32)

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {i: token.encode() for token, i in self._added.items()} | {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocabulary.items()
            if token not in self._added
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._size + 1)]
        )
        self._classes = _character_classes()
        self._memo = PieceCache(16 << 20)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. An added token, such as end-of-text, maps to one id."""
        data, offsets = get_bytes_and_offsets(texts)
        starts = self._word_starts(data, offsets)
        words = to_binary_array(data, np.diff(starts, append=len(data)))
        return self._memo.encode(
            words, np.searchsorted(starts, offsets), self._encode_words
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size
        )
        data, offsets = get_bytes_and_offsets(self._spellings.take(lookup_ids))
        text_bytes = to_binary_array(
            data, np.diff(offsets[lengths_to_offsets(list_lengths(ids))])
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets of words: runs of one character class plus an optional leading space."""
        text = data.tobytes().decode()
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer((text + "\0\0\0").encode("utf-32-le"), np.uint32)
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        added_spans = [
            match.span()
            for match in re.finditer("|".join(added_patterns) or "(?!)", text)
        ]
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[np.searchsorted(byte_offsets, offsets)] = True
        is_boundary[np.array(added_spans, int)] = True

        char_classes = self._classes.take(code_points)
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == _SPACE) & is_word_start[1:] & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_space
        is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(char)) & ~is_boundary[matches + i]
                ]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_word_start[: len(text)])]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        # Each token id is stored at the position of its first byte; other positions are set to -1.
        token_ids = self._byte_ids[data]
        for token, token_id in self._added.items():
            if (word_id := words.index(token.encode()).as_py()) >= 0:
                token_ids[offsets[word_id] : offsets[word_id + 1]] = -1
                token_ids[offsets[word_id]] = token_id
        positions = np.flatnonzero(token_ids >= 0)
        word_ids = parent_indices(np.diff(offsets))[positions]
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        is_stale = np.ones(len(positions), bool)

        while len(positions):
            pair_idx = np.flatnonzero(is_stale[:-1] & (word_ids[:-1] == word_ids[1:]))
            ranks[pair_idx] = self._rank(
                token_ids[positions[pair_idx]], token_ids[positions[pair_idx + 1]]
            )
            starts, lengths = find_runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            token_ids[positions[merge_idx]], token_ids[positions[merge_idx + 1]] = (
                self._merged[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx], is_active[merge_idx + 1] = _NO_MERGE, False
            is_stale = np.zeros(len(positions), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            is_stale = is_stale[active_idx]

        token_positions = np.flatnonzero(token_ids >= 0)
        return to_list_array(
            token_ids[token_positions],
            np.diff(np.searchsorted(token_positions, offsets)),
        )

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        key_idx = np.searchsorted(self._keys, pair_keys)
        return np.where(
            self._keys[key_idx] == pair_keys, self._ranks[key_idx], _NO_MERGE
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``."""
    codec_bc = broadcast(docs.sparkSession, codec)
    return with_derived_columns(
        docs, ["text"], lambda text: [codec_bc.value.encode(text)], "ids array<int>"
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, or an empty string if ``ids`` is null."""
    codec_bc = broadcast(df.sparkSession, codec)
    return with_derived_columns(
        df, ["ids"], lambda ids: [codec_bc.value.decode(ids)], "decoded string"
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply ``encode`` and then ``decode`` without sending the ids to the JVM in between."""
    codec_bc = broadcast(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec_bc.value.encode(texts)
        return [ids, codec_bc.value.decode(ids)]

    return with_derived_columns(
        docs, ["text"], encode_and_decode, "ids array<int>, decoded string"
    )


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    starts, lengths = find_runs(pair_idx - np.arange(len(pair_idx)))
    return pair_idx[(pair_idx - np.repeat(pair_idx[starts], lengths)) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that ``tokenizers`` was built with."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            characters
        )
        char_classes[list(map(ord, members))] = char_class
    return char_classes


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without a normalizer or word affixes is supported"
        )
