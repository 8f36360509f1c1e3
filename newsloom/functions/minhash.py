"""SHA-256 MinHash signatures and LSH banding.

Hash ``i`` of a text is the minimum SHA-256 of ``<word>_<i>`` over its words. Two texts match on a
hash with probability equal to the Jaccard similarity of their word sets (Broder, 1997). The values
depend only on the words, so stored signatures are comparable across jobs and runs.

Built-in expressions would rehash a word for every text that contains it. Here each task caches its
word hashes and computes the minima for a whole Arrow batch at a time.
"""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat, lower, transform

from newsloom.functions.ids import digest
from newsloom.functions.word_sets import extract_distinct_words

NUM_HASHES = 10

# Maximum number of word hashes in a task's LRU cache, at 32 bytes each.
_HASH_CACHE_SIZE = 2**21


@dataclass(frozen=True)
class Banding:
    """Splits a signature into equal LSH bands of consecutive hashes; leftover hashes are unused."""

    bands: int
    hashes: int = NUM_HASHES

    def __post_init__(self) -> None:
        if not 1 <= self.bands <= self.hashes:
            raise ValueError(f"cannot cut {self.hashes} hashes into {self.bands} bands")

    @property
    def size(self) -> int:
        return self.hashes // self.bands

    def places(self) -> list[range]:
        """Return the range of signature indices for each band."""
        return [
            range(band * self.size, (band + 1) * self.size)
            for band in range(self.bands)
        ]


def signature(text: Column | str, hashes: int = NUM_HASHES) -> Column:
    """Return a struct of the text's ``distinct_words`` count and its MinHash ``signature``.

    The signature is an array of 32-byte big-endian hashes, or null if the text has no words.
    """
    if hashes < 1:
        raise ValueError("a signature needs at least one hash")

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _compute_batch_signatures(batches, hashes)

    return arrow_udf(compute_signatures, "distinct_words int, signature array<binary>")(
        text
    )


def signature_to_hex(signature_col: Column) -> Column:
    """Format each hash in a signature as 64 lower-case hex digits."""
    return transform(signature_col, lambda value: lower(F.hex(value)))


def band_keys(signature_col: Column, banding: Banding) -> Column:
    """Return one compact join key per band. Keys match exactly when all hashes in the band do."""
    return array(*[_key([signature_col[i] for i in band]) for band in banding.places()])


def signature_key(signature_col: Column) -> Column:
    """Return a compact equality key over all ten hashes, or null if the text has no words."""
    return band_keys(signature_col, Banding(1))[0]


def bucket_hashes(text: Column | str, banding: Banding) -> Column:
    """Return each band's published bucket id: the hex SHA-256 of ``[h0, h1, ...]`` in decimal.

    If the text has no words, every hash is formatted as ``inf``. Spark has no 256-bit numeric type,
    so the decimal conversion runs in Python.
    """
    band_ranges = banding.places()

    def hash_bands(min_hashes: list[bytes] | None) -> list[str]:
        decimal_hashes = [
            str(int.from_bytes(value, "big")) for value in min_hashes or []
        ]
        bands = (
            ", ".join(decimal_hashes[i] if decimal_hashes else "inf" for i in band)
            for band in band_ranges
        )
        return [hashlib.sha256(f"[{band}]".encode()).hexdigest() for band in bands]

    def compute_bucket_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signature_batch in _compute_batch_signatures(batches, banding.hashes):
            signatures = signature_batch.field("signature").to_pylist()
            yield pa.array(map(hash_bands, signatures), pa.list_(pa.string()))

    return arrow_udf(compute_bucket_hashes, "array<string>")(text)


def fast_band_keys(text: Column | str, banding: Banding, seed: int) -> Column:
    """Return one 64-bit key per band, using fast hashes suitable only for candidate generation.

    Each word is hashed once, and each hash function multiplies that value by a random odd number.
    The text must contain at least one word.
    """
    multipliers = np.random.default_rng(seed).integers(2**63, size=banding.hashes) | 1

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        word_lists = extract_distinct_words(texts)
        vocab_hashes = np.fromiter(
            map(zlib.crc32, _get_vocabulary(word_lists)), np.int64
        )
        word_hashes = vocab_hashes[word_lists.values.indices]
        starts = word_lists.offsets.to_numpy()[:-1]
        keys = np.zeros((len(texts), banding.bands), dtype=np.int64)
        for band, hash_indices in enumerate(banding.places()):
            for i in hash_indices:
                keys[:, band] ^= np.minimum.reduceat(
                    word_hashes * multipliers[i], starts
                )
        offsets = np.arange(0, keys.size + 1, banding.bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return arrow_udf(compute_band_keys, "array<bigint>")(text)


def _key(hashes: list[Column]) -> Column:
    return hashes[0] if len(hashes) == 1 else digest(concat(*hashes))


def _get_vocabulary(word_lists: pa.ListArray) -> list[bytes]:
    return word_lists.values.dictionary.cast(pa.binary()).to_pylist()


def _compute_batch_signatures(
    batches: Iterator[pa.Array], hashes: int
) -> Iterator[pa.StructArray]:
    suffixes = [f"_{i}".encode() for i in range(hashes)]

    @lru_cache(_HASH_CACHE_SIZE // hashes)
    def hash_word(word: bytes) -> bytes:
        return b"".join([hashlib.sha256(word + suffix).digest() for suffix in suffixes])

    for texts in batches:
        word_lists = extract_distinct_words(texts)
        vocab_hashes = np.frombuffer(
            b"".join(map(hash_word, _get_vocabulary(word_lists))), "S32"
        )
        signatures = _compute_min_hashes(word_lists, vocab_hashes.reshape(-1, hashes))
        columns = {
            "distinct_words": word_lists.value_lengths(),
            "signature": signatures,
        }
        yield pa.record_batch(columns).to_struct_array()


def _compute_min_hashes(
    word_lists: pa.ListArray, vocab_hashes: np.ndarray
) -> pa.ListArray:
    """For each word list, return the column-wise minimum of its words' rows in ``vocab_hashes``."""
    has_words = word_lists.value_lengths().to_numpy() > 0
    starts = word_lists.offsets.to_numpy()[:-1][has_words]
    word_ids = word_lists.values.indices.to_numpy()
    min_hashes = np.empty((len(starts), vocab_hashes.shape[1]), vocab_hashes.dtype)
    ranks = np.empty(len(vocab_hashes), np.int32)
    for i, values in enumerate(np.ascontiguousarray(vocab_hashes.T)):
        # Presort by the first eight bytes as an integer so the exact sort gets nearly sorted input.
        prefix_order = np.argsort(values.view(">u8")[::4].astype(np.uint64))
        sort_order = prefix_order[np.argsort(values[prefix_order], kind="stable")]
        ranks[sort_order] = np.arange(len(values))
        min_hashes[:, i] = values[
            sort_order[np.minimum.reduceat(ranks.take(word_ids), starts)]
        ]

    buffers = [None, pa.py_buffer(min_hashes.tobytes())]
    flat_hashes = pa.Array.from_buffers(pa.binary(32), min_hashes.size, buffers).cast(
        pa.binary()
    )
    offsets = np.concatenate(
        [[0], np.cumsum(has_words) * vocab_hashes.shape[1]]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat_hashes, mask=pa.array(~has_words))
