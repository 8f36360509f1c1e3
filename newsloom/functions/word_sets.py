"""Word sets for duplicate detection.

Text is split on Unicode whitespace, preserving case and punctuation. A set is serialized as a
string of sorted, space-separated words, which is a third of the size of an array. Two such strings
are equal exactly when their sets are. Arrow splits and sorts a whole batch of texts several times
faster than regular expressions and array functions do row by row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, split

# Non-ASCII Unicode whitespace.
_UNICODE_SPACE_PATTERN = (
    r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def word_set(text: Column | str) -> Column:
    """Return a struct of the text's serialized set of ``words`` and ``distinct_words`` count."""

    def compute_word_sets(texts: pa.Array) -> pa.Array:
        word_lists = extract_distinct_words(texts)
        joined_words = pc.binary_join(word_lists.cast(pa.list_(pa.string())), " ")
        columns = {"words": joined_words, "distinct_words": word_lists.value_lengths()}
        return pa.record_batch(columns).to_struct_array()

    return arrow_udf(compute_word_sets, "words string, distinct_words int")(text)


def word_set_to_array(words: Column | str) -> Column:
    """Split a serialized word set into an array. The set must not be empty."""
    return split(words, " ")


def extract_distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return each text's sorted distinct words, dictionary-encoded with the batch's vocabulary.

    Null text yields an empty list.
    """
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts.fill_null(""), _UNICODE_SPACE_PATTERN, " ")
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1

    # Pack the row index (high bits) and word rank (low bits) so one sort orders every row's words.
    packed_keys = np.sort(row_indices << 32 | ranks[encoded.indices.to_numpy()])
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32).astype(
        np.int32
    )
    words = pa.DictionaryArray.from_arrays(
        packed_keys.astype(np.int32), encoded.dictionary.sort()
    )
    return pa.ListArray.from_arrays(offsets, words)
