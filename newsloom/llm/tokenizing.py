"""Tokenizer files, and encoding batches of texts with the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsloom.llm.piece_memo import PieceCache
from newsloom.llm.ragged import to_list_array

# The library keeps about a hundred bytes per token, so it is given little at a time.
_WORD_BATCH_SIZE = 128
_TEXT_BATCH_SIZE = 8

# A rare word of one token, which ends each word when many are encoded as one text.
_MARKER = "~"

_ID_LIST_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts: nothing is added, cut off or padded, and null counts as empty.

    The file is read where the encoder is made, so executors need no copy of it. If the tokenizer
    ends its words at white space and drops it, the library sees each different word only once.
    """

    def __init__(self, path: str) -> None:
        self._spec = Path(path).read_text(encoding="utf-8")
        self._memo = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        if not self._drops_white_space:
            return _encode_in_batches(self._encode_each, _TEXT_BATCH_SIZE, texts)
        words = pc.ascii_split_whitespace(texts)
        encode_new = partial(_encode_in_batches, self._encode_words, _WORD_BATCH_SIZE)
        pieces = words.values.cast(pa.binary())
        return self._memo.encode(pieces, words.offsets.to_numpy(), encode_new)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = [
            "in",
            "the",
            "e",
            "nd",
            "1",
            "2",
            ".",
            ".",
            "'",
            "s",
            "",
            _MARKER,
            *added,
        ]
        probe = "".join(space + word for space in string.whitespace for word in words)
        apart = [token for word in probe.split() for token in self._ids(word)]
        return self._ids(probe) == apart and len(self._ids(_MARKER)) == 1

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), _ID_LIST_TYPE)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """One call for all words, which costs a third less, unless a word holds the mark itself."""
        ids = np.array(self._ids(f" {_MARKER} ".join([*words, ""])), np.int32)
        ends = np.flatnonzero(ids == ids[-1])
        if len(ends) != len(words):
            return self._encode_each(words)
        return to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], size: int, texts: pa.Array
) -> pa.Array:
    groups = (
        texts.slice(start, size).cast(pa.string())
        for start in range(0, len(texts), size)
    )
    return pa.chunked_array(
        [encode(g.to_pylist()) for g in groups], _ID_LIST_TYPE
    ).combine_chunks()
