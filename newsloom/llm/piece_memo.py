"""Cache token ids to avoid re-encoding repeated pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PieceCache:
    """A cache of token ids by text piece that stops growing once it reaches ``most_bytes``.

    Frequent pieces appear early, so there is no eviction. Caching never changes the result.
    """

    def __init__(self, most_bytes: int = 48 << 20) -> None:
        self._most_bytes = most_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        pieces: pa.BinaryArray,
        offsets: np.ndarray,
        encode_uncached: Callable[[pa.BinaryArray], pa.ListArray],
    ) -> pa.ListArray:
        """Return token ids per text, where text ``i`` is ``pieces[offsets[i]:offsets[i + 1]]``."""
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary
        cache_to_unique = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_unique >= 0)
        positions = np.full(len(unique_pieces), -1)
        positions[cache_to_unique[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(hits) + np.arange(len(misses))

        new_pieces = unique_pieces.take(misses)
        new_ids = encode_uncached(new_pieces)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids])
        if self._pieces.nbytes + self._ids.nbytes < self._most_bytes:
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, new_ids])

        ordered_ids = ids.take(positions[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(offsets), ordered_ids.values
        )
