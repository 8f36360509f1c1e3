"""Pack small records into arrays so that billions of them can be shuffled efficiently.

Shuffling a two-number record as its own row costs several times its size, plus a microsecond or two
on both write and read. A packet is a single row holding all of an input batch's records for a block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from newsloom.llm.ragged import (
    get_bytes_and_offsets,
    find_runs,
    stable_argsort,
    to_binary_array,
)
from newsloom.operators.stages import task_count

# A task holds one full block in memory at a time, at about 100 bytes per record.
_RECORDS_PER_BLOCK = 1_000_000


def choose_block_count(spark: SparkSession, num_records: int) -> int:
    """Return a block count that uses every core and keeps blocks small at any input size."""
    return max(task_count(spark), num_records // _RECORDS_PER_BLOCK)


def group_by_block(packets: DataFrame) -> GroupedData:
    """Group by block, assigning blocks to partitions round-robin to avoid hash partitioning skew."""
    return packets.repartitionById(task_count(packets.sparkSession), "block").groupBy(
        "block"
    )


class PacketLayout:
    """The field names and numpy dtypes of the records in a packet."""

    def __init__(self, **fields: type) -> None:
        self._fields = fields
        self.schema = ", ".join(["block int", *(f"{name} binary" for name in fields)])

    def pack(self, blocks: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per block, in input order, which usually compresses well."""
        order = stable_argsort(blocks)
        starts, lengths = find_runs(blocks[order])
        packed = [
            to_binary_array(values[order].astype(dtype, copy=False), lengths)
            for values, dtype in zip(fields, self._fields.values(), strict=True)
        ]
        block_ids = blocks[order[starts]].astype(np.int32)
        return pa.record_batch([block_ids, *packed], ["block", *self._fields])

    def unpack(self, packets: pa.Table) -> list[np.ndarray]:
        """Unpack all records in the packets into one array per field."""
        return [
            get_bytes_and_offsets(packets[name].combine_chunks())[0].view(dtype)
            for name, dtype in self._fields.items()
        ]
