"""Window ranges, serialised into compressed blocks that are much cheaper to shuffle than rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tidewharf.llm.arrays import batch_by_size, is_run_start, iter_rows, mix64

RANGES_PER_BUCKET = 250_000
MAX_FAN_OUT = 4096

# A range is `count` consecutive windows of a document. Its key is the anchor hash while its role is
# OPEN, and the routing key (`home`) once its role is REFERENCE or QUERY.
RANGE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("first", "i4"), ("count", "i4"), ("role", "i8")]
)
OPEN, CROWDED, REFERENCE, QUERY = range(4)

PARCELS = "bucket long, ranges binary"


class RangePartitioner(NamedTuple):
    """Partitions ``OPEN`` ranges by key, and all other ranges by document id.

    With very many buckets, a task would emit only one or two ranges per bucket. The shuffle
    therefore runs in enough stages (``hops``) to keep each stage's fan-out within ``MAX_FAN_OUT``.
    """

    fan_out: int
    hops: int

    @classmethod
    def serving(cls, min_buckets: int) -> RangePartitioner:
        """Create a partitioner with at least ``min_buckets`` buckets."""
        hops = max(math.ceil(math.log(min_buckets, MAX_FAN_OUT)), 1)
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self.fan_out**self.hops

    def pack(
        self, ranges: np.ndarray, hop: int = 0, parent_bucket: int = 0
    ) -> pa.Table:
        """Serialise the ranges into one compressed block per bucket, using the ``PARCELS`` schema.

        Keys of ``OPEN`` ranges are modified in place to drop the part now encoded in the bucket id.
        """
        is_open = ranges["role"] == OPEN
        doc_keys = mix64(ranges["doc_id"]) // np.uint64(self.fan_out**hop)
        remaining_keys, sub_buckets = np.divmod(
            np.where(is_open, ranges["key"], doc_keys), self.fan_out
        )
        ranges["key"] = np.where(is_open, remaining_keys, ranges["key"])

        order = np.argsort(sub_buckets.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(is_run_start(sub_buckets[order]))
        range_bytes = ranges.take(order).view(np.uint8).reshape(-1, RANGE.itemsize)
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(part.T.tobytes()) for part in np.split(range_bytes, starts)[1:]
        ]
        buckets = parent_bucket * self.fan_out + sub_buckets[order[starts]].astype(
            np.int64
        )
        return pa.table({"bucket": buckets, "ranges": pa.array(blocks, pa.binary())})

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle blocks packed at hop 0 through the remaining hops and group them by bucket."""
        for hop in range(1, self.hops):
            shuffled = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            blocks = shuffled.mapInArrow(partial(self._repack, hop), PARCELS)
        return blocks.groupBy("bucket")

    def _repack(
        self, hop: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
            unpacked = (unpack_ranges([block]) for _, block in rows)
            for arrays in batch_by_size(unpacked, RANGES_PER_BUCKET, len):
                yield from self.pack(concat_ranges(arrays), hop, bucket).to_batches()


def unpack_ranges(blocks: Iterable[bytes]) -> np.ndarray:
    """Decompress the blocks into a single array of ranges."""
    decompress = zstandard.ZstdDecompressor().decompress
    return concat_ranges(
        np.frombuffer(decompress(block), np.uint8).reshape(RANGE.itemsize, -1).T.ravel()
        for block in blocks
    )


def concat_ranges(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate range arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(RANGE)
