"""A fixed-size bitmap of hashed numbers, to drop rows in the scan that a later join would drop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import mix

_BITS = 23


class Sieve:
    """One megabyte, however many numbers it holds; fuller ones let more strangers through, and never drop a member."""

    def __init__(self, shared):
        self.shared = shared

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Sieve:
        rows = df.select(F.col(column).cast("long").alias("x")).mapInArrow(_places, "word int, bits long")
        bitmap = np.zeros(1 << _BITS - 6, np.int64)
        for r in rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
            bitmap[r.word] = r.bits
        return cls(df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64)))

    def has(self, numbers: np.ndarray) -> np.ndarray:
        """For each 64-bit number, whether it may be a member."""
        place = _place(numbers)
        return self.shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """The rows whose number in ``column`` may be a member; null never is."""

        def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch.column(column)
                known = self.has(numbers.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                yield batch.filter(pc.and_(pa.array(known), numbers.is_valid()))

        return df.mapInArrow(some, df.schema)


def _place(numbers: np.ndarray) -> np.ndarray:
    return mix(numbers) >> np.uint64(64 - _BITS)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bitmap = np.zeros(1 << _BITS - 6, np.uint64)
    for batch in batches:
        place = _place(batch.column(0).drop_null().to_numpy().view(np.uint64))
        np.bitwise_or.at(bitmap, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    used = np.flatnonzero(bitmap)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(bitmap[used].view(np.int64))], ["word", "bits"])
