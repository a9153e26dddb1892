"""Work on a table of texts in ranges of ids, with facts about words from all other ranges.

A range holds some megabytes of text, so a task can hold it whole.  What all ranges
need to know of each other is exchanged as 64-bit hashes, packed into one row per block of
texts and ``slice`` of the hash values: a common word or phrase costs a slice one entry per
block and range, however many documents repeat it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_CHARS = 4_000_000
#: Hashes that one slice gets, roughly.
SLICE_HASHES = 1_000_000


def _limits(sizes: DataFrame, chars: int) -> list[float]:
    """First ``id`` of every range but the first, so that a range has ``chars`` characters at most, or one long text more."""
    fine = max(1, chars // 16)

    def steps(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            size = part.column(1).to_numpy()
            step = (np.cumsum(size) - size) // fine
            first = np.flatnonzero(np.append(True, step[1:] != step[:-1])) if len(step) else np.zeros(0, np.int64)
            if len(first):
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(first)), pa.array(np.add.reduceat(size, first))], ["id", "chars"])

    found = sizes.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(steps, "id double, chars long").toArrow().sort_by("id")
    limits, held = [], 0
    for first, size in zip(found["id"].to_pylist(), found["chars"].to_pylist()):
        if held and held + size > chars:
            limits.append(first)
            held = 0
        held += size
    return sorted(set(limits))


class Ranges:
    """Limits between ranges of ids.  ``bits`` of a hash name its slice.

    Rows with null ids come last, in ranges from number ``nulls`` on, to which their texts deal them.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, chars: int = RANGE_CHARS) -> None:
        sizes = docs.select(F.col(id_col).cast("double").alias("id"), F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"))
        total = sizes.agg(F.sum("chars").alias("all"), F.sum(F.when(F.col("id").isNull(), F.col("chars"))).alias("nulls")).first()
        size = total["all"] or 0
        self.text_col = text_col
        self.limits = _limits(sizes.where("id is not null"), chars) if size > chars else []
        self.nulls, self.null_ranges = len(self.limits) + 1, max(1, math.ceil((total["nulls"] or 0) / chars))
        self.bits = max(8, math.ceil(math.log2(max(1, size / 6 / SLICE_HASHES))))

    def add(self, docs: DataFrame, id_col: str, name: str) -> DataFrame:
        """``docs`` with the number of each row's range."""
        dealt = F.pmod(F.crc32(F.coalesce(F.col(self.text_col), F.lit("")).cast("binary")), F.lit(self.null_ranges))
        last = (F.lit(self.nulls) + dealt).cast("long")
        if not self.limits:
            return docs.withColumn(name, F.when(F.col(id_col).isNull(), last).otherwise(F.lit(0).cast("long")))
        key = f"{name}_id"
        dealt = Bucketizer(splits=[-math.inf, *self.limits, math.inf], inputCol=key, outputCol=name, handleInvalid="keep").transform(
            docs.withColumn(key, F.col(id_col).cast("double")))
        return dealt.withColumn(name, F.when(F.col(id_col).isNull(), last).otherwise(F.col(name).cast("long"))).drop(key)

    def slices(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slice numbers that sorted ``hashes`` fall into, and where each begins (one more at the end)."""
        own = hashes >> np.uint64(64 - self.bits)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        return own[first].astype(np.int64), np.append(first, len(own))

    def pack(self, hashes: np.ndarray) -> bytes:
        """Hashes of one slice without their first byte, which the slice's number tells."""
        return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()

    def unpack(self, number: int, packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // 7, 8), np.uint8)
        wide[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
        wide[:, 7] = number >> (self.bits - 8)
        return wide.view(np.uint64)[:, 0]
