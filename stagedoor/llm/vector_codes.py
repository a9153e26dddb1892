"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become whole numbers, vectors are cut into equal parts, and every part position
has a codebook of its own, learned by k-means.  All sums and distances that decide
anything are whole numbers, so the codes don't depend on how rows are partitioned.

Assigning a part again after its codebook moved rarely needs all entries.  Every part keeps,
besides its entry, the ``b`` entries that were closest next, with lower bounds of their
distances in ascending order, and one outer bound for all others.  When entries move, the
bounds loosen by the way they moved (the triangle inequality).  The first bound that exceeds the
distance to the part's own entry tells how many entries are still in question; only these are
measured.  ``b`` shrinks, batch by batch, to what the parts have needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir

SCALE = 256
#: Whole-number components up to this size have squared distances that a double holds exactly.
_DOUBLE_SAFE = 1 << 19
_LARGEST = 1 << 26
_HALF_MAX = 65504.0
_STATE = "id long, label {label}, whole binary, code binary, near binary, bounds binary"


def _down(x: np.ndarray) -> np.ndarray:
    """Half-precision number not above ``x``."""
    x = np.clip(x, 0, _HALF_MAX)
    half = x.astype(np.float16)
    return np.where(half > x, np.nextafter(half, np.float16(-1)), half)


def _up(x: np.ndarray) -> np.ndarray:
    """Half-precision number not below ``x``; infinite beyond their range."""
    half = np.minimum(x, _HALF_MAX).astype(np.float16)
    return np.where(half < x, np.nextafter(half, np.float16(np.inf)), half)


def _surely_less(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Whether ``upper < lower`` holds whatever the roundings on the way were."""
    return upper * (1 + 1e-9) + 1e-6 < lower


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances (n, k) of whole-number rows."""
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if peak < _DOUBLE_SAFE else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


@dataclass
class PartBounds:
    """One part position of many vectors: entry, next closest entries, and bounds of distances."""

    code: np.ndarray    # (n,) entry of each part
    near: np.ndarray    # (n, b) entries that were closest after it
    upper: np.ndarray   # (n,) at least the distance to the own entry
    lower: np.ndarray   # (n, b + 1) ascending; the last holds for all entries not in near

    @classmethod
    def measured(cls, parts: np.ndarray, entries: np.ndarray, b: int) -> PartBounds:
        """From the distances to all entries; ties go to the lower index."""
        far = squared_distances(parts, entries)
        order = np.argsort(far, axis=1, kind="stable")
        b = min(b, len(entries) - 1)
        roots = np.sqrt(np.take_along_axis(far, order[:, : b + 2], axis=1))
        lower = roots[:, 1:] if len(entries) > b + 1 else np.column_stack([roots[:, 1:], np.full(len(parts), np.inf)])
        return cls(order[:, 0], order[:, 1: b + 1], roots[:, 0], lower)

    def moved(self, parts: np.ndarray, entries: np.ndarray, steps: np.ndarray) -> tuple[PartBounds, np.ndarray]:
        """The same parts after every entry moved by ``steps``, and how many of ``near`` each had to measure (b + 1: all entries)."""
        upper = self.upper + steps[self.code]
        lower = self.lower - np.column_stack([steps[self.near], np.full(len(parts), steps.max(initial=0))])
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
        now = PartBounds(self.code.copy(), self.near.copy(), upper, lower)
        depths = np.zeros(len(parts), np.int64)
        unsure = np.flatnonzero(~_surely_less(upper, lower[:, 0]))
        now.upper[unsure] = np.sqrt(((parts[unsure] - entries[now.code[unsure]]) ** 2).sum(axis=1))
        depths[unsure] = (~_surely_less(now.upper[unsure, None], lower[unsure])).sum(axis=1)
        for depth in np.unique(depths[unsure]):
            rows = unsure[depths[unsure] == depth]
            if 0 < depth <= self.near.shape[1]:
                now._compare(rows, depth, parts, entries)
            elif depth:
                full = PartBounds.measured(parts[rows], entries, self.near.shape[1])
                now.code[rows], now.near[rows], now.upper[rows], now.lower[rows] = full.code, full.near, full.upper, full.lower
        return now, depths

    def closest(self, b: int) -> PartBounds:
        """With ``b`` of the near entries; the outer bound then holds for the others too."""
        return PartBounds(self.code, self.near[:, :b], self.upper, self.lower[:, : b + 1])

    def _compare(self, rows: np.ndarray, depth: int, parts: np.ndarray, entries: np.ndarray) -> None:
        """Measure the own entry and the first ``depth`` of near; no other can be closest."""
        asked = np.column_stack([self.code[rows], self.near[rows, :depth]])
        far = ((parts[rows, None, :] - entries[asked]) ** 2).sum(axis=2)
        order = np.lexsort((asked, far), axis=1)
        asked, roots = np.take_along_axis(asked, order, axis=1), np.sqrt(np.take_along_axis(far, order, axis=1))
        self.code[rows], self.near[rows, :depth] = asked[:, 0], asked[:, 1:]
        self.upper[rows] = roots[:, 0]
        self.lower[rows, :depth] = np.minimum(roots[:, 1:], self.lower[rows, depth][:, None])


def _binary(rows: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.nbytes // max(1, len(rows)))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


class Codebooks:
    """Entries (part, entry, position) and how far the last update moved each of them."""

    def __init__(self, entries: np.ndarray, steps: np.ndarray | None = None) -> None:
        self.entries, self.steps = entries, steps

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, whole: np.ndarray, b: int) -> list[PartBounds]:
        """Closest entries of all parts, by measuring them all."""
        return [PartBounds.measured(whole[:, number], entries, b) for number, entries in enumerate(self.entries)]

    def assign_again(self, whole: np.ndarray, state: list[PartBounds]) -> list[PartBounds]:
        """Closest entries of all parts; ``state`` is what the last assignment left."""
        moved = [part.moved(whole[:, number], self.entries[number], self.steps[number]) for number, part in enumerate(state)]
        depths, b = np.concatenate([depth for _, depth in moved]), state[0].near.shape[1]
        needed = depths[depths <= b]  # a longer list wouldn't have helped the others
        return [part.closest(max(1, int(np.quantile(needed, 0.99))) if len(needed) else b) for part, _ in moved]

    def updated(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """Every used entry becomes the mean of its parts, rounded down."""
        used = np.maximum(counts, 1)[:, :, None]
        fresh = np.where(counts[:, :, None] > 0, sums // used, self.entries)
        return Codebooks(fresh, np.sqrt(((fresh - self.entries) ** 2).sum(axis=2)))


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    clean = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = vectors.where(F.coalesce(clean, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usual = held.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return held.where(F.size("vector") == (usual["n"] if usual else 0))


def _whole(vectors: list | np.ndarray, parts: int) -> np.ndarray:
    """Whole-number components (n, parts, width)."""
    flat = np.floor(np.asarray(vectors, np.float64) * SCALE)
    if np.abs(flat).max(initial=0) >= _LARGEST:
        raise ValueError(f"vector components must be below {_LARGEST // SCALE}")
    return flat.astype(np.int64).reshape(len(flat), parts, -1)


def _totals(state: DataFrame, parts: int, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums (part, entry, position) and counts (part, entry) of the parts assigned to each entry."""
    slots = parts * k

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((slots, width + 1), np.int64)
        for batch in batches:
            slot = (_matrix(batch.column(1), np.uint8, parts).astype(np.int64) + np.arange(parts) * k).ravel()
            np.add.at(total[:, :width], slot, _matrix(batch.column(0), np.int32, parts, width).reshape(-1, width))
            total[:, width] += np.bincount(slot, minlength=slots)
        used = np.flatnonzero(total[:, width])
        place = (used[:, None] * (width + 1) + np.arange(width + 1)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[used].ravel())], ["place", "total"])

    found = state.select("whole", "code").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(slots * (width + 1), np.int64)
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(parts, k, width + 1)
    return total[:, :, :width], total[:, :, width]


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch whose rows keep equally many near entries."""
    lengths = pc.binary_length(batch.column("near")).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def compress_vectors(vectors: DataFrame, parts: int = 16, k: int = 64, rounds: int = 2, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable row.

    ``code`` has two hex digits per part; ``error`` is the squared distance between the
    whole-number vector and its codebook entries, ``label_error`` its sum over rows of equal labels
    (nulls together).  The codebooks start as the vectors of the ``k`` (256 at most) smallest ids and take
    ``rounds`` rounds of k-means.

    Left out are vectors that are null, empty, hold a null or non-finite component, or have
    another length than most.  Repeated rows count each; of several vectors with one id the
    smallest can start a codebook.  Rows with a null id get codes but start none; without any id, or without
    rows, the result is empty.  Components must be below 2**18 in size.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    held = _usable(vectors, id_col, vector_col, label_col)
    label_type = held.schema["label"].dataType.simpleString()
    first = [r["id"] for r in held.where("id is not null").select("id").distinct().orderBy("id").limit(k).collect()]
    start = held.where(F.col("id").isin(first)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    if not start:
        return held.limit(0).select(F.col("id").alias(id_col), "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                                    F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    if len(start[0]["vector"]) % parts:
        raise ValueError(f"vectors of {len(start[0]['vector'])} components can't be cut into {parts} equal parts")
    books = Codebooks(_whole([r["vector"] for r in start], parts).transpose(1, 0, 2).copy())
    k, width = books.entries.shape[1:]
    schema = _STATE.format(label=label_type)

    def pack(batch: pa.RecordBatch, whole: np.ndarray, found: list[PartBounds]) -> pa.RecordBatch:
        bounds = np.stack([np.column_stack([_up(part.upper), _down(part.lower)]) for part in found], axis=1).astype(np.float16)
        code, near = (np.stack(held, axis=1).astype(np.uint8) for held in ([part.code for part in found], [part.near for part in found]))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(_binary, (whole.astype(np.int32), code, near, bounds))],
                                          ["id", "label", "whole", "code", "near", "bounds"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = _whole(batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1), parts)
                yield pack(batch, whole, books.assign(whole, max(1, k // 4)))

    def again(books: Codebooks, last: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (run for whole_batch in batches for run in _runs(whole_batch)):
                whole = _matrix(batch.column(2), np.int32, parts, width).astype(np.int64)
                code = _matrix(batch.column(3), np.uint8, parts).astype(np.int64)
                near = _matrix(batch.column(4), np.uint8, parts, len(batch.column(4)[0].as_py()) // parts).astype(np.int64)
                bounds = _matrix(batch.column(5), np.float16, parts, near.shape[2] + 2).astype(np.float64)
                found = books.assign_again(whole, [PartBounds(code[:, p], near[:, p], bounds[:, p, 0], bounds[:, p, 1:]) for p in range(parts)])
                yield codes(batch, whole, found) if last else pack(batch, whole, found)

        def codes(batch: pa.RecordBatch, whole: np.ndarray, found: list[PartBounds]) -> pa.RecordBatch:
            code = np.stack([part.code for part in found], axis=1)
            error = ((whole - books.entries[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
            text = [row.tobytes().hex() for row in code.astype(np.uint8)]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text), pa.array(error)], ["id", "label", "code", "error"])

        return assign

    state = held.mapInArrow(begin, schema).checkpoint()
    for number in range(rounds):
        if number:
            state = state.mapInArrow(again(books, last=False), schema).checkpoint()
        books = books.updated(*_totals(state, parts, k, width))
    coded = state.mapInArrow(again(books, last=True), f"id long, label {label_type}, code string, error long").checkpoint()
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
