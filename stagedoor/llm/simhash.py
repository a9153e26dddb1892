"""Near-duplicate texts by SimHash, linked exactly with vantage-point trees.

A text's fingerprint takes the majority of each bit over the hashes of its shingles.
Two fingerprints are near if they differ in at most ``max_bits`` bits, and near texts,
followed transitively, form a group.

Finding the near pairs: the 64 bits are cut into segments.  If two fingerprints differ
in at most ``max_bits`` bits, they differ in at most ``max_bits // SEGMENTS`` bits of one
segment.  So each segment has a vantage-point tree, which splits its values by
their Hamming distance to chosen values.  A fingerprint is at home in one leaf and
visits every other leaf that the triangle inequality does not rule out for that small
distance.  Each leaf compares its own fingerprints with all that are there, on all 64
bits.  Only the branching is learned from a sample; the pairs found are exact and complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.llm.tokens import Words, blocks
from stagedoor.operators.components import connected_components

SEGMENTS = 3
LEAF_ROWS = 2048
#: Fingerprints that the trees' vantage points and medians are taken from.
TREE_SAMPLE = 50_000


def _shingle_bounds(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each shingle, and the number of shingles per text."""
    counts = words.counts
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.arange(per_text.sum()) + np.repeat(words.offsets[:-1] - (np.cumsum(per_text) - per_text), per_text)
    last = np.minimum(first + width, np.repeat(words.offsets[1:], per_text)) - 1
    return first, last, per_text


def fingerprints(words: Words, width: int) -> np.ndarray:
    """64-bit SimHash of each text of a block; 0 for texts without words."""
    keep = np.zeros(len(words.data) + 1, bool)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside, dtype=np.int8).astype(bool)
    keep |= inside
    keep[words.ends] = True
    spaced = np.where(inside, np.append(words.data, np.uint8(32)), np.uint8(32))
    # A text's last word can touch the next text; no shingle reaches across.
    place = np.concatenate([[0], np.cumsum(keep)])
    plain = spaced[keep].tobytes()
    first, last, per_text = _shingle_bounds(words, width)
    begin, end = place[words.starts[first]].tolist(), place[words.ends[last]].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], 42) for a, b in zip(begin, end)), np.uint64, len(begin))
    found = np.zeros(words.rows, np.uint64)
    some = np.flatnonzero(per_text)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at = (np.cumsum(per_text) - per_text)[some]
        ones = np.add.reduceat(bits, at, axis=0, dtype=np.uint32)
        major = np.packbits(ones * 2 > per_text[some][:, None], axis=1, bitorder="little")
        found[some] = np.ascontiguousarray(major).view(np.uint64)[:, 0]
    return found


def simhash(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprints(words, width) for words in blocks(part.column(1), lower=True)]
            found = np.concatenate(prints).view(np.int64) if prints else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(batches, "doc_id long, print long")


class SegmentTree:
    """Vantage-point tree over one segment of the bits."""

    def __init__(self, sample: np.ndarray, shift: int, bits: int, depth: int, seed: int) -> None:
        self.shift, self.mask = np.uint64(shift), np.uint64((1 << bits) - 1)
        self.leaves = 0
        self.root = self._grow(np.unique(self._values(sample)), depth, np.random.default_rng(seed))

    def _values(self, prints: np.ndarray) -> np.ndarray:
        return (prints >> self.shift) & self.mask

    def _grow(self, values: np.ndarray, depth: int, random: np.random.Generator):
        if depth and len(values) > 1:
            vantage = random.choice(values)
            far = np.bitwise_count(values ^ vantage)
            median = int(np.median(far))
            if (far > median).any():
                return (vantage, median, self._grow(values[far <= median], depth - 1, random),
                        self._grow(values[far > median], depth - 1, random))
        self.leaves += 1
        return self.leaves - 1

    def visits(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, at home) of every leaf that may hold values within ``radius``."""
        found: list[tuple[np.ndarray, int, np.ndarray]] = []
        values = self._values(prints)

        def walk(node, rows: np.ndarray, home: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, int):
                found.append((rows, node, home))
                return
            vantage, median, inside, outside = node
            far = np.bitwise_count(values[rows] ^ vantage).astype(np.int64)
            near, away = far - radius <= median, far + radius > median
            walk(inside, rows[near], (home & (far <= median))[near])
            walk(outside, rows[away], (home & (far > median))[away])

        walk(self.root, np.arange(len(prints)), np.ones(len(prints), bool))
        return (np.concatenate([r for r, _, _ in found]), np.concatenate([np.full(len(r), leaf) for r, leaf, _ in found]),
                np.concatenate([h for _, _, h in found]))


def leaf_groups(prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a leaf, the first one (by position) that links lead to."""
    label = np.arange(len(prints))
    own = np.flatnonzero(home)
    step = max(1, 1_000_000 // max(1, len(prints)))
    for low in range(0, len(own), step):
        rows = own[low: low + step]
        a, b = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[None, :]) <= max_bits)
        a = rows[a]
        a, b = a[a != b], b[a != b]
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node``, ``group`` memberships that connect all near ones of the distinct ``print`` values."""
    count = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / LEAF_ROWS)))
    share = min(1.0, TREE_SAMPLE / max(1, count))
    picked = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * TREE_SAMPLE)
    sample = picked.toArrow()["print"].to_numpy().astype(np.int64).view(np.uint64)
    edges = [round(64 * k / SEGMENTS) for k in range(SEGMENTS + 1)]
    trees = [SegmentTree(sample, low, high - low, depth, seed=low) for low, high in zip(edges, edges[1:])]
    radius = max_bits // SEGMENTS

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, tree in enumerate(trees if len(values) else []):
                rows, leaf, home = tree.visits(values, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((leaf * SEGMENTS + number).astype(np.int64)), pa.array(values[rows].view(np.int64)), pa.array(home)],
                    ["leaf", "print", "home"])

    def link(leaf: pa.Table) -> pa.Table:
        values = leaf["print"].to_numpy().view(np.uint64)
        label = leaf_groups(values, leaf["home"].to_numpy(), max_bits)
        linked = np.isin(label, np.flatnonzero(np.bincount(label, minlength=len(label)) > 1))
        return pa.table({"node": values[linked].view(np.int64), "group": values[label[linked]].view(np.int64)})

    return (prints.mapInArrow(deal, "leaf long, print long, home boolean")
            .groupBy("leaf").applyInArrow(link, "node long, group long"))


def near_duplicate_groups(docs: DataFrame, width: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id that near fingerprints lead to, the row's own
    included.  Texts are compared with A-Z in lower case, by shingles of ``width`` words (a
    shorter text is one shingle).  Null, empty and blank texts have fingerprint 0, which is
    linked like any other.  Repeated rows stay; rows with a null id take part, and their
    group is null only if it has no id at all.  Other columns are left out.
    """
    # Pinned, as the trees are read several times and texts should be hashed once.
    prints = simhash(docs, width, id_col, text_col).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(distinct.select(F.col("print").alias("node")), near_links(distinct.select("print"), max_bits))
    parts = parts.withColumnRenamed("node", "print").join(distinct, "print")
    least = parts.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = parts.join(least, "component").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents, with all their columns, that have the smallest ``doc_id`` of their group.

    Of repeated rows with one id the one with the smallest text stays.  Rows with a null id can't be told
    from each other in a group; only exact repetitions of their text go.  Null, empty and blank texts are near
    each other, so of those with ids one stays.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), width, max_bits)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    first = Window.partitionBy("id", "unnamed").orderBy("text")
    rows = docs.join(others, "doc_id", "left_anti").select(  # packed, so that no column can clash
        F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), "text",
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"))
    return rows.withColumn("number", F.row_number().over(first)).where("number = 1").select("doc.*").select(docs.columns)
