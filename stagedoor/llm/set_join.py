"""Near-duplicate texts by the similarity of their word runs, found with chosen-path trees.

A text is the set of its distinct runs of ``width`` words.  Texts with equal sets are joined first and
stand for one from then on.

Candidates: each set has minwise tokens, one per hash function, and two sets share a token with a chance of
their similarity.  A tree's root chooses two tokens and sends every text to the two
branches named by its values.  Branches with more than ``NODE_TEXTS`` texts choose two tokens again.
Two sets of similarity 0.85 stay together in some branch of a tree with a chance of 97 % at
any depth, so ``TREES`` independent trees miss one pair in some ten million.  If a branch hardly shrinks,
its texts are dealt to blocks instead, and every two blocks meet.

Small branches are compared exhaustively, first by their tokens.  What could be linked through these forms
clusters, and in a cluster all links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.tokens import Words, blocks, mix, window_fits, windows
from stagedoor.operators.components import connected_components
from stagedoor.session import ensure_checkpoint_dir

TREES = 5
TOKENS = 64
NODE_TEXTS = 4096
#: A branch that keeps more than this share of its parent's texts isn't worth branching again.
SHRINKS = 0.7
#: Standard deviations by which the share of equal tokens may fall short of the similarity.
SLACK = 5.0
_FACTORS = mix(np.arange(1000, 1000 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def run_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs, ascending, and where each text's begin (one more at the end).

    A text of fewer words is one run.
    """
    hashes, counts = words.hashes(), words.counts
    runs = windows(hashes, width)
    fits = np.append(np.cumsum(window_fits(words.offsets, width)), 0)
    runs = runs[window_fits(words.offsets, width)]
    found, sizes = [np.zeros(0, np.uint64)], np.zeros(words.rows + 1, np.int64)
    short = {n: windows(hashes, n) for n in range(1, width) if (counts == n).any()}
    for text, n in enumerate(counts.tolist()):
        low = words.offsets[text]
        if n >= width:
            before = fits[low - 1] if low else 0
            own = np.unique(runs[before: before + n - width + 1])
        else:
            own = short[n][low: low + 1] if n else found[0]
        found.append(own)
        sizes[text + 1] = len(own)
    return np.concatenate(found), np.cumsum(sizes)


def minwise(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest hash of every (non-empty) set under each of the hash functions."""
    return np.stack([mix(np.minimum.reduceat(hashes * factor, offsets[:-1])) for factor in _FACTORS], axis=1)


def _set_hashes(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two independent hashes of every set."""
    return [np.add.reduceat(mix(hashes + np.uint64(salt)), starts[:-1]).view(np.int64) for salt in (1, 2)]


def _sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: its set, two hashes of the set, one byte of each token, and its branches at the trees' roots."""
    names = ["doc_id", "n", "key", "check", "bytes", "nodes"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for words in blocks(part.column(1), lower=True):
                hashes, offsets = run_sets(words, width)
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                columns = [pa.nulls(words.rows, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))]
                if len(some):
                    starts = np.append(offsets[:-1][some], offsets[-1])
                    tokens = minwise(hashes, starts)
                    roots = mix(tokens[:, : 2 * TREES] + np.arange(2 * TREES, dtype=np.uint64)).view(np.int64)
                    held = [*_set_hashes(hashes, starts), [row.tobytes() for row in tokens.astype(np.uint8)], roots.tolist()]
                    place = np.full(words.rows, -1)
                    place[some] = np.arange(len(some))
                    take = pa.array(place, mask=place < 0)
                    columns = [pa.array(values, empty.type).take(take) for values, empty in zip(held, columns)]
                ids = part.column(0).slice(words.first, words.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *columns], names)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        batches, "doc_id long, n long, key long, check long, bytes binary, nodes array<long>")


def _distinct_sets(docs: DataFrame, width: int, text_col: str) -> DataFrame:
    """``key``, ``check`` and the packed hashes of every distinct set."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for words in blocks(part.column(0), lower=True):
                hashes, offsets = run_sets(words, width)
                starts = np.unique(offsets)
                if len(starts) > 1:
                    keys, checks = _set_hashes(hashes, starts)
                    first, packed = np.unique(keys, return_index=True)[1], hashes.tobytes()
                    runs = [packed[8 * starts[k]: 8 * starts[k + 1]] for k in first]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(checks[first]), pa.array(runs)], ["key", "check", "runs"])

    return docs.select(text_col).mapInArrow(batches, "key long, check long, runs binary").dropDuplicates(["key", "check"])


def _branches(texts: DataFrame) -> DataFrame:
    """``node``, ``row``: texts that must be compared with each other, ``NODE_TEXTS`` at most per node."""
    tokens = texts.select("row", "bytes")
    level = (texts.select("key", "check", "row", F.explode("nodes").alias("node"))
             .groupBy("node", "key", "check").agg(F.min("row").alias("row")).select("node", "row", F.lit(float("inf")).alias("parent")))
    small = []
    while True:
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = level.join(sizes, "node").checkpoint()
        small.append(sized.where(F.col("size") <= NODE_TEXTS).select("node", "row"))
        large = sized.where(F.col("size") > NODE_TEXTS)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, small)
        stuck = F.col("size") > SHRINKS * F.col("parent")
        small.append(_met_blocks(large.where(stuck)))
        chosen = F.explode(F.array(*(F.pmod(F.xxhash64("node", F.lit(j)), F.lit(TOKENS)).cast("int") for j in range(2))))
        level = (large.where(~stuck).join(tokens, "row").select("node", "row", "size", "bytes", chosen.alias("token"))
                 .select(F.xxhash64("node", "token", F.expr("substring(bytes, token + 1, 1)")).alias("node"), "row",
                         F.col("size").cast("double").alias("parent")).distinct())


def _met_blocks(large: DataFrame) -> DataFrame:
    """Texts of large nodes in blocks, so that every two blocks share a node."""
    count = F.ceil(F.col("size") * 2 / NODE_TEXTS * 1.1)  # with room for blocks above the mean
    dealt = large.select("node", "row", count.alias("count"), F.pmod(F.xxhash64("row"), count).alias("own"))
    met = dealt.select("node", "row", "own", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("other"))
    return met.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "row")


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def token_clusters(nodes: np.ndarray, tokens: np.ndarray, least: int) -> np.ndarray:
    """For rows sorted by node, the first row that chains of pairs with ``least`` equal tokens lead to."""
    label = np.arange(len(nodes))
    last = np.searchsorted(nodes, nodes, "right")
    at, apart = np.arange(len(nodes)), 1
    while len(at := at[at + apart < last[at]]):
        a = at[label[at] != label[at + apart]]
        near = (tokens[a] == tokens[a + apart]).sum(axis=1) >= least
        label = _join_labels(label, a[near], a[near] + apart)
        apart += 1
    return label


def confirmed_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For the sets of a cluster, the first set that links lead to: 100 * shared >= ``percent`` * all runs."""
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    step = min(columns, max(256, (1 << 24) // len(sets))) or 1
    for low in range(0, columns, step):
        part = slice(*np.searchsorted(column, [low, low + step]))
        held = np.zeros((len(sets), step), np.float32)
        held[row[part], column[part] - low] = 1
        common += held @ held.T
    a, b = np.nonzero(np.triu(common, 1))
    both = common[a, b].astype(np.int64)
    linked = 100 * both >= percent * (sizes[a] + sizes[b] - both)
    return _join_labels(np.arange(len(sets)), a[linked], b[linked])


def _dealt(rows: DataFrame, column: str, size: int) -> DataFrame:
    """``rows`` with ``task``: groups of ``column`` put together, about ``size`` rows each."""
    tasks = max(1, rows.count() // size)
    return rows.withColumn("task", F.pmod(F.xxhash64(column), F.lit(tasks)))


def near_sets(texts: DataFrame, distinct: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``group`` memberships (of ``row`` numbers) that connect all ``distinct`` ones with similar ``sets``."""
    share = percent / 100
    least = int(TOKENS * share - SLACK * (TOKENS * share * (1 - share)) ** 0.5)

    def cluster(task: pa.Table) -> pa.Table:
        task = task.sort_by([("node", "ascending"), ("row", "ascending")])
        rows = task["row"].to_numpy()
        label = token_clusters(task["node"].to_numpy(), np.frombuffer(b"".join(task["bytes"].to_pylist()), np.uint8).reshape(-1, TOKENS), least)
        many = np.bincount(label, minlength=len(label))[label] > 1
        return pa.table({"cluster": rows[label[many]], "row": rows[many]})

    def confirm(task: pa.Table) -> pa.Table:
        task = task.sort_by([("cluster", "ascending"), ("row", "ascending")])
        rows, cluster = task["row"].to_numpy(), task["cluster"].to_numpy()
        sets = [np.frombuffer(packed, np.uint64) for packed in task["runs"].to_pylist()]
        label = np.arange(len(rows))
        edges = [0, *(np.flatnonzero(np.diff(cluster)) + 1).tolist(), len(rows)]
        for low, high in zip(edges, edges[1:]):
            label[low:high] = low + confirmed_links(sets[low:high], percent)
        many = np.bincount(label, minlength=len(label))[label] > 1
        return pa.table({"node": rows[many], "group": rows[label[many]]})

    met = _dealt(_branches(texts).checkpoint(), "node", NODE_TEXTS).join(texts.select("row", "bytes"), "row")
    clusters = met.groupBy("task").applyInArrow(cluster, "cluster long, row long").distinct().checkpoint()
    # The sets are hashed again from the texts, which costs less than storing them all.
    full = _dealt(clusters, "cluster", NODE_TEXTS // 2).join(distinct, "row").join(sets, ["key", "check"]).select("task", "cluster", "row", "runs")
    return full.groupBy("task").applyInArrow(confirm, "node long, group long")


def similar_text_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked if at least ``percent`` in a hundred of the runs of ``width`` words that either has are in both,
    with A-Z in lower case.  ``component_id`` is the smallest id that links lead to, the row's own included, and
    ``kept`` tells whether that is the row's own.

    Null, empty and blank texts have no runs and are linked with nothing.  Repeated rows stay.  Rows with a null id take part;
    their group is null if nothing in it has an id, and they are never kept.  Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _sets(docs, width, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    some = texts.where("key is not null")
    distinct = some.groupBy("key", "check").agg(F.min("row").alias("row"), F.min("doc_id").alias("first")).checkpoint()
    links = near_sets(some, distinct.drop("first"), _distinct_sets(docs, width, text_col), percent).checkpoint()
    parts = connected_components(links.select("node").distinct(), links).withColumnRenamed("node", "row").join(distinct, "row")
    least = parts.groupBy("component").agg(F.min("first").alias("least"))
    linked = parts.join(least, "component").select("row", "least")
    groups = distinct.join(linked, "row", "left").select("key", "check", F.coalesce("least", "first").alias("component_id"))
    grouped = (some.select("doc_id", "n", "key", "check").join(groups, ["key", "check"]).select("doc_id", "n", "component_id")
               .unionByName(texts.where("key is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return grouped.select(F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))
