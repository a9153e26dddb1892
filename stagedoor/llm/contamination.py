"""Documents that hold passages of a benchmark, found with spaced seeds.

A spaced seed hashes some of the words at fixed places behind each other and ignores
those between (``MASKS``).  Seeds of documents are joined with seeds of the benchmark;
around each hit the words of both are laid side by side, and ``WINDOW`` words in a row
with at most ``MISSES`` differences are an overlap.  The masks are chosen so that every such
window holds a seed whose words all agree, wherever the differences are.

Words are compared without case (A-Z) and ASCII signs.  A benchmark item of fewer words
than a window must appear whole and unchanged; items under ``LEAST_WORDS`` words are
everyday phrases and are not looked for.  The benchmark is sent to the executors in parts of at most
``PART_ITEMS`` items and ``PART_CHARS`` characters (a longer item is a part of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.tokens import Words, blocks, mix, window_fits

WINDOW, MISSES, LEAST_WORDS = 13, 3, 8
#: Places of the words that each seed takes.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 3, 4, 5))
PART_ITEMS, PART_CHARS = 50_000, 20_000_000
_SEEN_BITS = 22


def _seeds(hashes: np.ndarray, offsets: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the masked words from each place on, and the places where they stay in one text."""
    span = mask[-1] + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for place in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place: place + n]
    at = np.flatnonzero(window_fits(offsets, span))
    return mix(total[at]), at


class Passages:
    """Seeds and words of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        parts = list(blocks(pa.array(texts, pa.string()), plain=True))
        self.hashes = np.concatenate([p.hashes() for p in parts])
        counts = np.concatenate([p.counts for p in parts])
        self.ids = np.array(ids, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(counts)])
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.tables, self.seen = [], np.zeros(1 << _SEEN_BITS, bool)
        long_enough = counts[self.item] >= LEAST_WORDS
        for mask in MASKS:
            seeds, at = _seeds(self.hashes, self.offsets, mask)
            seeds, at = seeds[long_enough[at]], at[long_enough[at]]
            order = np.argsort(seeds, kind="stable")
            self.tables.append((seeds[order], at[order]))
            self.seen[seeds >> np.uint64(64 - _SEEN_BITS)] = True

    def overlaps(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text (place in the block), item and most equal words of a window, once per text and item."""
        hashes, text = words.hashes(), words.text_of_word()
        found = [np.zeros((0, 3), np.int64)]
        for mask, (seeds, places) in zip(MASKS, self.tables):
            own, at = _seeds(hashes, words.offsets, mask)
            likely = np.flatnonzero(self.seen[own >> np.uint64(64 - _SEEN_BITS)])
            own, at = own[likely], at[likely]
            low, high = np.searchsorted(seeds, own, "left"), np.searchsorted(seeds, own, "right")
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, 20_000):
                hit = np.arange(first, min(first + 20_000, int(ends[-1])))
                row = np.searchsorted(ends, hit, "right")
                there = places[low[row] + hit - (ends[row] - (high - low)[row])]
                found.append(self._compare(hashes, text, at[row], there))
        best = np.concatenate(found)
        order = np.lexsort((-best[:, 2], best[:, 1], best[:, 0]))
        best = best[order]
        fresh = np.ones(len(best), bool)
        fresh[1:] = (best[1:, :2] != best[:-1, :2]).any(axis=1)
        return tuple(best[fresh].T)

    def _compare(self, hashes: np.ndarray, text: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        steps = np.arange(-WINDOW + 1, 2 * WINDOW - 1)
        a, b = here[:, None] + steps, there[:, None] + steps
        inside = (a >= 0) & (a < len(hashes)) & (b >= 0) & (b < len(self.hashes))
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        inside &= (text[a] == text[here][:, None]) & (self.item[b] == self.item[there][:, None])
        equal = np.cumsum(np.pad(inside & (hashes[a] == self.hashes[b]), ((0, 0), (1, 0))), axis=1)
        room = np.cumsum(np.pad(inside, ((0, 0), (1, 0))), axis=1)
        same = np.where(room[:, WINDOW:] - room[:, :-WINDOW] == WINDOW, equal[:, WINDOW:] - equal[:, :-WINDOW], 0).max(axis=1)
        item = self.item[there]
        size = np.diff(self.offsets)[item]
        whole = (size < WINDOW) & (equal[:, -1] == size)
        kept = (same >= WINDOW - MISSES) | whole
        return np.column_stack([text[here], item, np.where(whole, size, same)])[kept]


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    ids: list[int] = []
    texts: list[str] = []
    chars = 0
    for row in benchmark.select(F.col(id_col).cast("long"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if ids and (len(ids) >= PART_ITEMS or chars + len(row[1]) > PART_CHARS):
            yield Passages(ids, texts)
            ids, texts, chars = [], [], 0
        ids.append(-1 if row[0] is None else row[0])
        texts.append(row[1])
        chars += len(row[1])
    if ids:
        yield Passages(ids, texts)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that overlap: ``doc_id``, ``item_id``, ``same_words``.

    ``same_words`` counts the equal words of the best window.  Whole texts are searched; null and
    empty ones overlap with nothing.  Repeated documents are reported once each; a null document id
    stays null, a null item id is -1.  Other columns are left out.
    """
    spark = docs.sparkSession

    def search(sent) -> DataFrame:
        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = sent.value
            for part in parts:
                for words in blocks(part.column(1), plain=True):
                    text, item, same = passages.overlaps(words)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text + words.first)), pa.array(passages.ids[item]), pa.array(same)],
                        ["doc_id", "item_id", "same_words"])

        return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(batches, "doc_id long, item_id long, same_words long")

    found = [search(spark.sparkContext.broadcast(part)) for part in _parts(benchmark, item_col, "text")]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "doc_id long, item_id long, same_words long")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that overlap with no benchmark item."""
    at = docs.columns.index(text_col)
    for passages in _parts(benchmark, "item_id", "text"):
        sent = docs.sparkSession.sparkContext.broadcast(passages)

        def batches(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in parts:
                clean = np.ones(part.num_rows, bool)
                for words in blocks(part.column(at), plain=True):
                    clean[sent.value.overlaps(words)[0] + words.first] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(batches, docs.schema)
    return docs
