"""Toxicity from two models of how words are spelled.

One model is learned from toxic texts, one from ordinary ones.  Each predicts a word letter by
letter (bytes) up to its end, from the word's beginning so far.  Every beginning counts, however rare.  To the texts
seen with each letter, ``SHARED`` more are added, split between the classes like the texts that have the beginning
before it; so what one text alone shows moves little, and what many show counts in full.

A text is described by the difference of the two log-likelihoods per word, over all its
words and over its most toxic ``SPAN`` words in a row; differences of a word under ``MARGIN`` are the
noise of everyday words and count as none.  A logistic curve turns both into a probability.  It is fitted on each half of
the texts with models of the other half, while the final models count both.  Texts, not words, are
counted, since a text may say one word often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.llm.labelled import fit_logistic, label_shares, labelled_texts, logistic
from stagedoor.llm.tokens import Words, blocks, mix

#: Labelled texts that are learned from, at most: ordinary and toxic.
SAMPLE = (20_000, 5000)
GROUPS = ("ordinary0", "toxic0", "ordinary1", "toxic1")
SHARED, SPAN, MARGIN = 8, 12, 2.0


def _beginnings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word's number for every word; where the distinct words' beginnings start, and their hashes.

    A word of n letters has n + 1 beginnings, one after another: its first 1, 2, ... n letters, and those with its end.
    """
    _, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    behind = np.cumsum(ends - starts + 1)
    place = behind - (ends - starts + 1)
    reach = np.arange(behind[-1] if len(behind) else 0) + np.repeat(starts + 1 - place, ends - starts + 1)
    hashes = Words(0, 0, words.data, np.repeat(starts, ends - starts + 1), np.minimum(reach, np.repeat(ends, ends - starts + 1)), words.offsets).hashes()
    hashes[behind - 1] = mix(~hashes[behind - 1])
    return number, place, hashes


@dataclass
class SpellingModels:
    """How much more a toxic text likes each beginning's last letter (or end), as a log ratio."""

    beginnings: np.ndarray  # sorted hashes
    ratios: np.ndarray
    curve: np.ndarray

    def features(self, words: Words) -> np.ndarray:
        number, place, hashes = _beginnings(words)
        per_word = np.zeros(len(place))
        if len(self.beginnings) and len(place):
            order = np.argsort(hashes)  # neighbours are found faster one after another
            at = np.empty(len(hashes), np.int64)
            at[order] = np.minimum(np.searchsorted(self.beginnings, hashes[order]), len(self.beginnings) - 1)
            per_word = np.add.reduceat(np.where(self.beginnings[at] == hashes, self.ratios[at], 0), place)
        per_word = np.sign(per_word) * np.maximum(np.abs(per_word) - MARGIN, 0)
        total = np.concatenate([[0], np.cumsum(per_word[number])])
        counts, low, high = words.counts, words.offsets[:-1], words.offsets[1:]
        mean = (total[high] - total[low]) / np.maximum(counts, 1)
        # From each word on, the span that ends with the text at the latest.
        text_end = np.repeat(high, counts)
        begin = np.maximum(np.minimum(np.arange(len(number)), text_end - SPAN), np.repeat(low, counts))
        spans = (total[np.minimum(begin + SPAN, text_end)] - total[begin]) / SPAN
        top = np.zeros(words.rows)
        some = np.flatnonzero(counts)
        if len(some):
            top[some] = np.maximum.reduceat(spans, low[some])
        return np.column_stack([mean, top, np.log1p(counts)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [logistic(self.features(words), self.curve) for words in blocks(texts, lower=True)]
        return np.concatenate(found) if found else np.zeros(0)


def _count(sample: DataFrame) -> pa.Table:
    """Beginnings, what they are without their last letter, and their count in both classes of part 0, then of part 1.

    Where only one letter can follow, both classes are sure of it; such beginnings are left out.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            group = part.column(1).to_numpy()
            for words in blocks(part.column(0), lower=True):
                number, place, hashes = _beginnings(words)
                size = max(len(place), 1)
                once = np.unique(words.text_of_word() * size + number)
                own, number = group[words.first: words.first + words.rows][once // size], once % size
                parents = np.append(np.zeros(1, np.uint64), hashes)[:-1]
                parents[place] = 0
                letters = np.diff(np.append(place, len(hashes)))
                nodes, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
                counts = [np.bincount(kind, np.repeat(np.bincount(number[own == value], minlength=len(place)), letters), len(nodes))
                          for value in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.array(parents[first].view(np.int64)),
                     *(pa.array(count.astype(np.int64)) for count in counts)], ["node", "parent", *GROUPS])

    counted = sample.select("text", F.col("label") + 2 * F.col("part")).mapInArrow(
        batches, "node long, parent long, " + ", ".join(f"{name} long" for name in GROUPS))
    sums = counted.groupBy("node", "parent").agg(*(F.sum(name).alias(name) for name in GROUPS))
    return sums.withColumn("letters", F.count("*").over(Window.partitionBy("parent"))).where("letters > 1").drop("letters").toArrow()


def _models(counts: pa.Table, parts: tuple[int, ...]) -> SpellingModels:
    """Models of the texts of some parts, without a curve."""
    node, parent = (counts[c].to_numpy().view(np.uint64) for c in ("node", "parent"))
    seen = np.column_stack([sum(counts[f"{name}{part}"].to_numpy() for part in parts) for name in ("ordinary", "toxic")]).astype(float)
    _, family = np.unique(parent, return_inverse=True)
    before = np.column_stack([np.bincount(family, seen[:, k])[family] for k in (0, 1)])
    known = np.flatnonzero((before > 0).all(axis=1))  # a beginning of one class alone tells no more with more letters
    share = before[known] / before[known].sum(axis=1, keepdims=True)
    ratio = np.diff(np.log(seen[known] / share + SHARED), axis=1)[:, 0]
    telling = ratio != 0
    node, ratio = node[known][telling], ratio[telling]
    order = np.argsort(node)
    return SpellingModels(node[order], ratio[order], np.zeros(4))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = SAMPLE) -> SpellingModels:
    """Learn both models from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    Without labels all texts score 0.5.
    """
    sample = labelled_texts(docs, labels, "toxic", per_class)
    counts = _count(sample)
    models = _models(counts, (0, 1))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for half, other in enumerate(sent.value):
                own = part.filter(pc.equal(part.column(2), half))
                for words in blocks(own.column(0), lower=True):
                    mean, top, size = other.features(words).T
                    yield pa.RecordBatch.from_arrays([own.column(1).slice(words.first, words.rows), pa.array(mean), pa.array(top), pa.array(size)],
                                                     ["label", "mean", "top", "size"])

    sent = docs.sparkSession.sparkContext.broadcast((_models(counts, (1,)), _models(counts, (0,))))
    unseen = sample.select("text", "label", "part").mapInArrow(batches, "label int, mean double, top double, size double").toArrow()
    label = unseen["label"].to_numpy()
    if len(label):
        shares = label_shares(labels, "toxic")
        weight = np.array([shares.get(0, 0), shares.get(1, 0)]) / np.maximum(np.bincount(label, minlength=2), 1)
        features = np.column_stack([unseen[c].to_numpy() for c in ("mean", "top", "size")])
        models.curve = fit_logistic(features, label, weight[label] / weight[label].mean())
    return models


def score_toxicity(docs: DataFrame, models: SpellingModels) -> DataFrame:
    """``doc_id`` and ``score`` (1: toxic) of every row; null and blank texts have no words.

    Repeated rows and null ids stay; other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sent.value.scores(part.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, score double")
