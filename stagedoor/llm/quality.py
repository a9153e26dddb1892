"""Text quality from a linear-chain conditional random field over lines.

Every line with words gets a label, good or bad.  What speaks for a label is the line's
look (``line_traits``), the look of the lines before and after it, and the label of its
neighbours.  The forward-backward algorithm gives each line's probability of being good;
their mean, weighted by the lines' length, is the text's score.

Lines have no labels of their own to learn from, so those of a labelled text take the
text's label.  The field is fitted on a bounded sample of labelled texts (``SAMPLE`` of each
label at most), whose traits are computed where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.labelled import label_shares, labelled_texts
from stagedoor.llm.tokens import Words, blocks

SAMPLE = 4000
#: Longer texts are learned from in pieces of so many lines.
PIECE = 64
#: Upper edges of the steps that each trait is sorted into.
EDGES = {
    "words": (1.5, 3.5, 7.5, 15.5, 40.5),
    "letters_per_word": (2.5, 3.5, 5, 7, 10),
    "capitals": (0.005, 0.05, 0.15, 0.4, 0.7),
    "signs": (0.01, 0.04, 0.08, 0.15, 0.3),
    "digits": (0.001, 0.02, 0.1, 0.3, 0.6),
    "repeated_words": (0.001, 0.05, 0.15, 0.4, 0.8),
    "single_signs": (0.001, 0.05, 0.15, 0.3, 0.6),
    "seen_before": (0.5,),
}
STEPS = 7  # of each trait, the last one for "there is no such line"
_CAPITAL, _DIGIT, _SIGN = (np.zeros(256, np.int64) for _ in range(3))
_CAPITAL[65:91] = 1
_DIGIT[48:58] = 1
_SIGN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1


def line_traits(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps of each line's traits (lines, traits), lengths in bytes, and lines per text.

    A text without words has one line of length 1 without anything.
    """
    text = words.text_of_word()
    hashes = words.hashes()
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    line = breaks[words.starts]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(text))
    size = words.ends - words.starts

    def over(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[starts]

    def within(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[words.data])])
        return total[words.ends] - total[words.starts]

    signs = within(_SIGN)
    again = np.zeros(len(text), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & ~first[1:]
    many, chars = ends - starts, np.maximum(over(size), 1)
    mixed = over((hashes >> np.uint64(20)).astype(np.int64) * (np.arange(len(text)) - np.repeat(starts, many) + 1))
    owner = text[starts]
    order = np.lexsort((np.arange(len(starts)), mixed, owner))
    seen = np.zeros(len(starts))
    seen[order[1:]] = (mixed[order[1:]] == mixed[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    values = [many, chars / np.maximum(many, 1), over(within(_CAPITAL)) / chars, over(signs) / chars, over(within(_DIGIT)) / chars,
              over(again) / np.maximum(many, 1), over((signs == size) & (size < 4)) / np.maximum(many, 1), seen]
    steps = np.column_stack([np.searchsorted(edges, v) for edges, v in zip(EDGES.values(), values)]).astype(np.int8)
    per_text = np.bincount(owner, minlength=words.rows)
    empty = np.flatnonzero(per_text == 0)
    at = np.searchsorted(owner, empty)
    steps = np.insert(steps, at, np.zeros(len(EDGES), np.int8), axis=0)
    return steps, np.insert(chars, at, 1), np.maximum(per_text, 1)


def with_neighbours(steps: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Number of every trait that a line shows, itself and through its neighbours."""
    ends = np.cumsum(lines)
    before, after = np.roll(steps, 1, axis=0), np.roll(steps, -1, axis=0)
    before[ends - lines] = STEPS - 1
    after[ends - 1] = STEPS - 1
    traits = steps.shape[1]
    return np.concatenate([steps, before, after], axis=1) + np.arange(3 * traits) * STEPS


@dataclass
class LineField:
    """``looks``: weight of each shown trait for "good"; ``follows[a, b]``: weight of label b after a."""

    looks: np.ndarray
    follows: np.ndarray

    def marginals(self, shown: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and expected counts of label b after a."""
        pull = np.ones((len(shown), 2))
        pull[:, 1] = np.exp(np.clip(self.looks[shown].sum(axis=1), -40, 40))
        pull /= pull.sum(axis=1, keepdims=True)
        step = np.exp(np.clip(self.follows, -20, 20))
        order = np.argsort(-lines, kind="stable")
        starts, lines = (np.cumsum(lines) - lines)[order], lines[order]
        reach = np.searchsorted(-lines, -np.arange(1, lines[0] + 1), "right") if len(lines) else []  # texts with so many lines
        ahead, back, pairs = pull.copy(), np.ones_like(pull), np.zeros((2, 2))
        for t in range(1, len(reach)):
            at = starts[: reach[t]] + t
            now = (ahead[at - 1] @ step) * pull[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(reach) - 1, 0, -1):
            at = starts[: reach[t]] + t
            rest = pull[at] * back[at]
            pair = ahead[at - 1][:, :, None] * step * rest[:, None, :]
            pairs += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = rest @ step.T
            back[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), pairs


def fit_field(steps: np.ndarray, lines: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 150) -> LineField:
    """Maximum likelihood with a small penalty, by gradient steps of adapted size.

    ``label`` and ``weight`` are those of each piece of ``lines`` lines.
    """
    shown = with_neighbours(steps, lines)
    size = 3 * len(EDGES) * STEPS
    wanted, heavy = np.repeat(label, lines), np.repeat(weight, lines)
    field = LineField(np.zeros(size), np.zeros((2, 2)))
    same = np.diag([((lines - 1) * (label == 0)).sum(), ((lines - 1) * (label == 1)).sum()]).astype(float)
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    for k in range(1, rounds + 1):
        good, pairs = field.marginals(shown, lines)
        looks = np.bincount(shown.ravel(), np.repeat(heavy * (wanted - good), shown.shape[1]), minlength=size)
        slope = np.concatenate([looks, (same - pairs).ravel()]) / len(shown)
        slope -= 1e-4 * np.concatenate([field.looks, field.follows.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step = 0.1 * mean / (1 - 0.9 ** k) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
        field.looks += step[:size]
        field.follows += step[size:].reshape(2, 2)
    return field


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> LineField:
    """Fit the field to ``labels`` (``doc_id``, ``quality`` 1 for good, 0 for bad) of ``docs``.

    Without any label all texts score 0.5.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            label = part.column(1).to_numpy()
            for words in blocks(part.column(0)):
                steps, _, lines = line_traits(words)
                ends = np.cumsum(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label[words.first: words.first + words.rows]),
                     pa.array([steps[end - n: end].tobytes() for n, end in zip(lines, ends)], pa.binary())], ["label", "steps"])

    sample = labelled_texts(docs, labels, "quality", (per_class, per_class)).select("text", "label").mapInArrow(batches, "label int, steps binary").toArrow()
    label, pieces = [], []
    for value, held in zip(sample["label"].to_pylist(), sample["steps"].to_pylist()):
        rows = np.frombuffer(held, np.int8).reshape(-1, len(EDGES))
        for low in range(0, len(rows), PIECE):
            pieces.append(rows[low: low + PIECE])
            label.append(value)
    if not pieces:
        return LineField(np.zeros(3 * len(EDGES) * STEPS), np.zeros((2, 2)))
    shares, label = label_shares(labels, "quality"), np.array(label)
    taken = {value: min(per_class, n) for value, n in shares.items()}
    weight = np.array([shares[v] / taken[v] for v in label])
    return fit_field(np.concatenate(pieces), np.array([len(p) for p in pieces]), label, weight / weight.mean())


def text_scores(field: LineField, texts: pa.Array) -> np.ndarray:
    """Score of each text, 0 (bad) to 1 (good)."""
    found = [np.zeros(0)]
    for words in blocks(texts):
        steps, length, lines = line_traits(words)
        good, _ = field.marginals(with_neighbours(steps, lines), lines)
        at = np.cumsum(lines) - lines
        found.append(np.add.reduceat(good * length, at) / np.add.reduceat(length, at))
    return np.clip(np.concatenate(found), 0, 1)


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null and blank texts are one empty line.

    Repeated rows and null ids stay; other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(text_scores(sent.value, part.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, score double")


def keep_good(docs: DataFrame, field: LineField, least: float) -> DataFrame:
    """The documents, with all their columns, that score ``least`` or more."""
    sent, at = docs.sparkSession.sparkContext.broadcast(field), docs.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(text_scores(sent.value, part.column(at)) >= least))

    return docs.mapInArrow(batches, docs.schema)
