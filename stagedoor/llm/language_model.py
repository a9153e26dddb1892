"""Likelihood of texts under a hidden Markov language model.

A text is a sequence of words (A-Z in lower case) and one end.  A hidden state emits a word
class, the class a word.  ``FREQUENT`` common words are classes of their own; all others are classed by how
they end, and within a class a word has its share of all training words:
(count + 0.1) / (class total + 0.1 * (distinct words + 1)), where the 1 stands for unseen words.

Baum-Welch trains the states.  The training texts are dealt to ``GROUPS``.  The expected counts of one group at a
time are summed up across all partitions and replace what the group had before; the states then follow from
the latest counts of all groups.  Each pass over all texts thus improves the states ``GROUPS`` times.  Until the last
step, counts weigh less the older they are, since they come from worse states; in the end all texts weigh the same.  The
scaled forward recursion gives a whole text's exact likelihood under the model.

Word counts cover all training texts.  They are exchanged between ranges of documents
as slices of hashes (see ``ranges``), as the vocabulary grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.ranges import RANGE_CHARS, Ranges
from stagedoor.llm.tokens import Words, blocks, mix
from stagedoor.session import ensure_checkpoint_dir

STATES, FREQUENT, ENDINGS = 8, 4000, 2048
GROUPS = 16
#: For each pass over the training texts, what a group's counts keep of their weight with every later group.
KEPT = (0.5, 0.7, 0.8)
#: Words that are trained on at a time.
BATCH_WORDS = 200_000
#: Texts are trained on in pieces of so many words.
PIECE = 64
ADDED = 0.1
_TOTALS = -1  # stands for a range in rows with the totals of word classes


@dataclass(frozen=True)
class StateModel:
    frequent: np.ndarray  # sorted hashes of the common words
    start: np.ndarray     # of a text, by state
    within: np.ndarray    # state of any word, by state
    follow: np.ndarray    # [a, b]: state b after a
    emit: np.ndarray      # [class, state]; class 0 is the end of the text

    def classes(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Class of each word; the ends of texts are not among them."""
        ending = np.zeros(len(hashes), np.uint64)
        for back in (1, 2, 3):
            at = words.ends - back
            ending = ending * np.uint64(256) + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
        found = 1 + (mix(ending) % np.uint64(ENDINGS)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, 1 + ENDINGS + at, found)
        return found

    def log_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each sequence of classes."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        total = np.zeros(len(lengths))
        state = np.tile(self.start, (len(lengths), 1))
        reach = len(lengths)
        for t in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[reach - 1] <= t:
                reach -= 1
            state = state[:reach] if t == 0 else state[:reach] @ self.follow
            state = state * self.emit[classes[starts[:reach] + t]]
            scale = state.sum(axis=1)
            total[:reach] += np.log(scale)
            state /= scale[:, None]
        found = np.empty(len(total))
        found[order] = total
        return found

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts of start, follow and emit, one after another, over all sequences."""
        pieces = -(-lengths // PIECE)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + number * PIECE
        size = np.minimum(np.repeat(lengths, pieces) - number * PIECE, PIECE)
        order = np.argsort(-size, kind="stable")
        starts, size, opening = starts[order], size[order], number[order] == 0
        reach = np.searchsorted(-size, -np.arange(1, PIECE + 1), "right")
        pull = self.emit[classes]
        ahead, back = np.empty_like(pull), np.ones_like(pull)
        now = np.where(opening[:, None], self.start, self.within) * pull[starts]
        ahead[starts] = now / now.sum(axis=1, keepdims=True)
        for t in range(1, PIECE):
            at = starts[: reach[t]] + t
            now = (ahead[at - 1] @ self.follow) * pull[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        follow = np.zeros_like(self.follow)
        for t in range(PIECE - 1, 0, -1):
            at = starts[: reach[t]] + t
            before, rest = ahead[at - 1], pull[at] * back[at]
            behind = rest @ self.follow.T
            follow += (before / (before * behind).sum(axis=1, keepdims=True)).T @ rest
            back[at - 1] = behind / behind.sum(axis=1, keepdims=True)
        share = ahead * back
        share /= share.sum(axis=1, keepdims=True)
        emit = np.column_stack([np.bincount(classes, share[:, k], len(self.emit)) for k in range(share.shape[1])])
        return np.concatenate([share[starts[opening]].sum(axis=0), (follow * self.follow).ravel(), emit.ravel()])

    def updated(self, counts: np.ndarray) -> StateModel:
        k = len(self.start)
        start, follow, emit = counts[:k] + 0.1, counts[k: k + k * k].reshape(k, k) + 0.1, counts[k + k * k:].reshape(-1, k) + 0.01
        held = emit.sum(axis=0)
        return replace(self, start=start / start.sum(), within=held / held.sum(), follow=follow / follow.sum(axis=1, keepdims=True), emit=emit / held)


def _with_ends(values: np.ndarray, words: Words, end: int) -> np.ndarray:
    return np.insert(values, words.offsets[1:], end)


def frequent_words(docs: DataFrame, text_col: str, most: int = FREQUENT) -> np.ndarray:
    """Sorted hashes of the commonest words of all ``docs``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for words in blocks(part.column(0), lower=True):
                kinds, counts = np.unique(words.hashes(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], ["word", "count"])

    counted = docs.select(text_col).mapInArrow(batches, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    return np.sort(counted.orderBy(F.desc("count"), "word").limit(most).toArrow()["word"].to_numpy().view(np.uint64))


def _classed(docs: DataFrame, text_col: str, model: StateModel) -> DataFrame:
    """The word classes of all texts, ends included, and the texts' lengths, packed by ``group``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for part in parts:
            for words in blocks(part.column(0), lower=True):
                classes, lengths = _with_ends(sent.value.classes(words, words.hashes()), words, 0).astype("<u2"), words.counts + 1
                dealt = (done + np.arange(words.rows)) % GROUPS
                done += words.rows
                home = np.repeat(dealt, lengths)
                own = np.unique(dealt)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([classes[home == g].tobytes() for g in own]),
                                                  pa.array([lengths[dealt == g].astype("<i8").tobytes() for g in own])], ["group", "classes", "lengths"])

    return docs.select(text_col).mapInArrow(batches, "group long, classes binary, lengths binary")


def _expected_counts(held: DataFrame, model: StateModel) -> np.ndarray:
    """Expected counts over all packed texts."""
    sent = held.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, classes, lengths = np.zeros(STATES + STATES ** 2 + sent.value.emit.size), [], []

        def count() -> None:
            nonlocal total
            total = total + sent.value.expected(np.concatenate(classes).astype(np.int64), np.concatenate(lengths))
            classes.clear()
            lengths.clear()

        for part in parts:
            for own, sizes in zip(part.column(0), part.column(1)):
                classes.append(np.frombuffer(own.as_py(), "<u2"))
                lengths.append(np.frombuffer(sizes.as_py(), "<i8"))
                if sum(map(len, classes)) >= BATCH_WORDS:
                    count()
        if classes:
            count()
        place = np.flatnonzero(total > 1e-6)
        short = total[place].astype(np.float32).astype(np.float64)  # compresses better when shuffled
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(short)], ["place", "count"])

    summed = (held.select("classes", "lengths").mapInArrow(batches, "place long, count double")
              .groupBy("place").agg(F.sum("count").alias("count")).toArrow())
    counts = np.zeros(STATES + STATES ** 2 + model.emit.size)
    counts[summed["place"].to_numpy()] = summed["count"].to_numpy()
    return counts


def train_states(docs: DataFrame, text_col: str = "text", seed: int = 5) -> StateModel:
    """Baum-Welch over all ``docs``."""
    ensure_checkpoint_dir(docs.sparkSession)
    frequent = frequent_words(docs, text_col)
    even = np.full(STATES, 1 / STATES)
    random = np.random.default_rng(seed)
    emit = random.dirichlet(np.ones(1 + ENDINGS + len(frequent)), STATES).T + 1e-6
    model = StateModel(frequent, even, even, 0.5 * np.eye(STATES) + 0.5 / STATES, emit / emit.sum(axis=0))
    texts = _classed(docs, text_col, model).checkpoint()
    latest, weight = np.zeros((GROUPS, STATES + STATES ** 2 + emit.size)), np.zeros(GROUPS)
    for number, kept in enumerate(KEPT, 1):
        for group in range(GROUPS):
            weight *= kept
            latest[group], weight[group] = _expected_counts(texts.where(F.col("group") == group), model), 1
            if number * (group + 1) == len(KEPT) * GROUPS:
                weight[:] = 1
            model = model.updated(weight @ latest)
    return model


def _word_counts(docs: DataFrame, ranges: Ranges, model, id_col: str, text_col: str, training: str) -> DataFrame:
    """Training count of every word of a range, per ``range`` and ``slice``; totals of classes in range -1."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            owner, learned = part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False)
            for words in blocks(part.column(1), lower=True):
                hashes, text = words.hashes(), words.text_of_word()
                classes = model.value.classes(words, hashes)
                home, train = (x[words.first: words.first + words.rows][text] for x in (owner, learned))
                rows = []
                for number in np.unique(home):  # texts of one range mostly lie together
                    here = np.flatnonzero(home == number)
                    own, first, kind = np.unique(hashes[here], return_index=True, return_inverse=True)
                    rows.append((own, np.full(len(own), number), np.bincount(kind, train[here], len(own)), classes[here[first]]))
                if not rows:
                    continue
                own, home, count, group = (np.concatenate(column) for column in zip(*rows))
                order = np.argsort(own, kind="stable")
                numbers, cut = ranges.slices(own[order])
                own, home, count, group = own[order], home[order].astype("<u4"), count[order].astype("<u4"), group[order].astype("<u2")
                packed = [pa.array([column[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()) for column in (home, count, group)]
                prints = pa.array([ranges.pack(own[a:b]) for a, b in zip(cut, cut[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(numbers), prints, *packed], ["slice", "prints", "ranges", "counts", "classes"])

    def summed(key: tuple[pa.Scalar], held: pa.Table) -> pa.Table:
        number = key[0].as_py()
        home = np.frombuffer(b"".join(held["ranges"].to_pylist()), "<u4")
        prints = ranges.unpack(number, b"".join(held["prints"].to_pylist()))
        hashes, first, kind = np.unique(prints, return_index=True, return_inverse=True)
        total = np.bincount(kind, np.frombuffer(b"".join(held["counts"].to_pylist()), "<u4"))
        group = np.frombuffer(b"".join(held["classes"].to_pylist()), "<u2")[first]
        rows = []
        for own in np.unique(home).tolist():
            there = np.unique(kind[home == own])
            rows.append((own, number, ranges.pack(hashes[there]), total[there].astype("<u8").tobytes()))
        per_class = np.column_stack([np.bincount(group, total, len(model.value.emit)), np.bincount(group, total > 0, len(model.value.emit))])
        rows.append((_TOTALS, number, b"", per_class.astype("<f8").tobytes()))
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(
            (("range", pa.int64()), ("slice", pa.int64()), ("prints", pa.binary()), ("counts", pa.binary())))})

    return (ranges.add(docs, id_col, "_range").select("_range", text_col, training).mapInArrow(batches, "slice long, prints binary, ranges binary, counts binary, classes binary")
            .groupBy("slice").applyInArrow(summed, "range long, slice long, prints binary, counts binary"))


def _class_totals(counts: DataFrame, classes: int) -> np.ndarray:
    """[class]: training words and distinct training words."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for held in part.column(0).to_pylist():
                both = np.frombuffer(held, "<f8").reshape(-1, 2)
                some = np.flatnonzero(both[:, 1])
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(both[some, 0]), pa.array(both[some, 1])], ["class", "words", "kinds"])

    summed = (counts.where(F.col("range") == _TOTALS).select("counts").mapInArrow(batches, "class long, words double, kinds double")
              .groupBy("class").agg(F.sum("words").alias("words"), F.sum("kinds").alias("kinds")).toArrow())
    found = np.zeros((classes, 2))
    found[summed["class"].to_numpy()] = np.column_stack([summed["words"].to_numpy(), summed["kinds"].to_numpy()])
    return found


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", range_chars: int = RANGE_CHARS) -> DataFrame:
    """Score every row, learning from those where ``learns`` holds.

    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability with words drawn one by one, 0.1 added to each count) and ``score`` (log10
    probability under the hidden Markov model).  A null text is empty: just an end.  Repeated rows and null ids stay; other
    columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learns, F.lit(False)).alias("learns"))
    spark = docs.sparkSession
    training = docs.where("learns")
    sent = spark.sparkContext.broadcast(train_states(training))
    ranges = Ranges(docs, "doc_id", "text", range_chars)
    # Pinned, as both the totals and the scores read the counts.
    counts = _word_counts(docs, ranges, sent, "doc_id", "text", "learns").checkpoint()
    totals = _class_totals(counts, len(sent.value.emit))
    texts = training.count()
    tokens, kinds = int(totals[:, 0].sum()) + texts, int(totals[:, 1].sum()) + (texts > 0)
    below = tokens + ADDED * (kinds + 1)

    def score(held: pa.Table, seen: pa.Table) -> pa.Table:
        model = sent.value
        packed = seen["prints"].to_pylist()
        prints = np.concatenate([np.zeros(0, np.uint64), *(ranges.unpack(k, p) for k, p in zip(seen["slice"].to_pylist(), packed))])
        known = np.frombuffer(b"".join(seen["counts"].to_pylist()), "<u8").astype(float)
        order = np.argsort(prints)
        prints, known = prints[order], known[order]
        found = [np.zeros((0, 4))]
        for words in blocks(held["text"], lower=True):
            hashes = words.hashes()
            classes = model.classes(words, hashes)
            count = known[np.searchsorted(prints, hashes)] if len(prints) else np.zeros(0)
            group = totals[classes]
            inside = np.where(classes > ENDINGS, 0, np.log10((count + ADDED) / (group[:, 0] + ADDED * (group[:, 1] + 1))))
            sums = np.column_stack([np.log10((count + ADDED) / below), inside, count > 0])
            sums = np.diff(np.concatenate([np.zeros((1, 3)), np.cumsum(sums, axis=0)])[words.offsets], axis=0)
            hidden = model.log_likelihood(_with_ends(classes, words, 0), words.counts + 1) / np.log(10)
            found.append(np.column_stack([words.counts + 1, sums[:, 2] + (texts > 0), sums[:, 0] + np.log10((texts + ADDED) / below), sums[:, 1] + hidden]))
        rows = np.concatenate(found)
        return pa.table({"doc_id": held["doc_id"], "n_tokens": rows[:, 0].astype(np.int64), "n_known": rows[:, 1].astype(np.int64),
                         "train_tokens": np.full(len(rows), tokens, np.int64), "base_score": rows[:, 2], "score": rows[:, 3]})

    per_range = counts.where(F.col("range") != _TOTALS).groupBy("range")
    return ranges.add(docs.select("doc_id", "text"), "doc_id", "_range").groupBy("_range").cogroup(per_range).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
