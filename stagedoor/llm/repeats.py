"""Passages that an earlier document has already, found with Aho-Corasick automata.

A phrase is a run of ``WIDTH`` words.  Documents are worked on in ranges of ids.

1. The hashes of all phrases are compared between ranges, which confirms the phrases that
   recur: those that a range of smaller ids has too.  Those that recur within a range are confirmed there.
2. Each range joins its recurring phrases to passages, each where it comes first, and cuts these into
   pieces of half a phrase, so that every phrase holds a whole piece.  The pieces are compiled into automata of
   at most ``PIECES`` pieces, and all documents are streamed through them.
3. Around each piece found, the words are compared with those of the passage.  Every word inside a phrase whose first document has a smaller id is removed.

Phrases are judged on the input, not on what is left of it.  Two different phrases of
13 words have the same hash with a chance of 1 in 2**64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from stagedoor.llm.ranges import RANGE_CHARS, Ranges
from stagedoor.llm.tokens import Words, blocks, window_fits, windows

WIDTH = 13
PIECES = 200_000
PAIRS = 20_000  # places compared at a time
_BASE = 32


def _phrases(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each phrase and the word it starts with."""
    at = np.flatnonzero(window_fits(offsets, width))
    return windows(hashes, width)[at], at


def recurring_elsewhere(docs: DataFrame, ranges: Ranges, id_col: str, text_col: str, width: int) -> DataFrame:
    """``range``, ``slice`` and the packed hashes of its phrases that a smaller range has too.

    Blocks of texts send one row per slice, in whatever order documents lie.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            owner = part.column(0).to_numpy()
            for words in blocks(part.column(1)):
                hashes, at = _phrases(words.hashes(), words.offsets, width)
                home = owner[words.first: words.first + words.rows][words.text_of_word()[at]]
                # Once per range; texts of one range mostly lie together.
                single = [np.unique(hashes[home == number]) for number in np.unique(home)]
                home = np.repeat(np.unique(home), [len(own) for own in single])
                hashes = np.concatenate([np.zeros(0, np.uint64), *single])
                order = np.argsort(hashes, kind="stable")
                hashes, home = hashes[order], home[order].astype("<u4")
                numbers, first = ranges.slices(hashes)
                spans = list(zip(first, first[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([home[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([ranges.pack(hashes[a:b]) for a, b in spans], pa.binary())], ["slice", "ranges", "prints"])

    def later(key: tuple[pa.Scalar], held: pa.Table) -> pa.Table:
        number = key[0].as_py()
        home = np.frombuffer(b"".join(held["ranges"].to_pylist()), "<u4")
        hashes = ranges.unpack(number, b"".join(held["prints"].to_pylist()))
        order = np.lexsort((home, hashes))
        hashes, home = hashes[order], home[order]
        fresh = np.append(True, hashes[1:] != hashes[:-1])
        least = home[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        after = np.minimum(home, ranges.nulls) > least  # null ids are not earlier than each other
        hashes, home = hashes[after], home[after]
        found = [(k, number, ranges.pack(np.unique(hashes[home == k]))) for k in np.unique(home).tolist()]
        return pa.table({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in
                         enumerate((("range", pa.int64()), ("slice", pa.int64()), ("prints", pa.binary())))})

    return (ranges.add(docs.select(id_col, text_col), id_col, "_range").select("_range", text_col).mapInArrow(batches, "slice long, ranges binary, prints binary")
            .groupBy("slice").applyInArrow(later, "range long, slice long, prints binary"))


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, ids: np.ndarray, elsewhere: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in phrases that a document of smaller id or another range had first; ``ids`` ascend."""
    text = np.repeat(np.arange(len(ids)), np.diff(offsets))
    owner = ids[text]
    covered = np.zeros(len(hashes) + 1, np.int64)
    prints, at = _phrases(hashes, offsets, width)
    if not len(prints):
        return covered[:-1] > 0
    order = np.argsort(prints, kind="stable")
    prints, at = prints[order], at[order]
    fresh = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    last = np.append(fresh[1:], len(prints)) - 1
    foreign = np.isin(prints[fresh], elsewhere)
    recurs = foreign | (owner[at[fresh]] < owner[at[last]])
    # Who had the phrase that starts with a word, if this is its first place.
    first = np.full(len(hashes), np.iinfo(np.int64).max)
    first[at[fresh][recurs]] = np.where(foreign[recurs], np.iinfo(np.int64).min, owner[at[fresh][recurs]])
    pieces, half = _pieces(np.sort(at[fresh][recurs]), width), (width + 1) // 2
    steps = np.arange(half - width, width)
    for piece, place in _occurrences(hashes, pieces, half):
        here, there = place[:, None] + steps, piece[:, None] + steps
        inside = (here >= 0) & (here < len(hashes)) & (there >= 0) & (there < len(hashes))
        here, there = np.where(inside, here, 0), np.where(inside, there, 0)
        equal = np.cumsum(np.pad(inside & (hashes[here] == hashes[there]) & (text[here] == text[place][:, None]), ((0, 0), (1, 0))), axis=1)
        whole = equal[:, width:] - equal[:, :-width] == width
        row, step = np.nonzero(whole & (first[there[:, : whole.shape[1]]] < owner[place][:, None]))
        begin = here[row, step]
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + width, -1)
    return np.cumsum(covered)[:-1] > 0


def _pieces(starts: np.ndarray, width: int) -> np.ndarray:
    """First word of each piece of the passages whose phrases start with the words ``starts``."""
    if not len(starts):
        return starts
    half = (width + 1) // 2
    begin = np.flatnonzero(np.append(True, np.diff(starts) != 1))
    phrases = np.diff(np.append(begin, len(starts)))
    count = (phrases - 1 + half - 1) // half + 1
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(starts[begin], count) + half * within


def _occurrences(hashes: np.ndarray, pieces: np.ndarray, half: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a piece and a place in any text where its words stand, some at a time."""
    if not len(pieces):
        return
    _, kind = np.unique(windows(hashes, half)[pieces], return_inverse=True)
    order = np.argsort(kind, kind="stable")
    pieces, kinds = pieces[order], np.bincount(kind)
    ends = np.cumsum(kinds)
    for low in range(0, len(kinds), PIECES):
        chosen = pieces[(ends - kinds)[low: low + PIECES]]
        letters, number = np.unique(hashes[chosen[:, None] + np.arange(half)], return_inverse=True)
        # The automaton looks through a node's branches one by one, so each word is written in digits.
        digits = max(1, math.ceil(math.log(len(letters), _BASE)))
        shifts = _BASE ** np.arange(digits)

        def spelled(words: np.ndarray) -> np.ndarray:
            return words[..., None] // shifts % _BASE + np.arange(digits) * _BASE + 1

        written = spelled(number).astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton()
        size = half * digits
        for k in range(len(chosen)):
            automaton.add_word(written[k * size: (k + 1) * size], low + k)
        automaton.make_automaton()
        where = np.minimum(np.searchsorted(letters, hashes), len(letters) - 1)
        known = letters[where] == hashes
        place = np.cumsum(np.where(known, digits, 1))  # behind each word; others are one 0
        stream = np.zeros(int(place[-1]), "<u4")
        stream[place[known][:, None] - digits + np.arange(digits)] = spelled(where[known])
        found = np.fromiter((x for pair in automaton.iter(stream.tobytes().decode("utf-32-le")) for x in pair), np.int64).reshape(-1, 2)
        begin = np.searchsorted(place, found[:, 0] + 1) - half + 1
        pairs = np.cumsum(kinds[found[:, 1]])
        for start in range(0, int(pairs[-1]) if len(pairs) else 0, PAIRS):
            pair = np.arange(start, min(start + PAIRS, int(pairs[-1])))
            row = np.searchsorted(pairs, pair, "right")
            yield pieces[ends[found[row, 1]] - (pairs[row] - pair)], begin[row]


def _cut(words: Words, row: int, gone: np.ndarray) -> str:
    """A text without some of its words and the white space behind them."""
    low, high = words.bounds[row], words.bounds[row + 1]
    starts = np.append(words.starts[words.offsets[row]: words.offsets[row + 1]], high) - low
    hidden = np.zeros(high - low + 1, np.int64)
    np.add.at(hidden, starts[:-1][gone], 1)
    np.add.at(hidden, starts[1:][gone], -1)
    return words.data[low:high][np.cumsum(hidden)[:-1] == 0].tobytes().decode()


def without_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text",
                    range_chars: int = RANGE_CHARS) -> DataFrame:
    """All rows and columns, with repeated passages cut out of the text.

    Adds ``n_words`` (before) and ``n_removed``, in place of columns of these names.  A removed word
    goes with the white space behind it; a text that loses nothing stays as it is, and null texts
    stay null.  Rows with one id count as one document, which doesn't repeat itself; rows with a null id
    come after all others and don't count as earlier than each other.
    """
    docs = docs.drop("n_words", "n_removed")
    ranges = Ranges(docs, id_col, text_col, range_chars)
    known = recurring_elsewhere(docs, ranges, id_col, text_col, width)
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def clean(held: pa.Table, seen: pa.Table) -> pa.Table:
        held = held.drop_columns(["_range"]).sort_by(id_col).combine_chunks()  # nulls last
        texts = held[text_col].combine_chunks()
        ids = held[id_col].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        elsewhere = [ranges.unpack(k, p) for k, p in zip(seen["slice"].to_pylist(), seen["prints"].to_pylist())]
        parts = list(blocks(texts))
        counts = np.concatenate([p.counts for p in parts]) if parts else np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        hashes = np.concatenate([p.hashes() for p in parts]) if parts else np.zeros(0, np.uint64)
        gone = repeated_words(hashes, offsets, ids, np.concatenate([np.zeros(0, np.uint64), *elsewhere]), width)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
        rest = texts.to_pylist()
        for part in parts:
            for row in np.flatnonzero(removed[part.first: part.first + part.rows]):
                rest[part.first + row] = _cut(part, row, gone[offsets[part.first + row]: offsets[part.first + row + 1]])
        return (held.set_column(held.column_names.index(text_col), text_col, pa.array(rest, pa.string()))
                .append_column("n_words", pa.array(counts)).append_column("n_removed", pa.array(removed)))

    return ranges.add(docs, id_col, "_range").groupBy("_range").cogroup(
        known.groupBy("range")).applyInArrow(clean, schema)
