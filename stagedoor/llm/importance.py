"""Draw documents that read like a target collection, by hashed word runs.

Every run of one to three words falls into a bucket by the CRC-32 of its text.  A bucket's
gain says how much more often the target has it than the documents do; a document's
weight is the sum of its gains.  Adding a random number of the Gumbel distribution to every
weight and taking the highest sums draws documents without replacement, in proportion to
their importance.

Runs are never spelled out.  The distinct words of a piece of text, each between two blanks, form
an Aho-Corasick dictionary that holds their CRC and length.  One scan of the piece gives these for
every word in order, and the CRC of a run follows from those of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.tokens import Words, blocks
from stagedoor.operators.ids import assign_ids

BUCKETS = 10_000
LONGEST_RUN = 3
#: Bytes of text whose words share a dictionary; longer words stay out of it.
PIECE_BYTES = 1 << 21
LONGEST_WORD = 256
_BLANK_CRC = zlib.crc32(b" ")
_ONES = 0xFFFFFFFF


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    found = table[0][crc & np.uint32(255)]
    for byte in (1, 2, 3):
        found = found ^ table[byte][crc >> np.uint32(8 * byte) & np.uint32(255)]
    return found


@lru_cache(maxsize=4096)
def _appended(length: int) -> np.ndarray:
    """How ``length`` more bytes change a CRC: the image of every value of each of its four bytes."""
    if length == 1:
        return np.array([[zlib.crc32(b"\0", v << 8 * byte ^ _ONES) ^ _ONES for v in range(256)] for byte in range(4)], np.uint32)
    half = _appended(length // 2)
    return _through(_appended(1), _through(half, half)) if length % 2 else _through(half, half)


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of each pair of texts put together, from their own CRCs."""
    lengths, which = np.unique(second_length, return_inverse=True)
    if not len(lengths):
        return second
    tables = np.stack([_appended(int(n)) for n in lengths])
    moved = tables[which, 0, first & np.uint32(255)]
    for byte in (1, 2, 3):
        moved ^= tables[which, byte, first >> np.uint32(8 * byte) & np.uint32(255)]
    return moved ^ second


def _scan(piece: str, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """CRC of each word of up to ``longest`` bytes, alone and after a blank, in order."""
    distinct = {word for word in piece.split(" ") if word and (len(word) <= longest // 4 or len(word.encode()) <= longest)}
    dictionary = ahocorasick.Automaton()
    crcs = np.zeros((2, len(distinct)), np.uint32)
    for number, word in enumerate(distinct):
        text = word.encode()
        crcs[:, number] = zlib.crc32(text), zlib.crc32(text, _BLANK_CRC)
        dictionary.add_word(f" {word} ", number)
    if not distinct:
        return crcs[0], crcs[1]
    dictionary.make_automaton()
    found = np.fromiter(map(itemgetter(1), dictionary.iter(piece)), np.int64)
    return crcs[0][found], crcs[1][found]


def word_crcs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC of each word, CRC of a blank and the word, and the length of these in bytes."""
    lengths = words.ends - words.starts
    alone, after = np.zeros(len(lengths), np.uint32), np.zeros(len(lengths), np.uint32)
    short = lengths <= LONGEST_WORD
    for k in np.flatnonzero(~short):
        text = words.data[words.starts[k]: words.ends[k]].tobytes()
        alone[k], after[k] = zlib.crc32(text), zlib.crc32(text, _BLANK_CRC)
    low = 0
    while low < len(lengths):
        high = max(low + 1, int(np.searchsorted(words.ends, words.starts[low] + PIECE_BYTES)))
        begin, end = words.starts[low], words.ends[high - 1]
        borders = words.bounds[(words.bounds > begin) & (words.bounds < end)] - begin
        piece = np.insert(words.data[begin:end], np.concatenate([[0], borders, [end - begin]]), 32).tobytes().decode()
        own = low + np.flatnonzero(short[low:high])
        alone[own], after[own] = _scan(piece, LONGEST_WORD)
        low = high
    return alone, after, lengths + 1


def run_buckets(words: Words, buckets: int = BUCKETS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the word that each starts with, and its bucket."""
    run, after, lengths = word_crcs(words)
    last = np.repeat(words.offsets[1:], words.counts)
    first, found = np.arange(len(run)), []
    for more in range(LONGEST_RUN):
        if more:
            inside = first + more < last[first]
            first, run = first[inside], run[inside]
            run = joined_crc(run, after[first + more], lengths[first + more])
        found.append((first, run % np.uint32(buckets)))
    return found


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in parts:
            for words in blocks(part.column(0), plain=True):
                for _, bucket in run_buckets(words, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size = len(documents)
    ratio = ((target + 1.0) * (documents.sum() + size)) / ((documents + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` (runs) and ``weight`` of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words in blocks(part.column(1), plain=True):
                total = np.zeros(int(words.offsets[-1]) + 1, np.int64)
                for first, bucket in run_buckets(words, len(gains)):
                    total[first + 1] += gains[bucket]
                counts.append(words.counts)
                weights.append(np.diff(np.cumsum(total)[words.offsets]))
            n = np.concatenate(counts)
            features = sum(np.maximum(n - more, 0) for more in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), pa.array(features), pa.array(np.concatenate(weights))],
                                             ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(batches, "id long, n_words long, n_features long, weight long")


def _gumbel(id_col: str, seed: int) -> Column:
    """Thousandths of a number of the Gumbel distribution that the id and the seed fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn: those with the
    highest scores, ranked from 1; the others have no rank.  Ties go to the smaller id.

    A null text is empty and has weight 0.  Repeated rows count and can be drawn each.  Rows with a null
    id share one random number and come last among ties.  An empty target or table is
    fine; other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + _gumbel("id", seed)).checkpoint()
    enough = F.col("n_words") >= least_words
    quota = weighed.where(enough).count() * percent // 100
    ranked = assign_ids(weighed.where(enough), [F.desc("score"), F.asc_nulls_last("id"), "weight", "n_words"], 0, "rank")
    rest = weighed.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return (ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).unionByName(rest)
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents with all their columns; see ``importance_ranks``.

    Rows that share a drawn ``doc_id`` all stay; rows without an id can't be picked out and go.
    """
    drawn = importance_ranks(docs, target, percent, least_words, seed).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
