import random
import re

import pytest
from pyspark.sql import functions as F

from stagedoor.llm import repeats
from stagedoor.llm.ranges import Ranges
from stagedoor.llm.repeats import without_repeats


def plain(docs, width):
    """doc_id, words, removed words and kept words, by looking up every phrase."""
    split = [(i if i is not None else 10**18, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            phrase = tuple(words[k: k + width])
            first[phrase] = min(i, first.get(phrase, i))
    for (own, _), (i, words) in zip(docs, split):
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k: k + width])] < i:
                gone |= set(range(k, k + width))
        yield own, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("range_chars", [1500, 10**9])
def test_every_phrase_looked_up(spark, monkeypatch, range_chars):
    monkeypatch.setattr(repeats, "PIECES", 100)
    pick = random.Random(8)
    word = lambda: pick.choice("a b the É x, of and so Ω".split(" "))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 6, 9, 30)]
    docs = [(i * 3, "\n".join(pick.choice(passages) if pick.random() < .3 else " ".join(word() for _ in range(pick.randint(0, 25)))
                              for _ in range(pick.randint(0, 5)))) for i in range(120)]
    docs += [(7, docs[3][1]), (7, docs[3][1]), (None, passages[3]), (None, passages[3]), (None, "only here " * 9), (8, None), (10, ""), (11, " \n ")]
    df = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, n_words string").repartition(4)
    found = without_repeats(df, width=6, range_chars=range_chars)
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(re.findall("[^\x20\x09-\x0d]+", r.text or "")))
           for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain(docs, 6), key=str)
    assert sum(r[2] for r in got) > 100


def test_lines_stay(spark):
    twice = "one two three four five six"
    df = spark.createDataFrame([(1, twice), (2, f" first\tline\n{twice}\n\nlast  line ")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeats(df, width=6).collect()} == {1: twice, 2: " first\tline\nlast  line "}
    assert without_repeats(df.limit(0), width=6).count() == 0


def test_ranges_hold_like_amounts_of_text(spark):
    rows = [(k, "short") for k in range(4000)] + [(k, "long " * 400) for k in range(4000, 4100)] + [(None, f"none {k} " * 50) for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sizes = Ranges(df, "doc_id", "text", 20_000).add(df, "doc_id", "range").groupBy("range").agg(
        F.sum(F.length("text")).alias("chars"), F.count("doc_id").alias("ids"), F.count("*").alias("rows")).collect()
    assert max(r.chars for r in sizes) <= 40_000 and len(sizes) < 40
    assert all(r.ids in (0, r.rows) for r in sizes)


def test_null_ids_are_not_earlier_than_each_other(spark):
    shared = "one two three four five six"
    df = spark.createDataFrame([(None, f"{k} {shared} {k}") for k in range(50)] + [(1, "seven " + shared[4:])], "doc_id long, text string")
    found = without_repeats(df, width=6, range_chars=200).collect()
    assert {r.n_removed for r in found} == {0}
