"""Quality and toxicity are learned from made-up texts and judged on others."""

import random

import numpy as np
import pytest

from stagedoor.llm.labelled import label_shares
from stagedoor.llm.quality import LineField, keep_good, learn_quality, score_quality
from stagedoor.llm.toxicity import learn_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string"
ODD = [(9001, None, "own"), (9002, "", "own"), (9003, " \n\t\n ", "own"), (None, "some words here", "own"),
       (9004, "same line\n" * 2, "own"), (9004, "same line\n" * 2, "own"), (9005, "long " * 50_000, "own")]


def texts(count, spoil, seed=1):
    pick = random.Random(seed)
    for k in range(count):
        lines = [" ".join("".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 8))) for _ in range(pick.randint(5, 14)))
                 for _ in range(pick.randint(1, 8))]
        marked = k % 4 == 0
        yield k, spoil(lines, pick) if marked else "\n".join(lines), int(marked)


def shout(lines, pick):
    return "\n".join([lines[0]] + [line.upper().replace(" ", "!! ") for line in lines * 2])


def insult(lines, pick):
    words = " ".join(lines).split()
    for _ in range(1 + len(words) // 12):  # made-up insults: known stems with any ending
        words.insert(pick.randrange(len(words)), pick.choice(["zorg", "quaxi"]) + pick.choice(["", "a", "el", "ons", "tis"]))
    return " ".join(words)


def shares_right(scores, marked, least):
    got = {r.doc_id: r.score for r in scores.collect() if r.doc_id is not None}
    assert all(0 <= s <= 1 for s in got.values())
    tested = [k for k in marked if k % 5 == 0]
    return np.mean([(got[k] >= least) == bool(marked[k]) for k in tested])


def test_quality_on_held_out_texts(spark):
    rows = list(texts(600, shout))
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + ODD, DOCS)
    labels = spark.createDataFrame([(k, 1 - bad) for k, _, bad in rows if k % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = learn_quality(docs, labels)
    scores = score_quality(docs, field)
    assert scores.count() == len(rows) + len(ODD)
    assert shares_right(scores, {k: 1 - bad for k, _, bad in rows}, 0.3) > 0.97
    kept = keep_good(docs, field, 0.3)
    assert kept.columns == docs.columns and kept.count() == scores.where("score >= 0.3").count()
    nothing = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.limit(0), field).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rows = list(texts(800, insult))
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + ODD, DOCS)
    labels = spark.createDataFrame([(k, bad) for k, _, bad in rows if k % 5] + [(None, 1), (3, None)], "doc_id long, toxic int")
    models = learn_toxicity(docs, labels)
    scores = score_toxicity(docs, models)
    assert scores.count() == len(rows) + len(ODD)
    assert shares_right(scores, {k: bad for k, _, bad in rows}, 0.7) > 0.97
    assert {r.score for r in score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), models).count() == 0
    assert label_shares(labels, "toxic")[1] == sum(bad for k, _, bad in rows if k % 5) + 1


def found_toxic(spark, spoil):
    """Share of held-out texts told apart when every tenth is spoiled."""
    rows = [(k, spoil(text.split(), random.Random(k), k % 10 == 0), int(k % 10 == 0)) for k, text, _ in texts(1500, lambda lines, pick: " ".join(lines))]
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(k, bad) for k, _, bad in rows if k % 3], "doc_id long, toxic int")
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    return [np.mean([got[k] == bool(bad) for k, _, bad in rows if k % 3 == 0 and bad == value]) for value in (0, 1)]


def test_rare_toxic_words_count(spark):
    pick = random.Random(3)
    insults = ["".join(pick.choice("aeioubcdlmnrst") for _ in range(8)) for _ in range(60)]  # made up; each in few texts

    def rare(words, pick, bad):
        return " ".join(words + pick.sample(insults, 4) if bad else words)

    ordinary, toxic = found_toxic(spark, rare)
    assert ordinary > 0.97 and toxic > 0.8


def test_words_count_to_their_end(spark):
    def long(words, pick, bad):  # made-up insults and everyday words that begin alike
        return " ".join(words + [pick.choice(["überflüssling", "counterplans"] if bad else ["überflüssig", "counterplan", "counterplanned"])] * 2)

    ordinary, toxic = found_toxic(spark, long)
    assert ordinary > 0.97 and toxic > 0.97


def test_marginals_are_exact():
    draw = np.random.default_rng(0)
    field = LineField(draw.normal(size=30), draw.normal(size=(2, 2)))
    lines = np.array([1, 4, 3])
    shown = draw.integers(0, 30, (8, 5))
    good, pairs = field.marginals(shown, lines)
    pull, expected, want = field.looks[shown].sum(axis=1), np.zeros((2, 2)), []
    for low, n in zip(np.cumsum(lines) - lines, lines):
        paths = [[p >> i & 1 for i in range(n)] for p in range(2 ** n)]
        mass = [np.exp(sum(pull[low + i] * y for i, y in enumerate(path)) + sum(field.follows[a, b] for a, b in zip(path, path[1:]))) for path in paths]
        want += [sum(m for m, path in zip(mass, paths) if path[i]) / sum(mass) for i in range(n)]
        for m, path in zip(mass, paths):
            for a, b in zip(path, path[1:]):
                expected[a, b] += m / sum(mass)
    assert good == pytest.approx(np.array(want)) and pairs == pytest.approx(expected)
