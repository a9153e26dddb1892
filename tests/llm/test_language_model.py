import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagedoor.llm.language_model import ENDINGS, StateModel, score_texts, train_states
from stagedoor.llm.tokens import blocks


def some_texts(count):
    pick = random.Random(4)
    tongues = [["the", "of", "rea", "thing", "And"], ["der", "die", "keit", "Ung", "ß"], ["le", "é", "que", "ment", "la"]]
    for k in range(count):
        own = tongues[k % 3]
        yield k, " ".join(pick.choice(own) + (pick.choice(own) if pick.random() < .4 else "") for _ in range(pick.randint(0, 40)))


def test_counts_and_baseline(spark):
    docs = [*some_texts(300), (300, None), (301, ""), (302, "the " * 20_000), (302, "new word"), (None, "the \x0b end")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = score_texts(df, F.col("doc_id") % 5 != 0, range_chars=3000).collect()
    split = [(i, re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]) for i, t in docs]
    seen = Counter(w for i, words in split if i is not None and i % 5 for w in words)
    n, below = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    want = sorted((str(i), len(words), sum(seen[w] > 0 for w in words), n, sum(math.log10((seen[w] + .1) / below) for w in words)) for i, words in split)
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    held = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.9  # higher, as both are negative
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_words_of_every_text_get_classes(spark):
    copies = [(k, "same old words") for k in range(2500)]
    long = [(3000 + k, "rare tongue " * 3000) for k in range(3)]
    df = spark.createDataFrame(copies + long, "doc_id long, text string").repartition(4)
    words = next(blocks(pa.array(["same old words rare tongue"])))
    model = train_states(df)
    assert set(model.frequent) == set(words.hashes())
    assert (model.classes(words, words.hashes()) > ENDINGS).all()


def small_model():
    draw = np.random.default_rng(2)
    follow = draw.dirichlet(np.ones(3), 3)
    return StateModel(np.zeros(0, np.uint64), draw.dirichlet(np.ones(3)), np.full(3, 1 / 3), follow, draw.dirichlet(np.ones(4), 3).T)


def test_forward_recursion_and_expected_counts_are_exact():
    model, lengths = small_model(), np.array([2, 4, 1])
    classes = np.array([1, 0, 3, 2, 2, 0, 0])
    follow, start, emit, want = np.zeros((3, 3)), np.zeros(3), np.zeros((4, 3)), []
    for low, n in zip(np.cumsum(lengths) - lengths, lengths):
        own = classes[low: low + n]
        paths = list(itertools.product(range(3), repeat=int(n)))
        mass = [model.start[p[0]] * np.prod([model.emit[c, s] for c, s in zip(own, p)]) * np.prod([model.follow[a, b] for a, b in zip(p, p[1:])]) for p in paths]
        want.append(math.log(sum(mass)))
        for p, m in zip(paths, np.array(mass) / sum(mass)):
            start[p[0]] += m
            for a, b in zip(p, p[1:]):
                follow[a, b] += m
            for c, s in zip(own, p):
                emit[c, s] += m
    assert model.log_likelihood(classes, lengths) == pytest.approx(np.array(want))
    assert model.expected(classes, lengths) == pytest.approx(np.concatenate([start, follow.ravel(), emit.ravel()]))
