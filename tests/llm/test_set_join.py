import random
import re

import numpy as np
import pytest

from stagedoor.llm import set_join
from stagedoor.llm.set_join import similar_text_groups


def plain_set(text, width=5):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, percent):
    """All pairs compared; the smallest id that links lead to."""
    sets = [plain_set(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root(k)] = min(i, least.get(root(k), i))
    found = ((i, len(s), least.get(root(k))) for k, ((i, _), s) in enumerate(zip(rows, sets)))
    return sorted(((i, n, c, i is not None and i == c) for i, n, c in found), key=str)


def made_texts(seed):
    pick = random.Random(seed)
    word = lambda: pick.choice("the of And é a b c d e f g h 数 x1 y2 z3".split())
    texts = []
    for size in (3, 8, 40, 60, 120, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(12):  # copies with few or many changed words
                copy = list(base)
                for _ in range(pick.choice([0, 0, 1, 1, 2, 3, 6])):
                    copy[pick.randrange(size)] = word() + word()
                texts.append(pick.choice([" ", "\n", "  "]).join(copy))
    texts += ["", None, " \t", "one", "ONE", "one one", "a b c d", "a b c d e", "w " * 30_000, "w " * 30_001, "long " * 4 + "x" * 100_000]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    return list(zip(ids, texts)) + [(None, texts[0]), (None, "only here"), (None, None), (ids[1], texts[1]), (ids[1], texts[9])]


@pytest.mark.parametrize("node_texts, percent", [(4096, 85), (10, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, node_texts, percent):
    monkeypatch.setattr(set_join, "NODE_TEXTS", node_texts)
    rows = made_texts(percent)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int").repartition(5)
    assert sorted(map(tuple, similar_text_groups(df, percent=percent).collect()), key=str) == plain_groups(rows, percent)


def test_empty_tables_and_tables_without_words(spark):
    df = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert similar_text_groups(df.limit(0)).collect() == []
    assert sorted(map(tuple, similar_text_groups(df).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_a_large_cluster_is_linked_as_pairs_are():
    draw = np.random.default_rng(2)
    sets = [np.unique(np.concatenate([np.arange(100), draw.integers(0, 400, 12)])).astype(np.uint64) for _ in range(150)]
    label = set_join.confirmed_links(sets, 85)
    want = list(range(len(sets)))
    for _ in range(len(sets)):
        for a in range(len(sets)):
            for b in range(len(sets)):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    want[a] = want[b] = min(want[a], want[b])
        if want == [want[w] for w in want]:
            break
    assert label.tolist() == want
