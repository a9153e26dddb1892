import random
import re

import numpy as np
import pytest
import xxhash

from stagedoor.llm.simhash import near_duplicate_groups, near_links, leaf_groups
from stagedoor.llm import simhash


def plain_fingerprint(text, width=4):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints, max_bits):
    """Component of each position, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= max_bits)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_whole_table_against_all_pairs(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choice("ÀB cé the of\tand x9 \n end".split(" ")) for _ in range(pick.randint(0, 60))) for _ in range(80)]
    texts = base + [t + " more" for t in base[:30]] + base[:20] + ["", None, "  \n", "one", "ONE", "a " * 30_000]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint string").repartition(5)
    prints = [plain_fingerprint(t) for t in texts]
    label = plain_groups(prints, 4)
    smallest = {g: min(i for i, own in zip(ids, label) if own == g) for g in set(label)}
    want = sorted((i, f"{p:016x}", smallest[g]) for i, p, g in zip(ids, prints, label))
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == want
    assert near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("leaf_rows", [16, 200])
def test_trees_lose_no_near_pair(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf_rows)
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**64, 300, np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (len(prints), 4)).astype(np.uint64), axis=1)
        prints = np.unique(np.concatenate([prints, prints ^ flips]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = [tuple(r) for r in near_links(df, 4).collect()]
    want = leaf_groups(prints, np.ones(len(prints), bool), 4)
    where = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    label = np.arange(len(prints))
    for _ in range(50):
        for a, b in links:
            label[where[a]] = label[where[b]] = min(label[where[a]], label[where[b]])
    assert (label == want).all()
