import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagedoor.llm import mixing
from stagedoor.llm.mixing import mix_sources


@pytest.fixture()
def leaf_budgets(spark):
    """Budgets of leaves given as a dictionary."""
    def budgets(leaves, weights, budget, epochs):
        names = [f"level{k}" for k in range(len(next(iter(leaves))))]
        frame = spark.createDataFrame([(*path, held) for path, held in leaves.items()], ", ".join(f"{n} string" for n in names) + ", _held long")
        return {tuple(r[n] for n in names): r["_given"] for r in mixing.leaf_budgets(frame, names, weights, budget, epochs).collect()}
    return budgets


def plain_budgets(leaves, weights, budget, epochs, path=()):
    """The same, branch by branch: fill whoever can't take a full share, then share out what is left again."""
    if path in leaves:
        return {path: budget}
    below = {leaf[:len(path) + 1] for leaf in leaves if leaf[:len(path)] == path}
    room = {b: epochs * sum(held for leaf, held in leaves.items() if leaf[:len(b)] == b) for b in below}
    given = dict.fromkeys(below, 0.0)
    budget = min(budget, sum(room.values()))
    for zero in (False, True):
        group = [b for b in below if (weights.get(b, 1.0) <= 0) == zero]
        weight = {b: 1.0 if zero else weights.get(b, 1.0) for b in group}
        while group and budget > 0:
            full = [b for b in group if budget * weight[b] / sum(weight[g] for g in group) >= room[b]]
            if not full:
                given |= {b: budget * weight[b] / sum(weight[g] for g in group) for b in group}
                budget = 0
            for b in full:
                given[b] = room[b]
                budget -= room[b]
                group.remove(b)
    return {leaf: amount for b in below for leaf, amount in plain_budgets(leaves, weights, given[b], epochs, b).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_plain_ones(leaf_budgets, seed):
    rng = random.Random(seed)
    leaves = {(rng.choice("abc"), rng.choice(["x", "y", None]), str(rng.randrange(5))): rng.choice([0, 1, 7, 50, 900]) for _ in range(25)}
    weights = {leaf[:rng.randint(1, 3)]: rng.choice([0.0, 0.5, 2.0, 9.0]) for leaf in leaves}
    budget = rng.random() * 2 * sum(leaves.values())
    assert leaf_budgets(leaves, weights, budget, 2) == pytest.approx(plain_budgets(leaves, weights, budget, 2), abs=1e-6)


def test_shortage_goes_to_siblings_first(leaf_budgets):
    leaves = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    got = leaf_budgets(leaves, {}, 160, 1)
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 70, ("b", "z"): 80})
    got = leaf_budgets(leaves, {("a",): 3}, 400, 1)  # all of a falls short, so b takes the rest
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 290})
    assert sum(leaf_budgets(leaves, {}, 1e9, 2).values()) == pytest.approx(2220)
    assert leaf_budgets(leaves, {("a",): 0}, 500, 1)["b", "z"] == pytest.approx(500)


@pytest.mark.parametrize("broadcast_leaves", [0, 100])
def test_each_leaf_takes_its_prefix(spark, leaf_budgets, monkeypatch, broadcast_leaves):
    monkeypatch.setattr(mixing, "BROADCAST_LEAVES", broadcast_leaves)
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 3 == 0, "s").otherwise("t").alias("source"),
        F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 7).cast("int")), " ").alias("text"), F.lit("own").alias("_slice"))
    mixed = mix_sources(docs, ["source"], {("s",): 5.0, ("t",): 1.0, (None,): 0.0}, share=0.6, epochs=2, seed=1)
    held = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(F.col("doc_id") % 7).alias("n")).collect()}
    budgets = leaf_budgets({(k,): v for k, v in held.items()}, {("s",): 5.0, ("t",): 1.0, (None,): 0.0}, 0.6 * sum(held.values()), 2)
    rows = mixed.collect()
    assert {r["_slice"] for r in rows} == {"own"}
    taken = Counter()
    for r in rows:
        taken[r.source] += r.mix_tokens
    for (name,), amount in budgets.items():
        assert amount - 1 <= taken[name] < amount + 7
    assert max(Counter((r.doc_id, r.mix_epoch) for r in rows).values()) == 1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, rows))
    assert mixed.columns == [*docs.columns, "mix_tokens", "mix_epoch"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")], "doc_id long, text string, source string")
    assert mix_sources(docs, ["source"], {}, share=1.0, epochs=1).where("text is not null").count() == 3
    assert mix_sources(docs.limit(0), ["source"], {}).count() == 0
