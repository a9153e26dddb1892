import random

from stagedoor.llm.contamination import benchmark_overlaps, without_benchmark


def plain_overlap(doc, item, window=13, misses=3):
    a, b = doc.lower().split(), item.lower().split()
    if len(b) < window:
        return len(b) >= 8 and any(a[i: i + len(b)] == b for i in range(len(a)))
    return any(sum(x == y for x, y in zip(a[i: i + window], b[j: j + window])) >= window - misses
               for i in range(len(a) - window + 1) for j in range(len(b) - window + 1))


def test_against_comparing_all_windows(spark):
    pick = random.Random(2)
    word = lambda: pick.choice(["the", "of", "and"]) if pick.random() < .3 else f"w{pick.randint(0, 400)}"
    items = [" ".join(word() for _ in range(n)) for n in (30, 14, 13, 10, 8, 7, 1, 40)] + [""]
    docs = []
    for k in range(150):
        part = pick.choice(items).split()
        low = pick.randint(0, max(0, len(part) - 13))
        part = part[low: low + pick.randint(11, 20)]
        for _ in range(pick.randint(0, 5)):
            if part:
                part[pick.randrange(len(part))] = word()
        docs.append(" ".join([word() for _ in range(pick.randint(0, 9))] + part + [word() for _ in range(pick.randint(0, 9))]))
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if plain_overlap(doc, item)}
    assert 20 < len({d for d, _ in want}) < 150
    rows = [(d, doc, "own") for d, doc in enumerate(docs)] + [(500, None, ""), (501, "", ""), (502, items[0].upper().replace(" ", ", ") + "!", ""), (502, items[0], "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in benchmark_overlaps(df, bench).collect()]
    assert sorted(found) == sorted([*want, (502, 0), (502, 0)])
    clean = without_benchmark(df, bench)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted({r[0] for r in rows} - {d for d, _ in want} - {502})
    assert benchmark_overlaps(df, bench.limit(0)).count() == 0 and benchmark_overlaps(df.limit(0), bench).count() == 0
    assert without_benchmark(df, bench.limit(0)).count() == len(rows)
