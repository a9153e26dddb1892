import hashlib
import math

import numpy as np
import pytest

from stagedoor.llm.vector_codes import compress_vectors


def plain_codes(rows, parts, k, rounds):
    """The same k-means with whole-number lists, every distance measured."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(rows[0][2]) // parts
    cut = lambda v: [v[p * width: (p + 1) * width] for p in range(parts)]
    first = {}
    for i, _, v in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[2])):
        first.setdefault(i, v)
    books = [list(entries) for entries in zip(*(cut(first[i]) for i in sorted(first)[:k]))]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, _, v in rows:
                held.setdefault(nearest(cut(v)[p], book), []).append(cut(v)[p])
            books[p] = [[sum(x) // len(held[e]) for x in zip(*held[e])] if e in held else entry for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = []
    for i, label, v in rows:
        codes = [nearest(part, book) for part, book in zip(cut(v), books)]
        found.append((i, label, "".join(f"{c:02x}" for c in codes), sum(far(part, book[c]) for part, book, c in zip(cut(v), books, codes))))
    sums = {label: sum(e for _, other, _, e in found if other == label) for _, label, _, _ in found}
    return sorted(((i, label, code, error, sums[label], digest) for i, label, code, error in found), key=str)


@pytest.mark.parametrize("rounds, k, spread", [(2, 64, 0.1), (6, 20, 0.02), (1, 2, 3000.0), (2, 1, 0.1)])
def test_codes_equal_plain_k_means(spark, rounds, k, spread):
    draw = np.random.default_rng(rounds)
    centres = draw.normal(0, spread, (9, 16))
    rows = [(i * 3, int(i % 4) or None, (centres[i % 9] + draw.normal(0, spread / 4, 16)).tolist()) for i in range(400)]
    rows += [(i, 1, rows[i][2]) for i in range(30)]  # repeated vectors: ties
    rows += [(5000, 1, None), (5001, 1, []), (5002, None, [None] + [0.0] * 15), (5003, 2, [math.nan] * 16), (5004, 2, [math.inf] * 16),
             (5005, 3, [0.0] * 16), (None, 3, [0.25] * 16), (6, 7, [1.0] * 16), (6, 7, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    found = sorted(map(tuple, compress_vectors(df, 4, k, rounds).collect()), key=str)
    assert found == plain_codes(rows, 4, k, rounds)


def test_tables_without_vectors_and_unequal_parts(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, [float("nan")])], "vec_id long, label int, embedding array<float>")
    assert compress_vectors(df).collect() == [] and compress_vectors(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, 1, [1.0] * 5)], "vec_id long, label int, embedding array<float>"), parts=2)
