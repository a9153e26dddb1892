import random

from stagedoor.llm.simhash import one_per_group


def test_one_document_of_each_group_stays(spark):
    pick = random.Random(6)
    text = lambda: " ".join(str(pick.randint(0, 10**6)) for _ in range(40))
    a, b, c = text(), text(), text()
    rows = [(3, a), (1, a), (2, a + ""), (5, b), (5, b), (7, None), (6, ""), (None, c), (None, c), (9, text())]
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, component_id string")
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 5, 6, 9, None]


def test_rows_without_id_and_text_cost_no_document(spark):
    pick = random.Random(7)
    text = lambda: " ".join(str(pick.randint(0, 10**6)) for _ in range(40))
    rows = [(42, text(), 1), (50, text() * 2000, 2), (None, None, 3), (None, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, number int")
    kept = sorted((r.doc_id for r in one_per_group(df).collect()), key=str)
    assert kept == [42, 50, None]
    assert one_per_group(df.limit(0)).collect() == []


def test_whole_run(spark, sf0001):
    import corpus_pipeline

    mixed = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert set(docs.columns) < set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
