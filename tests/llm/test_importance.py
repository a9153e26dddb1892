import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from stagedoor.llm import importance
from stagedoor.llm.importance import drawn_documents, importance_ranks
from stagedoor.llm.tokens import blocks


def plain_runs(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_ranks(docs, target, percent, least):
    """Every run spelled out and hashed on its own."""
    seen = Counter(b for _, text in docs for b in plain_runs(text)[1])
    wanted = Counter(b for text in target for b in plain_runs(text)[1])
    size, aim = sum(seen.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((seen[b] + 1) * aim)))
    rows = []
    for i, text in docs:
        n, buckets = plain_runs(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows.append((n, i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1] is None, r[1] or 0, r[3], r[0]))
    drawn = enough[: percent * len(enough) // 100]
    return sorted([r[1:] + (k,) for k, r in enumerate(drawn, 1)] + [r[1:] + (None,) for r in enough[len(drawn):]]
                  + [r[1:] + (None,) for r in rows if r[0] < least], key=str)


@pytest.mark.parametrize("piece, longest", [(1 << 21, 256), (40, 5), (1, 1)])
def test_dictionaries_of_any_size_give_every_word(monkeypatch, piece, longest):
    monkeypatch.setattr(importance, "PIECE_BYTES", piece)
    monkeypatch.setattr(importance, "LONGEST_WORD", longest)
    texts = ["The  cat's éa", "", "x", "a a a", None, " 数据 end" * 30, "b"]
    (words,) = blocks(pa.array(texts), plain=True)
    found = sorted(int(b) for _, bucket in importance.run_buckets(words) for b in bucket)
    assert found == sorted(b for text in texts for b in plain_runs(text)[1])


def test_ranks_equal_plain_count(spark):
    pick = random.Random(3)
    parts = ["The", "a", "éa", "x9", " ", "\x00", "-", " b", "\u0085", "数据", "K", "zebra", "\n", "_", "ß" * 130]
    text = lambda n: "".join(pick.choice(parts) + pick.choice([" ", " ", "", ". "]) for _ in range(n))
    docs = [(i, text(pick.randint(0, 60))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "w" * 70_000), (404, "The a " * 20_000), (None, text(40)), (None, None), (5, docs[5][1]), docs[6], docs[6]]
    target = [text(30) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(4)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, importance_ranks(df, aim, 30, 10).collect()), key=str) == plain_ranks(docs, target, 30, 10)


def test_target_like_documents_are_drawn(spark):
    pick = random.Random(1)
    text = lambda words: " ".join(pick.choice(words) for _ in range(50))
    rows = [(i, text(["sun", "sea", "sand"] if i % 10 == 0 else ["tax", "law", "court"]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, weight long")
    aim = spark.createDataFrame([(text(["sun", "sea", "sand"]),)], "text string")
    assert sorted(map(tuple, drawn_documents(df, aim, percent=10).collect())) == [r for r in rows if r[0] % 10 == 0]
    assert importance_ranks(df.limit(0), aim.limit(0)).collect() == []
    assert importance_ranks(df, aim.limit(0)).where("rank is not null").count() == 10
