"""Removal of repeated passages against a direct count of all windows."""

import random
import re

from trendhouse.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, size):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), i)
    out = []
    for i, w in words.items():
        gone = {k for at in range(len(w) - size + 1) if first[tuple(w[at:at + size])] < i for k in range(at, at + size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_equals_direct_count(spark):
    # Invented words; some runs are copied between documents.
    rng = random.Random(3)
    vocabulary = [f"é{i}" for i in range(50)] + ["a", "b,", " "]
    passages = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 40, 90)]
    docs = [(0, None), (1, ""), (2, " \t\r\n\x0b\x0c "), (3, "a")]
    for i in range(4, 80):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 30]))
        for _ in range(rng.choice([0, 1, 2])):
            words += rng.choice(passages) + rng.choices(vocabulary, k=3)
        docs.append((i, rng.choice(["  ", "\n", "\t"]).join(words)))
    docs.append((80, docs[40][1]))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, start int").repartition(4)
    assert sorted(map(tuple, remove_repeated_passages(df).collect())) == brute_force(docs, 13)
    assert sorted(map(tuple, remove_repeated_passages(df, window=4).collect())) == brute_force(docs, 4)


def test_empty_table_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    schema = "doc_id string, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    rows = remove_repeated_passages(spark.createDataFrame([(None, text), ("b", text), ("c", text), ("c", text)], schema)).collect()
    assert sorted((r.doc_id or "", r.n_removed) for r in rows) == [("", 0), ("b", 0), ("c", 20), ("c", 20)]
