"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from trendhouse.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(docs, size, percent):
    sets = [shingles(t, size) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    names = {}
    for i, (doc_id, _) in enumerate(docs):
        names[find(i)] = min(names.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), names[find(i)]) for i, (doc_id, _) in enumerate(docs))


def made_up_docs(seed=5):
    """Invented word lists with copies, edited copies, chains of edits and a line that many share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = [None, "", "  \n", "one", "ONE", "two words", "two  Words", "É é", "é é"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 12, 25, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            docs.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words.append("extra")
    line = " ".join(vocabulary[:12])
    docs += [f"{line}\n{' '.join(rng.choices(vocabulary, k=6))}" for _ in range(30)]
    ids = list(range(len(docs)))
    rng.shuffle(ids)
    return list(zip(ids, docs))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent, monkeypatch):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string").repartition(3)
    expected = brute_force(docs, size, percent)
    rows = shingle_join.near_duplicate_groups(df, shingle_words=size, min_percent=percent).collect()
    assert sorted(map(tuple, rows)) == expected
    monkeypatch.setattr(shingle_join, "SEARCH_SHINGLES", 150)  # groups in several chunks
    rows = shingle_join.near_duplicate_groups(df, shingle_words=size, min_percent=percent).collect()
    assert sorted(map(tuple, rows)) == expected


def test_searches_of_a_large_group_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "SEARCH_SHINGLES", 2000)
    rows = [(i, 10, 1) for i in range(4000)] + [(i, 10, i // 5) for i in range(4000, 6000)]  # one group of 20 chunks
    members = spark.createDataFrame(rows, "set long, n_shingles long, component long")
    tasks = shingle_join.search_tasks(members)
    held = tasks.groupBy("component", "low", "high").count().collect()
    assert max(r["count"] * 10 for r in held) < 3 * 2000
    assert sum(r.component == 1 for r in held) == 20 * 21 // 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicate_groups(docs).collect() == []


def test_long_and_short_sets_search():
    sets = [np.arange(1, 101), np.arange(1, 96), np.arange(200, 210), np.arange(1, 92)]
    bounds = np.cumsum([0, *map(len, sets)])
    heads = shingle_join.find_links(np.concatenate(sets).astype(np.uint64), bounds, 90)
    assert heads[0] == heads[1] == heads[3] != heads[2]
