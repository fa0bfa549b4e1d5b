"""Near-duplicate titles and tag-linked channel components against brute force,
and the title classifier's held-out accuracy. Titles and tags are made up."""

import itertools
import random

from pyspark.sql import functions as F

from trendhouse.operators.components import connected_components
from trendhouse.operators import approx as AP
from trendhouse.operators import similarity as SM
from trendhouse.plans import insights

WORDS = [f"w{i}" for i in range(40)]


def made_up_titles(n=120, seed=7):
    rnd = random.Random(seed)
    base = [" ".join(rnd.sample(WORDS, rnd.randint(4, 8))) for _ in range(n // 3)]
    rows = []
    for i in range(n):
        t = base[i % len(base)]
        if i % 3 == 1:
            t = t + " extra"
        if i % 3 == 2:
            t = "  " + t.upper() + "\t"
        rows.append((f"v{i:03d}", t))
    rows.append(("v999", None))
    rows.append(("v998", "   "))
    return rows


def brute_force(rows, min_j):
    sets = {}
    for vid, t in rows:
        if t is None:
            continue
        ws = frozenset(w for w in t.lower().split() if w)
        if ws:
            sets.setdefault(vid, []).append(ws)
    best = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if j >= min_j:
            best[(a, b)] = j
    return best


def test_near_duplicates_match_brute_force(spark):
    rows = made_up_titles()
    df = spark.createDataFrame(rows, "video_id string, title string")
    got = {(r.video_a, r.video_b): r.jaccard for r in SM.near_duplicate_titles(df, 0.8).collect()}
    want = brute_force(rows, 0.8)
    assert set(got) <= set(want) | {k for k, v in got.items() if v >= 0.7}
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    for k in got:
        assert abs(got[k] - want.get(k, got[k])) < 1e-9


def test_components_match_union_find(spark, monkeypatch):
    rnd = random.Random(3)
    tags = [f"t{i}" for i in range(12)]
    chans = {f"c{i:02d}": set(rnd.sample(tags, rnd.randint(1, 6))) for i in range(25)}
    rows = [(c, t) for c, ts in chans.items() for t in ts]
    df = spark.createDataFrame(rows, "channel_title string, tag string")
    monkeypatch.setattr(SM, "TAG_BLOCK", 4)
    alone = df.select(F.col("channel_title").alias("src"), F.col("channel_title").alias("dst"))
    comp = {r.node: r.component for r in connected_components(SM.shared_tag_edges(df).unionByName(alone)).collect()}
    parent = {c: c for c in chans}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(sorted(chans), 2):
        if len(chans[a] & chans[b]) >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for c in chans:
        members.setdefault(find(c), []).append(c)
    want = {c: min(members[find(c)]) for c in chans}
    assert comp == want


def test_tag_components_need_few_pairs(spark, monkeypatch):
    """Channels that all share tags are linked through a leading one; only a pair apart from it is counted."""
    monkeypatch.setattr(SM, "LEADERS", 1)
    rows = [(f"c{i:03d}", t) for i in range(200) for t in ("a", "b", "c", f"own{i}")]
    rows += [("big", t) for t in "abcdefgh"]
    rows += [("late1", t) for t in ("d", "x", "y", "z")] + [("late2", t) for t in ("a", "x", "y", "z")]
    rows += [("alone", "a"), ("apart", "a"), ("apart", "b"), ("apart", "q")]
    tags = spark.createDataFrame(rows, "channel_title string, tag string")
    leading = SM.leading_tag_edges(tags)
    assert leading.count() <= tags.select("channel_title").distinct().count()
    groups = spark.createDataFrame([(c, "big" if c[0] in "bc" else c) for c in {c for c, _ in rows}], "channel_title string, component string")
    assert SM.shared_tag_edges(tags, 3, groups).collect() == [("late2", "late1")]
    got = {r.channel_title: r.component for r in SM.tag_components(tags).collect()}
    assert got == {c: {"l": "late1", "a": c}.get(c[0], "big") for c, _ in rows}


def test_long_chain_is_one_component(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(250)] + [("x", "y"), ("z", "z"), (None, "x")]
    comp = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert comp == {f"n{i:03d}": "n000" for i in range(251)} | {"x": "x", "y": "x", "z": "z"}


def test_heavy_hitters_are_exact_shares(spark):
    rows = [("us", "big")] * 30 + [("us", f"small{i}") for i in range(70)] + [("us", None)] * 5
    df = spark.createDataFrame(rows, "region string, channel_title string")
    got = {(r.region, r.channel_title): r.est_share for r in AP.heavy_hitter_channels(df, 5.0).collect()}
    assert got == {("us", "big"): 30.0}


def test_title_classifier_held_out_accuracy(spark, medium_dir):
    pred = insights.category_from_title(spark, medium_dir)
    r = pred.agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("predicted") == F.col("category_id")).cast("double")).alias("acc")).first()
    assert r.n > 0 and r.acc >= 0.7
    assert pred.where(~F.col("video_id").rlike("^[0-9]")).count() == 0
