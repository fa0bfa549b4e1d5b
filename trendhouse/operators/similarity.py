"""Similar titles and linked channels without comparing every pair.

Near-duplicate titles use MinHash with banding (AND within a band of
`rows_per_band` hashes, OR across bands) over *distinct* word sets, so
identical titles are compared once; candidates are then checked with the
exact Jaccard similarity. Channels are linked by the number of tags that
they share, counted per pair; their components need only the pairs that
links to a few leading channels leave apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.operators.components import connected_components


def title_words(c: Column | str) -> Column:
    """Sorted distinct lower-cased words of a title (split on any white space)."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.split(F.lower(col), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.when(union > 0, inter / union)


def _seeded_hash(seed: int):
    return lambda w: F.xxhash64(F.lit(seed), w)


def minhash_bands(words: Column, bands: int, rows_per_band: int) -> Column:
    """Array of (band, bucket) structs of a word set: each band hashes
    `rows_per_band` minimum values of differently seeded word hashes."""
    sig = [F.array_min(F.transform(words, _seeded_hash(i))) for i in range(bands * rows_per_band)]
    return F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*sig[b * rows_per_band:(b + 1) * rows_per_band]).alias("bucket"))
        for b in range(bands)])


def near_duplicate_titles(titled: DataFrame, min_jaccard: float = 0.8, bands: int = 12,
                          rows_per_band: int = 4) -> DataFrame:
    """Pairs of different videos (video_a < video_b) with titles whose word
    sets have Jaccard similarity of at least `min_jaccard`, with the best
    similarity over their titles. With the defaults a pair at 0.8 is a
    candidate with probability above 0.99."""
    titles = (titled.where(F.col("title").isNotNull()).select("video_id", "title").distinct()
              .select("video_id", title_words("title").alias("words"))
              .where(F.size("words") > 0))
    sets = titles.select("words").distinct().withColumn("set_id", F.xxhash64("words"))
    buckets = sets.select("set_id", "words", F.explode(minhash_bands(F.col("words"), bands, rows_per_band)).alias("b"))
    b = buckets.select("set_id", F.col("b.band").alias("band"), F.col("b.bucket").alias("bucket"))
    cand = (b.alias("x").join(b.alias("y"), ["band", "bucket"])
            .where(F.col("x.set_id") < F.col("y.set_id"))
            .select(F.col("x.set_id").alias("set_a"), F.col("y.set_id").alias("set_b")).distinct())
    words = sets.select("set_id", "words")
    scored = (cand.join(words.withColumnRenamed("set_id", "set_a").withColumnRenamed("words", "wa"), "set_a")
              .join(words.withColumnRenamed("set_id", "set_b").withColumnRenamed("words", "wb"), "set_b")
              .withColumn("jaccard", jaccard(F.col("wa"), F.col("wb")))
              .where(F.col("jaccard") >= min_jaccard)
              .select("set_a", "set_b", "jaccard"))
    # identical word sets are similar to themselves (Jaccard 1)
    same = sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("jaccard"))
    set_pairs = scored.unionByName(same)
    vids = titles.withColumn("set_id", F.xxhash64("words")).select("video_id", "set_id").distinct()
    va = vids.withColumnRenamed("video_id", "v1").withColumnRenamed("set_id", "set_a")
    vb = vids.withColumnRenamed("video_id", "v2").withColumnRenamed("set_id", "set_b")
    pairs = set_pairs.join(va, "set_a").join(vb, "set_b").where(F.col("v1") != F.col("v2"))
    ordered = pairs.select(F.least("v1", "v2").alias("video_a"), F.greatest("v1", "v2").alias("video_b"), "jaccard")
    return ordered.groupBy("video_a", "video_b").agg(F.max("jaccard").alias("jaccard"))


# Channels of one tag that a task pairs with each other; a more common tag is dealt into blocks.
TAG_BLOCK = 500
# Channels per tag, those with the most tags, that every channel of the tag is compared with first.
LEADERS = 4


def _linkable_tags(channel_tags: DataFrame, min_shared: int) -> DataFrame:
    """Distinct tags of the channels that have at least `min_shared`, with that number as `n_tags`."""
    tags = channel_tags.select("channel_title", "tag").where("channel_title IS NOT NULL AND tag IS NOT NULL").distinct()
    enough = tags.groupBy("channel_title").agg(F.count("*").alias("n_tags")).where(F.col("n_tags") >= min_shared)
    return tags.join(enough, "channel_title")


def leading_tag_edges(channel_tags: DataFrame, min_shared: int = 3) -> DataFrame:
    """At most one link (src, dst) per channel: to the channel with the most tags
    among those leading its tags, if they share at least `min_shared` of these.

    All links are true ones but not all that exist; the work is proportional
    to the number of tags, however many channels have the same ones.
    """
    tags = _linkable_tags(channel_tags, min_shared)
    order = Window.partitionBy("tag").orderBy(F.desc("n_tags"), "channel_title")
    leading = (tags.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS)
               .select("tag", "n_tags", F.col("channel_title").alias("dst")))
    shared = (tags.select("tag", F.col("channel_title").alias("src")).join(leading, "tag").where("src != dst")
              .groupBy("src", "dst", "n_tags").agg(F.count("*").alias("n_shared")).where(F.col("n_shared") >= min_shared))
    return shared.groupBy("src").agg(F.max(F.struct("n_tags", "dst")).alias("best")).select("src", "best.dst")


def shared_tag_edges(channel_tags: DataFrame, min_shared: int = 3, groups: DataFrame | None = None) -> DataFrame:
    """Pairs of channels (src > dst) that share at least `min_shared` distinct tags.

    With `groups` (channel_title, component), only pairs of different groups.
    On each tag, the channels outside its most common group meet all others,
    and the meetings of a pair are counted. The former are dealt into blocks
    that meet the others apart, so no task holds all channels of a tag.
    """
    tags = _linkable_tags(channel_tags, min_shared).drop("n_tags")
    tags = tags.withColumn("component", F.col("channel_title")) if groups is None else tags.join(groups, "channel_title")
    sizes = tags.groupBy("tag", "component").agg(F.count("*").alias("n"))
    common = (sizes.groupBy("tag").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"))
              .where("n > most.n")
              .select("tag", F.col("most.component").alias("main"), F.ceil((F.col("n") - F.col("most.n")) / TAG_BLOCK).alias("blocks")))
    placed = tags.join(common, "tag")
    left = placed.where("component != main").select(
        "tag", F.pmod(F.xxhash64("channel_title"), "blocks").alias("block"), F.col("channel_title").alias("x"), F.col("component").alias("of_x"))
    right = placed.select("tag", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                          F.col("channel_title").alias("y"), F.col("component").alias("of_y"), "main")
    return (left.join(right, ["tag", "block"]).where("of_x != of_y AND (of_y = main OR x > y)")
            .groupBy(F.greatest("x", "y").alias("src"), F.least("x", "y").alias("dst")).agg(F.count("*").alias("n_shared"))
            .where(F.col("n_shared") >= min_shared).select("src", "dst"))


def tag_components(channel_tags: DataFrame, min_shared: int = 3) -> DataFrame:
    """(channel_title, component) of channels linked by at least `min_shared` common tags.

    Links to leading channels join most of a component at once; then only
    pairs of channels that are still apart have to be counted.
    """
    alone = channel_tags.select(F.col("channel_title").alias("src"), F.col("channel_title").alias("dst")).distinct()
    groups = connected_components(leading_tag_edges(channel_tags, min_shared).unionByName(alone)).withColumnRenamed("node", "channel_title")
    known = groups.select(F.col("channel_title").alias("src"), F.col("component").alias("dst"))
    joined = connected_components(shared_tag_edges(channel_tags, min_shared, groups).unionByName(known))
    return joined.withColumnRenamed("node", "channel_title")
