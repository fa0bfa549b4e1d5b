"""Group documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their sets of distinct
n-word shingles reaches a threshold. The join is exact and runs in four steps:

1. Each set is cut into parts by shingle hash, so many that two linked sets
   must have several equal parts (their differences cannot touch all). Only
   hashes of parts move, a fixed number of bytes for each byte of text.
2. Sets that share one of their rarer parts are tied together, which gives
   groups of candidates without listing any pairs.
3. Inside a group, a T-occurrence search finds the links: a set must occur in
   at least T of the inverted lists of another set's shingles. Following
   DivideSkip, the short lists are merged and the long ones only probed by
   binary search for the sets that the merge found.
4. Links are joined to connected components.

Sets that are equal count as one throughout, however many copies they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendhouse.llm.word_hashes import (Texts, find_words, hash_windows, hash_words, lower_ascii, mix, text_blocks,
                                        window_starts)
from trendhouse.operators.components import connected_components
from trendhouse.runtime import RunFolder, new_run_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Shingles that one search task holds at a time, but for one longer document.
SEARCH_SHINGLES = 2_000_000
# Sets that one step of the search probes for.
PROBED = 100
# Sizes in one class differ by this factor at most.
CLASS_RATIO = 1.3
# A size class and its spare number are sent as class * SPARE_LIMIT + spare.
SPARE_LIMIT = 2**22
# Up to this many rows, of five numbers each, the list of texts to search goes to every task.
SENT_ROWS = 500_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    words = find_words(texts)
    hashes = hash_words(texts, words, lower_ascii())
    starts = np.flatnonzero(window_starts(words, size))
    text, shingles = words.text_of_word()[starts], hash_windows(hashes, size)[starts]
    for length in range(1, size):  # a shorter text is one shingle
        short = np.flatnonzero(np.diff(words.bounds) == length)
        if len(short):
            text = np.append(text, short)
            shingles = np.append(shingles, hash_windows(hashes, length)[words.bounds[short]])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    text, shingles = text[new], shingles[new]
    return shingles, np.searchsorted(text, np.arange(len(texts.offsets)))


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever the order of its shingles."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(3)), dtype=np.uint64))
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _size_classes(largest: int) -> np.ndarray:
    """Lower bounds of the size classes, up to above `largest`."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    return np.array(bounds)


def part_hashes(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, the set of each part, and its size class and spare number.

    A pair is compared in the size class of its smaller set; a set also takes
    part in the classes below where a partner may be that small. If sizes in a
    class stay below u, linked sets differ in at most (u - 1)(100 - p) / p
    shingles. With `spare` + 1 parts more than that, they have as many equal
    parts. A set may then ignore the `spare` parts that most other sets have,
    such as empty ones or those inside a well-known passage: of the parts that
    two linked sets share, the rarest is ignored by neither.
    """
    sizes = np.diff(bounds)
    classes = _size_classes(int(sizes.max(initial=1)))
    own = np.searchsorted(classes, sizes, side="right") - 1
    below = np.searchsorted(classes, np.maximum(1, -(-sizes * percent // 100)), side="right") - 1
    found, owners, families = [], [], []
    for level in range(int(own.max(initial=0)) + 1):
        differ = int(classes[level + 1] - 1) * (100 - percent) // percent
        sets = np.flatnonzero((sizes > 0) & (below <= level) & (own >= level))
        if not differ or not len(sets):
            continue  # without a difference, only equal sets link
        empty = (differ + 4) * np.exp(-classes[level] / (differ + 4))  # empty parts to expect
        spare = int(3 + 1.5 * empty + 2 * np.sqrt(empty))
        parts = differ + 1 + spare
        n = sizes[sets]
        within = np.repeat(np.arange(len(sets)), n)
        at = np.arange(n.sum()) + np.repeat(bounds[sets] - np.append(0, np.cumsum(n)[:-1]), n)
        values = shingles[at]
        cell = within * parts + (mix(values) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        cell, values = cell[order], mix(values[order] + np.uint64(1))
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        sums = np.zeros(len(sets) * parts, dtype=np.uint64)
        sums[cell[first]] = np.add.reduceat(values, first)
        number = np.tile(np.arange(parts, dtype=np.uint64), len(sets)) + np.uint64(level << 32)
        found.append(mix(sums + mix(number + np.uint64(7))))
        owners.append(np.repeat(sets, parts))
        families.append(np.full(len(sums), level * SPARE_LIMIT + spare, dtype=np.int32))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(found), np.concatenate(owners), np.concatenate(families)


def find_links(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component among these sets (T-occurrence search).

    Sets are searched in order of size against the smaller ones before them.
    A linked smaller set shares at least T = size * percent / 100 shingles.
    """
    sizes = np.diff(bounds)
    n = len(sizes)
    order = np.argsort(sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(n)
    owner = np.repeat(rank, sizes)
    by_shingle = np.lexsort((owner, shingles))
    postings = owner[by_shingle]
    number = np.cumsum(np.diff(shingles[by_shingle], prepend=shingles[by_shingle][:1]) != 0)
    keys = number * n + postings  # ascending: all lists can be probed by one search
    list_of, own_place = np.empty_like(keys), np.empty_like(keys)
    list_of[by_shingle], own_place[by_shingle] = number, np.arange(len(keys))
    list_start = np.searchsorted(number, list_of)
    smallest_partner = np.searchsorted(sizes[order], -(-sizes * percent // 100))

    component = np.arange(n)
    for me, row in enumerate(order):
        mine = slice(bounds[row], bounds[row + 1])
        size = int(sizes[row])
        lengths = own_place[mine] - list_start[mine]
        filled = np.flatnonzero(lengths)
        # A linked set is in `needed` lists at least, so in one at least of all but the needed - 1 longest.
        needed = -(-size * percent // 100)
        if not size or len(filled) < needed:
            continue
        short = filled[np.argsort(lengths[filled], kind="stable")[:len(filled) - needed + 1]]
        starts, ends = list_start[mine][short], own_place[mine][short]
        found = np.concatenate([postings[a:b] for a, b in zip(starts, ends, strict=True)])
        found = found[found >= smallest_partner[row]]

        def link(tried: np.ndarray) -> None:
            probes = list_of[mine][:, None] * n + tried
            shared = (keys[np.minimum(np.searchsorted(keys, probes), len(keys) - 1)] == probes).sum(axis=0)
            linked = 100 * shared >= percent * (size + sizes[order[tried]] - shared)
            for label in np.unique(component[tried[linked]]):
                low, high = sorted((label, component[me]))
                component[component == high] = low

        link(found[-1:])  # near copies of one text mostly end here
        found = np.unique(found[component[found] != component[me]])
        while len(found):  # one set of each other component at a time
            tried = np.unique(component[found], return_index=True)[1][:PROBED]
            link(found[tried])
            found = np.delete(found, tried)
            found = found[component[found] != component[me]]
    return order[component[rank]]


def _smallest_member(members: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each row, the smallest member of its group."""
    order = np.lexsort((members, groups))
    first = np.flatnonzero(np.diff(groups[order], prepend=-1))
    smallest = np.empty_like(members)
    smallest[order] = np.repeat(members[order][first], np.diff(first, append=len(order)))
    return smallest


def search_tasks(members: DataFrame) -> DataFrame:
    """Deal the sets of (set, n_shingles, component) out: (set, component, low, high), one row per search that needs it.

    A search is one (component, low, high). A group of more shingles than one
    search should hold is dealt into chunks, and each pair of chunks is a
    search of its own. Small groups share searches, with a null component.
    """
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    small = F.col("total") * 8 <= SEARCH_SHINGLES
    n_shared = 4 * (totals.where(small).agg(F.ceil(F.sum("total") / SEARCH_SHINGLES)).first()[0] or 1)
    chunks = F.ceil(F.col("total") / SEARCH_SHINGLES).cast("int")
    shared = F.pmod(F.xxhash64("component"), F.lit(int(n_shared))).cast("int")
    return (members.join(totals.select("component", chunks.alias("chunks"), F.when(small, shared).alias("shared")), "component")
            .withColumn("own", F.pmod(F.xxhash64("set"), "chunks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
            .select("set", F.when(F.col("shared").isNull(), F.col("component")).alias("component"),
                    F.coalesce("shared", F.least("own", "other")).alias("low"),
                    F.coalesce("shared", F.greatest("own", "other")).alias("high")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                          scratch: RunFolder | None = None) -> DataFrame:
    """Return (id, n_shingles, component_id), one row for each row of `docs`.

    The component is named by its smallest id. A text of fewer words than a
    shingle is one shingle; without words, or null, it has none and links with
    nothing, so that its component is its own id. Rows that repeat an id each
    count as a document. Other columns of `docs` are ignored. The result reads
    what the steps before it wrote to `scratch`.
    """
    spark = docs.sparkSession
    folder = scratch or new_run_folder(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in text_blocks(batch["text"]):
                shingles, bounds = shingle_sets(block, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, end - first), pa.array(np.diff(bounds).astype(np.int64)), pa.array(set_hashes(shingles, bounds))],
                    ["id", "n_shingles", "set"])

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # of copies in one task, only the first sends its parts
        for batch in batches:
            for _, _, block in text_blocks(batch["text"]):
                shingles, bounds = shingle_sets(block, shingle_words)
                hashes = set_hashes(shingles, bounds)
                new = np.zeros(len(hashes), dtype=bool)
                new[np.unique(hashes, return_index=True)[1]] = True
                new &= np.array([h not in sent for h in hashes.tolist()], dtype=bool)
                sent.update(hashes[new].tolist())
                parts, owners, families = part_hashes(shingles, bounds, min_percent)
                found = new[owners]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[owners[found]]), pa.array(parts[found].view(np.int64)), pa.array(families[found])],
                    ["set", "part", "family"])

    texts.mapInArrow(describe, f"id {id_type}, n_shingles long, set long").write.parquet(folder.path("sets"))
    sets = spark.read.parquet(folder.path("sets"))

    # A set may come from several tasks; its parts share a place then.
    holders = W.partitionBy("part")
    longest_first = W.partitionBy("set", "family").orderBy(F.desc("n_sets"), F.desc("part"))
    ties = (texts.select("text").mapInArrow(parts_of, "set long, part long, family int")
            .withColumns({"n_sets": F.count("*").over(holders), "low": F.min("set").over(holders), "high": F.max("set").over(holders)})
            .where("low < high").drop("high")
            .withColumn("place", F.dense_rank().over(longest_first))
            .where((F.col("place") > F.col("family") % SPARE_LIMIT) & (F.col("set") > F.col("low")))
            .select("set", "low").distinct())
    groups = connected_components(ties, folder.within("ties")).withColumnRenamed("node", "set")

    # One text of each tied set is searched. While these are few, the other
    # texts stay where they are; beyond that, a join moves each text once.
    members = sets.groupBy("set", "n_shingles").agg(F.min("id").alias("id")).join(groups, "set")
    searches = search_tasks(members.drop("id")).join(members.select("set", F.col("id").alias("of_id")), "set")
    searches.write.parquet(folder.path("searches"))
    searches = spark.read.parquet(folder.path("searches"))
    listed = F.broadcast(searches) if searches.count() <= SENT_ROWS else searches
    dealt = texts.join(listed, F.col("id").eqNullSafe(F.col("of_id"))).select("set", "text", "component", "low", "high")

    def search(table: pa.Table) -> pa.Table:
        shingles, bounds = [], [np.zeros(1, np.int64)]
        for _, _, block in text_blocks(pa.concat_arrays(table["text"].chunks)):
            found, at = shingle_sets(block, shingle_words)
            shingles.append(found)
            bounds.append(at[1:] + bounds[-1][-1])
        shingles, bounds = np.concatenate(shingles), np.concatenate(bounds)
        heads = find_links(shingles, bounds, min_percent)
        # Where rows repeat an id, the text may be another one than the set's.
        sets = set_hashes(shingles, bounds)
        return pa.table({"set": sets, "head": _smallest_member(sets, heads)})

    links = dealt.groupBy("component", "low", "high").applyInArrow(search, "set long, head long")

    linked = connected_components(links.where("set != head"), folder.within("links"))
    labelled = (sets.select("id", "n_shingles", "set")
                .join(linked.withColumnRenamed("node", "set"), "set", "left")
                .withColumn("label", F.coalesce("component", "set")))
    names = labelled.where("n_shingles > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    return (labelled.join(names, "label", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, min_percent=90)
