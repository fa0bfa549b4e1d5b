"""Remove passages that an earlier document already holds.

A window is a run of consecutive words of one document. Every word covered by
a window whose word sequence also starts in a document with a smaller id is
removed. Windows are judged on the input, not on what is left of it.

Nearly all windows of a corpus occur once. A first pass counts windows in a
count-min sketch that all tasks merge; a second pass groups only the windows
that the sketch counts at least twice. The sketch never counts too low, so no
repeated window is lost. To keep it small, a window is counted under the
smallest hash of the six-word runs inside it, which repeats whenever the
window does.

A passage may stand in a large share of all documents. Each task therefore
compares its own documents first: of the holders of a window, only the one
with the smallest id still has to be compared with those of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendhouse.llm import repeat_sketch
from trendhouse.llm.word_hashes import Texts, find_words, hash_windows, hash_words, mix, text_blocks, window_starts

WINDOW = 13
RUN = 6
# Windows that a task compares with each other before it sends them.
COMPARED = 2_000_000


def _windows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per window: first word, text, hash of its words, smallest hash of the runs inside it."""
    words = find_words(texts)
    hashes = hash_words(texts, words)
    starts = np.flatnonzero(window_starts(words, size))
    run = min(RUN, size)
    runs = hash_windows(hashes, run)
    smallest = runs[:len(runs) - (size - run)].copy() if len(runs) > size - run else runs[:0]
    for i in range(1, size - run + 1):
        np.minimum(smallest, runs[i:i + len(smallest)], out=smallest)
    return starts - words.bounds[words.text_of_word()[starts]], words.text_of_word()[starts], hash_windows(hashes, size)[starts], smallest[starts]


def _settle(rows: pa.Table) -> pa.Table:
    """Mark the windows that a smaller id among these rows holds too.

    They need no further comparison, so their hashes are changed to spread
    them over all tasks.
    """
    rows = rows.combine_chunks()
    hashes, checks = rows["hash"].to_numpy(), rows["check"].to_numpy()
    ids = pc.rank(rows["id"], tiebreaker="min").to_numpy()
    order = np.lexsort((ids, checks, hashes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    settled = np.empty(len(order), dtype=bool)
    settled[order] = ids[order] > smallest
    spread = mix(hashes.view(np.uint64) + ids.astype(np.uint64) + np.uint64(1)).view(np.int64)
    return (rows.set_column(0, "hash", pa.array(np.where(settled, spread, hashes)))
            .append_column("settled", pa.array(settled)))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Return (id, n_words, n_removed, text): every row's words that stay, joined by one space.

    Rows without a text have no words. Rows without an id stay whole and never
    count as the first holder. Repeated rows with one id are one document and
    get equal results. Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with_id = texts.where("id IS NOT NULL")

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, block in text_blocks(batch["text"]):
            _, text, _, smallest = _windows(block, window)
            changed = np.ones(len(smallest), dtype=bool)
            changed[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
            yield smallest[changed]

    sketch = spark.sparkContext.broadcast(repeat_sketch.repeated_hashes(with_id, counted))
    id_type = texts.schema["id"].dataType.simpleString()

    def possible_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in text_blocks(batch["text"]):
                start, text, hashes, smallest = _windows(block, window)
                found = repeat_sketch.may_repeat(sketch.value, smallest)
                ids = batch["id"].slice(first, end - first).take(pa.array(text[found]))
                check = (mix(hashes[found] ^ smallest[found]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found].view(np.int64)), pa.array(check), ids,
                     pa.array(start[found].astype(np.int32))], ["hash", "check", "id", "start"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for found in possible_repeats(batches):
            held.append(found)
            n += found.num_rows
            if n >= COMPARED:
                yield from _settle(pa.Table.from_batches(held)).to_batches(max_chunksize=100_000)
                held, n = [], 0
        if n:
            yield from _settle(pa.Table.from_batches(held)).to_batches(max_chunksize=100_000)

    # Hash and check together identify a word sequence by 96 bits.
    windows = with_id.mapInArrow(candidates, f"hash long, check int, id {id_type}, start int, settled boolean")
    first_id = F.min("id").over(W.partitionBy("hash", "check"))
    repeated = (windows.withColumn("first_id", first_id).where("settled OR id > first_id")
                .groupBy("id").agg(F.collect_set("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"], strict=True):
                words = (text or b"").split()  # bytes split at ASCII white space
                stays = words
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    at = np.asarray(starts.values)
                    at = at[at + window <= len(words)]
                    edges[at] += 1
                    edges[at + window] -= 1
                    stays = list(compress(words, np.cumsum(edges) == 0))
                n_words.append(len(words))
                n_removed.append(len(words) - len(stays))
                kept.append(b" ".join(stays).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "text"])

    return (texts.join(repeated, "id", "left")
            .mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
