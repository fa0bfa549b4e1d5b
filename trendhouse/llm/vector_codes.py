"""Compress vectors to short codes: every part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its
own, fitted by k-means on integers, so that every task order gives the same
entries. The search for the nearest entry follows Ball k-means. An entry and
the parts assigned to it form a ball. Another entry can only be nearer to one
of these parts if it lies within twice the ball's radius: such entries are
neighbours. Half the distances to the neighbours cut the ball into a stable
core, whose parts keep their entry without a search, and into rings; a part in
the k-th ring is compared with the k nearest neighbours only. Nothing is
approximate: these bounds follow from the triangle inequality.

Each round writes the vectors with their codes, since the next round starts
from them. Every task adds one row with its sums, which Spark adds up, so only
codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.runtime import new_run_folder

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are compared as whole multiples of 1 / SCALE, rounded down.
SCALE = 256
# Larger components count as this one, so that all distances fit in 64 bits.
LARGEST = 2.0**19
_FAR = np.iinfo(np.int64).max


def _squared(difference: np.ndarray) -> np.ndarray:
    return (difference * difference).sum(axis=-1)


def nearest_entries(points: np.ndarray, codes: np.ndarray, entries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, of equal ones the first, and its squared distance.

    `codes` holds any entry for each point to start from; the nearer, the less
    is left to search. `reach` bounds the squared distance between an entry
    and the points that start from it.
    """
    apart = _squared(entries[:, None] - entries[None])
    np.fill_diagonal(apart, -1)
    neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    rings = np.take_along_axis(apart, neighbours, axis=1)
    rings[rings / 4 > reach[:, None]] = _FAR
    start, own = codes, _squared(points - entries[codes])
    codes, best = codes.copy(), own.copy()
    searched = np.arange(len(points))
    for ring in range(rings.shape[1]):
        searched = searched[rings[start[searched], ring] <= 4 * own[searched]]
        if not len(searched):
            break
        tried = neighbours[start[searched], ring]
        distance = _squared(points[searched] - entries[tried])
        nearer = (distance < best[searched]) | ((distance == best[searched]) & (tried < codes[searched]))
        codes[searched[nearer]], best[searched[nearer]] = tried[nearer], distance[nearer]
    return codes, best


def _as_matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Rows by parts by components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _assign(rows: DataFrame, books: np.ndarray, reach: np.ndarray, path: str) -> DataFrame:
    """Write all rows with their nearest entries, and the sums of each task in a row of its own."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        furthest = np.zeros((parts, entries), dtype=np.int64)
        schema = None
        for batch in batches:
            vectors = _as_matrix(batch["vector"], parts)
            before = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            codes, error = np.empty_like(before), np.zeros(len(vectors), dtype=np.int64)
            for part in range(parts):
                codes[:, part], distance = nearest_entries(vectors[:, part], before[:, part], books[part], reach[part])
                np.add.at(sums[part, :, :width], codes[:, part], vectors[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=entries)
                np.maximum.at(furthest[part], codes[:, part], distance)
                error += distance
            new = {"codes": pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                   "error": pa.array(error), "sums": pa.nulls(len(codes), pa.list_(pa.int64())),
                   "furthest": pa.nulls(len(codes), pa.list_(pa.int64()))}
            out = pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in columns], columns)
            schema = out.schema
            yield out
        if schema is not None:
            totals = {"sums": sums, "furthest": furthest}
            yield pa.RecordBatch.from_arrays(
                [pa.array([totals[f.name].ravel()], f.type) if f.name in totals else pa.nulls(1, f.type) for f in schema], schema=schema)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema} | {
        "codes": "binary", "error": "bigint", "sums": "array<bigint>", "furthest": "array<bigint>"}
    columns = list(kinds)
    rows.mapInArrow(assign, ", ".join(f"{name} {kind}" for name, kind in kinds.items())).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _total(rows: DataFrame, column: str, function) -> np.ndarray:
    """Combine the tasks' arrays place by place; their length depends on the codebooks only."""
    totals = (rows.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("place", "value"))
              .groupBy("place").agg(function("value").alias("value")).orderBy("place").collect())
    return np.array([row["value"] for row in totals], dtype=np.int64)


def _moved(books: np.ndarray, assigned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Move each used entry to the mean of its parts, rounded down; also bound the new balls' radii."""
    sums = _total(assigned, "sums", F.sum).reshape(*books.shape[:2], -1)
    count = sums[:, :, -1:]
    moved = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    furthest = _total(assigned, "furthest", F.max).reshape(books.shape[:2])
    radius = np.sqrt(furthest.astype(float)) + np.sqrt(_squared(moved - books).astype(float))
    return moved, radius**2 * (1 + 1e-9) + 1


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Return the codes and the codebooks, as integers by part, entry and component.

    The codes have one row per kept row of `rows`: row (the input row without
    its vector, as a struct, so that no names clash), codes (one byte per
    part) and error (the summed squared distances to the entries).

    Rows without a vector, or with a null or non-finite component, are left
    out. Shorter vectors than the longest count as ending in zeros, also to
    make the length a multiple of `parts`. The codebooks start as the parts
    of the vectors with the smallest ids (of equal ids, the smallest vectors);
    with fewer vectors than `entries`, they are that much smaller. Repeated
    rows count as often as they occur. An empty table gives no codes and empty
    codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte: entries must lie between 1 and 256")
    spark = rows.sparkSession
    folder = new_run_folder(spark)
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector_col]
    kept = rows.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where(
        F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    scaled = F.transform("vector", lambda x: F.floor(SCALE * F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x))))
    kept = kept.withColumn("vector", F.concat(scaled, F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size("vector"))))
    first = kept.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    books = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    assigned = kept.select("row", "vector", F.lit(bytes(parts)).alias("codes"))
    if not first:
        return assigned.select("row", "codes", F.lit(0).cast("bigint").alias("error")), books
    reach = np.full(books.shape[:2], np.inf)
    for number in range(rounds + 1):
        assigned = _assign(assigned.select("row", "vector", "codes"), books, reach, folder.path(f"codes-{number}"))
        if number < rounds:
            books, reach = _moved(books, assigned)
            assigned = assigned.where("sums IS NULL")
    return assigned.where("sums IS NULL").select("row", "codes", "error"), books


def vector_code_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = codes.select(F.col("row.vec_id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error",
                         F.col("row.label").alias("label"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
