"""From raw documents to tokens for training, in five stages.

Each stage reads all that the stage before kept. Its result is written as
Parquet below the shared folder of spark.checkpoint.dir and read again, so a
lost executor repeats part of one stage only.

All stages take an empty table. A null text is empty, and a document without
20 words goes at the first stage. Rows that repeat a doc_id are judged by their
own text there; later stages drop them together. Of equal or nearly equal
documents the smallest doc_id stays.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm.benchmark_leaks import benchmark_leaks
from trendhouse.llm.byte_bpe import VOCABULARY, encode_and_decode
from trendhouse.llm.line_quality import apply_quality_rules
from trendhouse.llm.secret_scan import find_secrets, masked
from trendhouse.llm.shingle_join import near_duplicate_groups
from trendhouse.runtime import new_run_folder


def _with_text(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs` out of `row`, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `found`.

    The ids are written first, so that the planner knows their size and moves
    the texts only if the ids are too many to send to every task.
    """
    path = new_run_folder(docs.sparkSession).path("dropped")
    found.select("doc_id").distinct().coalesce(8).write.parquet(path)
    dropped = docs.sparkSession.read.parquet(path)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _frees_disk(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let each query of a stage delete its shuffle files when it ends, since no other one reads them."""
    @wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        return stage(spark, docs, folder)
    return started


@_frees_disk
def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor documents, and cut lines from the others that their host repeats."""
    return _with_text(apply_quality_rules(docs).where("kept"), docs, "clean_text")


@_frees_disk
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    scratch = new_run_folder(spark)
    kept = _without(docs, near_duplicate_groups(docs, scratch=scratch).where("component_id < doc_id"))
    scratch.remove(spark)
    return kept


@_frees_disk
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


@_frees_disk
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    found = find_secrets(docs).withColumn("safe_text", masked(F.col("text"), F.col("spans")))
    return _with_text(found, docs, "safe_text")


@_frees_disk
def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the length of the text that they decode to."""
    encoded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_run_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(written.path(f"stage-{number}"))
        docs = spark.read.parquet(written.path(f"stage-{number}"))
    return docs
