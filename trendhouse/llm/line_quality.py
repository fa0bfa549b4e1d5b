"""Quality rules for web documents: repetition inside a text, and lines that a host repeats.

Lines that many different documents of one host hold are menus, notices and
footers. They are hashed in normalised form, counted per host, and removed
where they stand on a large share of the host's texts, except from the first
document that has them. A document that loses most of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate if more different texts of its host hold it than this
# number and this share of the host's texts, so that large hosts keep their prose.
MAX_TEXTS_PER_LINE = 10
MAX_PERCENT_PER_LINE = 5
# A document is depleted if less of its words stay.
MIN_LEFT_PERCENT = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once and use it in an expression, wherever the optimizer moves that."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur twice or more."""
    def spread(placed: Column) -> Column:
        twice = F.filter(placed, lambda x, i: (x["hash"] == F.get(placed, i + 1)["hash"])
                         | ((i > 0) & (x["hash"] == F.get(placed, F.greatest(i - 1, F.lit(0)))["hash"])))
        return _let(F.array_sort(F.transform(twice, lambda x: x["at"])), lambda starts: F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def count(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(placed, spread)).otherwise(F.lit(0).cast("long"))

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    return F.when(F.size(words) >= REPEAT_WINDOW, _let(hashes, count)).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def _normalised(line: Column) -> Column:
    """Lower case, digits alike, white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), r"[\x20\x09-\x0D]+", " "))


def boilerplate_lines(texts: DataFrame, max_texts: int = MAX_TEXTS_PER_LINE,
                      max_percent: float = MAX_PERCENT_PER_LINE) -> DataFrame:
    """Return (id, line_numbers, n_line_words) for the rows of (id, host, text) that hold boilerplate lines.

    Copies of one text count once. The row with the smallest id keeps its line.
    """
    hashed = texts.where("id IS NOT NULL").select("id", F.xxhash64("host").alias("host"), "text", F.xxhash64("text").alias("text_hash"))
    hosts = hashed.groupBy("host").agg(F.count_distinct("text_hash").alias("n_host_texts"))
    lines = (hashed.select("id", "host", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
             .where(F.col("line").rlike(WORD))
             .select("id", "host", "number", "text_hash", F.regexp_count("line", F.lit(WORD)).alias("line_words"),
                     F.xxhash64("host", F.xxhash64(_normalised(F.col("line")))).alias("line_hash")))
    frequent = (lines.groupBy("line_hash").agg(F.count_distinct("text_hash").alias("n_texts"), F.min("id").alias("first_id"))
                .where(F.col("n_texts") > max_texts))
    found = (lines.join(frequent, "line_hash").where("id > first_id")
             .join(hosts, "host").where(100 * F.col("n_texts") > max_percent * F.col("n_host_texts")))
    return (found.groupBy("id", "number").agg(F.max("line_words").alias("line_words"))
            .groupBy("id").agg(F.collect_list("number").alias("line_numbers"), F.sum("line_words").alias("n_line_words")))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_texts: int = MAX_TEXTS_PER_LINE, min_left_percent: int = MIN_LEFT_PERCENT,
                        max_percent: float = MAX_PERCENT_PER_LINE) -> DataFrame:
    """Judge every row of `docs`.

    Returns `row` (the input row as a struct, so that no names clash), the
    text measures, base_failed, kept, n_left_words and clean_text (the text
    without boilerplate lines). A null text counts as empty and fails. Rows
    without a host form one host; rows without an id keep all their lines.
    Rows that repeat an id are judged one by one, and lose the lines found
    under that id.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    judged = (texts.select("row", "id", text_measures(F.col("text")).alias("measures"))
              .select("row", "id", "measures.*")
              .join(boilerplate_lines(texts.drop("row"), max_texts, max_percent), "id", "left"))
    left = F.col("n_words") - F.coalesce(F.col("n_line_words"), F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = 100 * F.col("n_left_words") < min_left_percent * F.col("n_words")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))  # not carried twice through the join
    clean = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("line_numbers", i)), "\n")
    return (judged.withColumn("n_left_words", left.cast("long"))
            .withColumn("base_failed", failed)
            .select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~failed & ~depleted).alias("kept"), "n_left_words",
                    F.when(F.col("line_numbers").isNull(), text).otherwise(clean).alias("clean_text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict for every document."""
    judged = apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select(F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_left_words")
