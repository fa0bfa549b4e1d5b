"""Category prediction from title words: multinomial naive Bayes written as
DataFrame aggregates and joins.

Training is a count per (category, word) and per category; scoring joins
an example's words with the per-word weights and keeps the best category
per example. Nothing is collected except one fallback category for titles
with no known word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_examples(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct (video_id, title, category_id) whose category is known."""
    known = lookup.select("category_id")
    return (silver.where(F.col("title").isNotNull() & F.col("category_id").isNotNull())
            .select("video_id", "title", "category_id").distinct()
            .join(known, "category_id", "left_semi"))


def _tokens(examples: DataFrame) -> DataFrame:
    ex = examples.withColumn("example_id", F.xxhash64("video_id", "title", "category_id"))
    return ex.select("example_id", "video_id", "category_id",
                     F.explode_outer(F.split(F.lower("title"), r"(?U)\s+")).alias("word")) \
             .where(F.col("word").isNull() | (F.col("word") != ""))


def train_naive_bayes(train: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """(word weights, class terms) of a multinomial model with Laplace
    smoothing `alpha`. A word w adds log(1 + count(w, c) / alpha) to class c;
    each class has prior log P(c) and a per-word base log(alpha / (T_c + alpha V))."""
    toks = _tokens(train).where(F.col("word").isNotNull())
    vocab = toks.select("word").distinct().count()
    wc = toks.groupBy("category_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
    totals = toks.groupBy("category_id").agg(F.count(F.lit(1)).alias("total_words"))
    priors = train.groupBy("category_id").agg(F.count(F.lit(1)).alias("docs"))
    n_docs = F.lit(max(train.count(), 1)).cast("double")
    classes = (priors.join(totals, "category_id", "left")
               .select("category_id",
                       (F.log(F.col("docs")) - F.log(n_docs)).alias("log_prior"),
                       F.log(F.lit(alpha) / (F.coalesce("total_words", F.lit(0)) + F.lit(alpha * max(vocab, 1)))).alias("base")))
    weights = wc.select("word", "category_id", F.log1p(F.col("cnt") / F.lit(alpha)).alias("w"))
    return weights, classes


def predict(examples: DataFrame, weights: DataFrame, classes: DataFrame) -> DataFrame:
    """Best category per example among categories sharing a word with it;
    titles without any known word get the most frequent category."""
    toks = _tokens(examples)
    known = toks.select("example_id", "word").join(weights.select("word").distinct(), "word", "left_semi")
    n_known = known.groupBy("example_id").agg(F.count(F.lit(1)).alias("n"))
    scored = (known.join(weights.withColumnRenamed("category_id", "cls"), "word")
              .groupBy("example_id", "cls").agg(F.sum("w").alias("s"))
              .join(n_known, "example_id")
              .join(classes.withColumnRenamed("category_id", "cls"), "cls")
              .select("example_id", "cls", (F.col("log_prior") + F.col("n") * F.col("base") + F.col("s")).alias("score")))
    best = scored.groupBy("example_id").agg(F.max(F.struct("score", F.col("cls"))).alias("b"))
    fallback = classes.orderBy(F.col("log_prior").desc(), F.col("category_id")).first()
    base = toks.select("example_id", "video_id", "category_id").distinct()
    default = F.lit(fallback["category_id"] if fallback else None).cast("bigint")
    return (base.join(best, "example_id", "left")
            .select("video_id", "category_id", F.coalesce(F.col("b.cls"), default).alias("predicted")))


def category_from_title(examples: DataFrame, held_out: Column) -> DataFrame:
    """Train on examples where `held_out` is false, predict the others."""
    train = examples.where(~held_out)
    test = examples.where(held_out)
    weights, classes = train_naive_bayes(train)
    return predict(test, weights, classes)
