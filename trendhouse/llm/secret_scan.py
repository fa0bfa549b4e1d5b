"""Find and mask credentials in texts, with a trigram index over the corpus.

From each rule's regular expression follow trigrams that any match must hold,
as alternatives of sets. An inverted index lists the texts with each of these
trigrams; intersecting the lists gives a rule's candidate texts, and only
these are searched with the expression. A rule without mandatory trigrams
searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.runtime import new_run_folder

MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A named expression; a match counts if its `group` has `min_length` characters or more.

    The expression is read by Python (for its trigrams) and Java (to search),
    so it keeps to what both understand, and never matches the empty text.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# A key goes up to its END line. Without one, as in a text that was cut off, it goes on
# for its header fields and base64 lines, which may stand in quotes or have escaped ends.
# Possessive repeats keep Java from recursing, however long the key.
PRIVATE_KEY = Rule("private_key", (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:[\x20\t\r\n]|\\[rn])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:[\x20\t\r\n\"'+,>]|\\[rn])*+[A-Za-z0-9+/=]{24,}+)*+"
    r"(?:(?:[\r\n\"'+]|\\[rn])++[A-Za-z0-9+/]++={0,2}+(?![^\r\n\"'\\]))?+)"))
RULES = (
    *BASE_RULES,
    PRIVATE_KEY,
    Rule("github", r"ghp_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _literal_runs(parsed) -> list[list[str]]:
    """Alternatives of the texts that a match must hold, each text in one piece."""
    done: list[list[str]] = [[]]
    run = ""

    def close() -> None:
        nonlocal done, run
        done, run = [[*texts, run] for texts in done], ""

    for kind, value in parsed:
        if kind is op.LITERAL:
            run += chr(value)
            continue
        if kind is op.MAX_REPEAT and value[0] and len(value[2]) == 1 and value[2][0][0] is op.LITERAL:
            run += chr(value[2][0][1]) * value[0]
        close()
        if kind is op.SUBPATTERN:
            inner = _literal_runs(value[3])
        elif kind is op.BRANCH:
            inner = [texts for branch in value[1] for texts in _literal_runs(branch)]
        else:
            continue
        done = [[*a, *b] for a, b in product(done, inner)]
    close()
    return done


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of one set. Empty: no trigram is mandatory."""
    alternatives = [frozenset(text[i:i + 3].lower() for text in texts for i in range(len(text) - 2))
                    for texts in _literal_runs(_parser.parse(pattern))]
    return alternatives if all(alternatives) else []


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Return (trigram, text_hash): which texts of (text_hash, text) hold each trigram, in any case."""
    lowered = texts.select("text_hash", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("text_hash", F.explode(held).alias("trigram")).distinct()


def candidate_rules(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Return (text_hash, rules): the rules for which a text holds all trigrams of some alternative."""
    wanted = [F.struct(F.lit(rule.name).alias("rule"), F.lit(i).alias("alternative"), F.lit(t).alias("trigram"),
                       F.lit(len(trigrams)).alias("needed"))
              for rule in rules for i, trigrams in enumerate(mandatory_trigrams(rule.pattern)) for t in sorted(trigrams)]
    queries = index.sparkSession.range(1).select(F.inline(F.array(*wanted)))
    return (index.join(queries, "trigram")
            .groupBy("text_hash", "rule", "alternative", "needed").agg(F.count("*").alias("held"))
            .where("held = needed")
            .groupBy("text_hash").agg(F.collect_set("rule").alias("rules")))


SPAN = "array<struct<start:int,rule_no:int,kind:string,end:int>>"


def _spans(rule: Rule, number: int) -> Column:
    """Spans of a rule's matches in code points, from the texts between them."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"),
                           F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule_no"), F.lit(rule.name).alias("kind"), end.alias("end"))
        counts = F.coalesce(F.length(match["part"]) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).cast(SPAN).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(matches, none, add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Search every row of `docs`.

    Returns `row` (the input row as a struct, so that no names clash), text
    (null as empty) and spans: structs of start, rule_no, kind and end, by
    start and then by rule. Spans of different rules may overlap. Repeated
    rows give repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash"))
    trigrams = sorted({t for rule in rules for held in mandatory_trigrams(rule.pattern) for t in held})
    if trigrams:
        # Written first, so that the planner knows their size: the texts stay
        # where they are unless the candidates are too many to send to every task.
        path = new_run_folder(docs.sparkSession).path("candidates")
        index = trigram_index(docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash")), trigrams)
        candidate_rules(index, rules).write.parquet(path)
        rows = rows.join(docs.sparkSession.read.parquet(path), "text_hash", "left")
    searched = rows.withColumn("text", F.coalesce(F.col("row")[text_col], F.lit("")))
    found = [F.when(F.array_contains("rules", rule.name), _spans(rule, i)).otherwise(F.array().cast(SPAN))
             if mandatory_trigrams(rule.pattern)
             else F.when(F.col("text").rlike(rule.pattern), _spans(rule, i)).otherwise(F.array().cast(SPAN))
             for i, rule in enumerate(rules)]
    return searched.select("row", "text", F.array_sort(F.concat(*found)).alias("spans"))


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span, or run of overlapping spans, replaced by `mask`."""
    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when((span["start"] < state["at"]), state["out"])
                        .otherwise(F.concat(state["out"], between, F.lit(mask))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each basic kind it holds, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.name)).cast("long").alias(f"n_{rule.name}")

    base = F.filter("spans", lambda s: s["rule_no"] < len(BASE_RULES))
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, BASE_RULES),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
