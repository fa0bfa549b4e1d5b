"""Find benchmark items inside documents, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed
placeholders and all other tokens lower-case words. Windows of template tokens
join documents with benchmark items. Windows at one distance from each other
in both texts form an alignment; it counts as a leak if it is long enough and
its slots are consistent: wherever the item repeats a value, the document
repeats the value that took its place.

A capital that opens a sentence may begin a name or any other word. Windows
with such words go by both readings.

A window of mostly placeholders would match any text full of numbers or
names. Such windows of an item join by their actual tokens instead, so that
verbatim copies are found whatever the item is made of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm.word_hashes import (Texts, find_words, hash_windows, hash_words, lower_ascii, mix, text_blocks,
                                        window_starts)

WINDOW = 8
# Template tokens in a row that make a leak; a shorter item must be there whole.
MIN_TOKENS = 13
# Items of fewer tokens cannot be told from ordinary prose.
SHORTEST_ITEM = 5
# Tokens of a window that must be words, not placeholders, for it to match other values.
MIN_PLAIN = 4

# Unit words and symbols that count as placeholders, in lower case.
UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ton tons tonne tonnes
ms s min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years
ml cl l liter liters litre litres gallon gallons
usd eur gbp dollar dollars euro euros cent cents percent degrees
kmh mph w kw kwh v a hz khz mhz ghz j kj n pa
""".split()

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_TOKEN = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_POINT = np.isin(_BYTES, [44, 46])
_SENTENCE_END = np.isin(_BYTES, [10, 33, 46, 58, 63])
NUMBER, NAME, UNIT = np.array([11, 22, 33], dtype=np.uint64)

# Bits of the prefilter for window hashes: a fixed 512 KB.
FILTER_BITS = 22
# Keeps hashes of actual tokens apart from those of templates.
EXACT = np.uint64(44)


def _hashes_of(tokens: list[str]) -> np.ndarray:
    _, _, texts = next(text_blocks(pa.array([" ".join(tokens)])))
    return hash_words(texts, find_words(texts), lower_ascii())


_UNIT_HASHES = np.sort(_hashes_of(UNITS))


def template_tokens(texts: Texts):
    """Words, lower-case hash of each, template hash of each, whether it is a placeholder, and whether it may be a name.

    Words that may be names open a sentence with a capital; their template hash is that of the word.
    """
    data = texts.data
    lowered = data.copy()  # A-Z by the byte map, accented Latin-1 capitals (C3 80 to C3 9E) here
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    lowered[accented] += 0x20
    inside = _TOKEN[data]
    inner = np.flatnonzero(_POINT[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]) + 1
    inside[inner] = True  # 1,000.5 is one number
    words = find_words(texts, inside)
    plain = hash_words(Texts(lowered, texts.offsets), words, lower_ascii())
    if not len(plain):
        return words, plain, plain, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = digits[words.ends] > digits[words.starts]
    place = np.minimum(np.searchsorted(_UNIT_HASHES, plain), len(_UNIT_HASHES) - 1)
    after_number = np.append(False, number[:-1])
    unit = (_UNIT_HASHES[place] == plain) & after_number
    ends = np.append(0, np.cumsum(_SENTENCE_END[data]))
    opens = np.append(True, ends[words.starts[1:]] > ends[words.ends[:-1]])
    opens[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    second = np.minimum(words.starts + 1, words.ends - 1)
    capital = _UPPER[data[words.starts]] & ~_UPPER[data[second]] & ~number & ~unit
    name = capital & ~opens
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, plain)))
    return words, plain, template, number | unit | name, capital & opens


def _template_windows(texts: DataFrame, lengths: list[int], cells: Broadcast | None = None) -> DataFrame:
    """Windows of (id, text): by template with enough plain words, else exact, by their actual tokens.

    `cells` marks the hashes worth sending. With it, every window is also sent
    as an exact one, as the words around it may change what counts as a name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in text_blocks(batch["text"]):
                ids = batch["id"].slice(first, end - first)
                words, plain, template, slot, opener = template_tokens(block)
                # Slots of the two readings: without and with the words that may be names.
                slot_of = np.stack([slot, slot | opener])
                slots, openers = np.pad(np.cumsum(slot_of, axis=1), ((0, 0), (1, 0))), np.append(0, np.cumsum(opener))
                named = np.where(opener, NAME, template)
                for length in lengths:
                    starts = np.flatnonzero(window_starts(words, length))
                    hashes = np.concatenate([hash_windows(template, length)[starts], hash_windows(named, length)[starts],
                                             mix(hash_windows(plain, length)[starts] + EXACT)])
                    typed = slots[:, starts + length] - slots[:, starts] <= length - min(MIN_PLAIN, length - 1)
                    found = np.concatenate([typed[0], typed[1] & (openers[starts + length] > openers[starts]),
                                            ~typed[0] if cells is None else np.ones_like(typed[0])])
                    if cells is not None:
                        found &= cells.value[hashes >> np.uint64(64 - FILTER_BITS)]
                    reading = np.repeat([0, 1, 2], len(starts))[found]
                    exact = reading == 2
                    starts, hashes = np.tile(starts, 3)[found], hashes[found]
                    text = np.searchsorted(words.bounds, starts, side="right") - 1
                    values = [plain[s:s + length][slot_of[r % 2, s:s + length]].view(np.int64) for s, r in zip(starts, reading, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(np.full(len(starts), length, np.int32)),
                         pa.array((starts - words.bounds[text]).astype(np.int32)),
                         pa.array(np.diff(words.bounds)[text].astype(np.int32)), pa.array(values, pa.list_(pa.int64())), pa.array(exact)],
                        ["id", "hash", "length", "start", "n_tokens", "slots", "exact"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, hash long, length int, start int, n_tokens int, slots array<long>, exact boolean")


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (id, item_id, n_windows, n_values, verbatim): one row per document and item that it leaks.

    n_windows counts the windows in the longest alignment and n_values the
    distinct values in its slots; it is verbatim if the document has the same
    ones. Rows without a text or an id match nothing, nor do items of fewer
    than SHORTEST_ITEM tokens. Repeated rows count once. Other columns are
    ignored.
    """
    spark = docs.sparkSession

    def read(df: DataFrame, own_id: str, text: str) -> DataFrame:
        return df.select(F.col(own_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")

    # An item shorter than a window is one window of its own length.
    wanted = (_template_windows(read(items, item_id_col, item_text_col), list(range(SHORTEST_ITEM, WINDOW + 1)))
              .where(F.col("length") == F.least("n_tokens", F.lit(WINDOW)))
              .select("hash", "length", F.col("id").alias("item_id"), F.col("start").alias("item_start"), F.col("slots").alias("item_slots"), "exact"))
    lengths = [row["length"] for row in wanted.select("length").distinct().collect()]
    cells = np.zeros(2**FILTER_BITS, dtype=bool)
    for row in wanted.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("cell")).distinct().toLocalIterator():
        cells[row["cell"]] = True

    found = _template_windows(read(docs, id_col, text_col), lengths, spark.sparkContext.broadcast(cells))
    in_item = wanted.groupBy("item_id").agg(F.count_distinct("item_start").alias("n_item_windows"),
                                            F.size(F.collect_set(F.when(~F.col("exact"), F.col("item_start")))).alias("n_item_typed"))
    aligned = (found.drop("n_tokens", "exact").join(wanted.drop("length"), "hash")
               .withColumn("slots", F.when(F.col("exact"), F.col("item_slots")).otherwise(F.col("slots")))
               .groupBy("id", "item_id", (F.col("start") - F.col("item_start")).alias("shift"))
               .agg(F.count_distinct("item_start").alias("n_windows"),
                    F.size(F.collect_set(F.when(~F.col("exact"), F.col("item_start")))).alias("n_typed"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs")))
    values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    enough = F.lit(MIN_TOKENS - WINDOW + 1)
    leaks = (aligned.join(in_item, "item_id")
             .where((F.col("n_windows") >= F.least(enough, "n_item_windows"))
                    | ((F.col("n_typed") > 0) & (F.col("n_typed") >= F.least(enough, "n_item_typed"))))
             .where(F.size("pairs") == values))  # each value of the item has one counterpart
    best = F.max(F.struct("n_windows", values.alias("n_values"),
                          F.forall("pairs", lambda p: p["item_slots"] == p["slots"]).alias("verbatim")))
    return (leaks.groupBy("id", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "item_id", "best.*"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
