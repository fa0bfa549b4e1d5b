"""Category documents: validation, flattening and the per-region snapshot.

Each raw document (one row per file: `file_path`, `content`) is parsed once
into a VARIANT with `try_parse_json`, which separates invalid JSON from a
missing, empty or non-array `items`. Flattening walks the objects key by key,
so that leaves of any name in later files become extra columns instead of
being dropped. Extra columns hold text: a leaf may change its type from file
to file. Per-file counts use higher-order functions on the item array and
need no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse.functions import columns as C
from trendhouse.operators.dedup import best_row_per_key
from trendhouse.runtime import new_run_folder

# Item leaves with a fixed name and type; any other leaf is appended.
FIXED_LEAVES = [
    ("kind", "$.kind", T.StringType()),
    ("etag", "$.etag", T.StringType()),
    ("id", "$.id", T.StringType()),
    ("snippet_channelId", "$.snippet.channelId", T.StringType()),
    ("snippet_title", "$.snippet.title", T.StringType()),
    ("snippet_assignable", "$.snippet.assignable", T.BooleanType()),
]


def _one_json_value(text: Column) -> Column:
    """The text as VARIANT, NULL unless it is a single JSON value.

    The parser ignores what follows a value. Only a comma may follow one both
    in an array and in an object, and after a comma the array has two elements.
    """
    in_array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when((F.size(in_array) == 1) & in_object.isNotNull(), F.try_parse_json(text))


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each document and classify it.

    Adds `doc` (VARIANT, NULL when not valid JSON), `valid_json`,
    `items_state` (missing / not_array / empty / ok; NULL when invalid),
    `items_arr` (array<variant> when ok), `error`, `error_kind`, `loadable`,
    `region` and `file_date` (from the path).
    """
    doc = _one_json_value(F.col("content"))
    # Documents are few but each is parsed whole: spread them over all task
    # slots instead of one task per input file.
    spark = files.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, 1)
    df = files.repartition(slots).select("file_path", doc.alias("doc"))
    items_v = F.variant_get(F.col("doc"), "$.items", "variant")
    is_array = F.schema_of_variant(items_v).startswith("ARRAY")
    arr = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    state = (F.when(F.col("doc").isNull(), F.lit(None).cast("string"))
             .when(items_v.isNull(), F.lit("missing"))
             .when(~is_array, F.lit("not_array"))
             .when(F.size(arr) == 0, F.lit("empty"))
             .otherwise(F.lit("ok")))
    df = df.withColumns({"valid_json": F.col("doc").isNotNull(), "items_state": state})
    df = df.withColumn("items_arr", F.when(F.col("items_state") == "ok", arr))
    kind = (F.when(~F.col("valid_json"), F.lit("invalid_json"))
            .when(F.col("items_state") == "empty", F.lit("empty_items"))
            .when(F.col("items_state") == "not_array", F.lit("items_not_array")))
    return df.withColumns({
        "error_kind": kind,
        "error": kind.isNotNull(),
        "loadable": kind.isNull(),
        "region": C.region_from_path("file_path"),
        "file_date": C.date_from_path("file_path"),
    })


def _item_string(x: Column, path: str) -> Column:
    return F.try_variant_get(x, path, "string")


def validate_reference(parsed: DataFrame) -> DataFrame:
    """Per file: loadable or not, and items missing an id or a title."""
    arr = F.col("items_arr")
    ok = F.col("items_state") == "ok"
    missing_id = F.size(F.filter(arr, lambda x: _item_string(x, "$.id").isNull()))
    missing_title = F.size(F.filter(arr, lambda x: _item_string(x, "$.snippet.title").isNull()))
    return parsed.select(
        "file_path", "valid_json", "items_state",
        F.when(ok, F.size(arr)).cast("int").alias("item_count"),
        F.when(ok, missing_id).cast("int").alias("missing_id"),
        F.when(ok, missing_title).cast("int").alias("missing_title"),
        "error",
    )


def document_fields(parsed: DataFrame) -> DataFrame:
    """Documents that are objects, spread into one VARIANT column per field
    besides file_path; a missing field is NULL."""
    fields = F.try_variant_get("doc", "$", "map<string,variant>")
    objects = parsed.select("file_path", fields.alias("fields")).where("fields IS NOT NULL")
    names = objects.select(F.explode(F.map_keys("fields")).alias("name")).distinct().collect()
    return objects.select("file_path", *[F.col("fields")[r["name"]].alias(r["name"]) for r in sorted(names)])


def rows_per_file(parsed: DataFrame) -> Column:
    """Rows a loadable file yields after keeping the last of repeated ids:
    distinct non-NULL ids plus items without id; 1 for a document without items."""
    arr = F.col("items_arr")
    ids = F.transform(arr, lambda x: _item_string(x, "$.id"))
    with_id = F.size(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))
    without_id = F.size(F.filter(ids, lambda i: i.isNull()))
    return (F.when(F.col("items_state") == "ok", with_id + without_id)
            .when(F.col("items_state") == "missing", F.lit(1))).cast("int")


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """Per file: region, date, rows that it yields and what keeps it from loading."""
    return parsed.select("file_path", "region", "file_date", "loadable", "error_kind",
                         F.when(F.col("loadable"), rows_per_file(parsed)).alias("rows"))


def load_manifest(parsed: DataFrame) -> DataFrame:
    """Per file: region and rows on success, the error kind on failure,
    and `run_failed` on every row when any file failed."""
    out = file_outcomes(parsed).select(
        "file_path", "region", "rows",
        F.when(F.col("loadable"), F.lit("ok")).otherwise(F.lit("error")).alias("status"), "error_kind")
    # One boolean for the whole run: a summary value, not row data.
    failed = out.agg(F.max(F.col("status") == "error").alias("f")).first()["f"]
    return out.withColumn("run_failed", F.lit(bool(failed)))


def document_rows(parsed: DataFrame) -> DataFrame:
    """One variant `v` per output row of a loadable file: each item (with its
    position) or the whole document when it has no `items` key.

    The rows are written to a folder of their own and read back, so that the
    documents are parsed once however often the rows are walked."""
    spark = parsed.sparkSession
    items = F.transform("items_arr", lambda x, i: F.struct(i.cast("int").alias("position"), x.alias("v")))
    document = F.array(F.struct(F.lit(None).cast("int").alias("position"), F.col("doc").alias("v")))
    rows = parsed.where("loadable").select(
        "file_path", "region", "file_date", F.inline(F.when(F.col("items_state") == "ok", items).otherwise(document)))
    path = new_run_folder(spark).path("document_rows")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _has_keys(v: Column) -> Column:
    shape = F.schema_of_variant(v)
    return shape.startswith("OBJECT<") & (shape != "OBJECT<>")


def item_leaves(rows: DataFrame) -> DataFrame:
    """(file_path, file_date, position, name, value) of every leaf of the row variants.

    Objects give way to the values of their keys, level by level, until none
    is left. A leaf's name joins its keys with `_`. Arrays are leaves, as are
    JSON nulls, with a NULL value. Rows that are no objects have no leaves.
    """
    spark = rows.sparkSession
    found = rows.where(_has_keys(F.col("v"))).select("file_path", "file_date", "position", F.lit(None).cast("string").alias("name"), "v")
    while not found.where(_has_keys(F.col("v"))).isEmpty():
        keys = spark.tvf.variant_explode_outer(F.when(_has_keys(F.col("v")), F.col("v")).outer())
        found = found.lateralJoin(keys).select(
            "file_path", "file_date", "position", F.concat_ws("_", "name", "key").alias("name"),
            F.when(F.col("key").isNull(), F.col("v")).otherwise(F.col("value")).alias("v"))
    return found.where(F.schema_of_variant("v") != "OBJECT<>").select(
        "file_path", "file_date", "position", "name", F.col("v").cast("string").alias("value"))


def leaf_columns(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """The column of each extra leaf, by leaf name.

    Column names ignore case. A leaf whose name differs from that of another
    column in case only gets a suffix made from its own name, so that it has
    the same column in every load; `taken` lists the columns of earlier loads.
    """
    taken = {name for name, _, _ in FIXED_LEAVES} | set(taken)
    columns = {}
    for name in sorted(set(names) - {name for name, _, _ in FIXED_LEAVES}):
        own = f"{name}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
        twins = {other for other in taken if other.lower() == name.lower()} - {name}
        columns[name] = own if own in taken or twins else name
        taken.add(columns[name])
    return columns


def flatten_reference(parsed: DataFrame, all_leaves: bool = True, taken: Iterable[str] = ()) -> DataFrame:
    """One row per item of every loadable file (or one row per document
    without items), keeping only the last position of an id repeated within a
    file. With `all_leaves`, leaves beyond the fixed ones follow as text."""
    rows = document_rows(parsed)
    flat = rows.select("file_path", "region", "position", *[F.try_variant_get("v", p, t.simpleString()).alias(n) for n, p, t in FIXED_LEAVES])
    with_id = flat.where(F.col("id").isNotNull())
    out = best_row_per_key(with_id, ["file_path", "id"], ["position"]).unionByName(flat.where(F.col("id").isNull()))
    columns: dict[str, str] = {}
    if all_leaves:
        leaves = item_leaves(rows).where(~F.col("name").isin([name for name, _, _ in FIXED_LEAVES]))
        columns = leaf_columns([r["name"] for r in leaves.select("name").distinct().collect()], taken)
    if columns:
        # Keys such as "a_b" and "a": {"b": …} give one name; the text that sorts first is kept.
        named = leaves.groupBy("file_path", "position", "name").agg(F.min("value").alias("value"))
        extra = named.groupBy(F.col("file_path").alias("of_file"), F.col("position").alias("at")).agg(
            F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("leaves"))
        out = out.join(extra, (F.col("file_path") == F.col("of_file")) & F.col("position").eqNullSafe(F.col("at")), "left")
    return out.select(*[name for name, _, _ in FIXED_LEAVES], F.col("file_path").alias("_source_file"), "region", "position",
                      *[F.col("leaves")[leaf].alias(column) for leaf, column in sorted(columns.items())])


def latest_files(outcomes: DataFrame) -> DataFrame:
    """Per region, the loadable file that defines it: greatest date, undated
    files lowest, then greatest path. Adds `files_seen` and the winner's rows."""
    best = outcomes.where("loadable").groupBy("region").agg(
        F.max(F.struct(F.col("file_date").isNotNull().alias("dated"), "file_date", "file_path", "rows")).alias("w"),
        F.count(F.lit(1)).cast("int").alias("files_seen"),
    )
    return best.select("region", F.col("w.file_path").alias("file_path"), F.col("w.file_date").alias("file_date"),
                       "files_seen", F.col("w.rows").alias("items"))


def newest_documents(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The parsed documents that define their regions."""
    return parse_documents(files.join(latest_files(outcomes).select("file_path"), "file_path", "left_semi"))


def reference_rows(flat: DataFrame, now: datetime) -> DataFrame:
    """Rows of the reference table: flattened items, stamped with the load instant."""
    fixed = [n for n, _, _ in FIXED_LEAVES]
    extra = [F.col(_quoted(c)) for c in flat.columns if c not in fixed + ["_source_file", "region", "position"]]
    return flat.select(*fixed, C.timestamp_literal(now).alias("_ingestion_timestamp"), "_source_file", "region", *extra)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lookup_from_documents(parsed: DataFrame) -> DataFrame:
    """The global id -> name lookup in one pass over the documents: each
    region keeps its newest loadable file together with that file's
    (position, id, title) triples, so no second scan or join is needed."""
    arr = F.col("items_arr")
    triples = F.when(F.col("items_state") == "ok", F.transform(arr, lambda x, i: F.struct(
        i.alias("position"), _item_string(x, "$.id").alias("id"),
        _item_string(x, "$.snippet.title").alias("snippet_title")))).otherwise(F.array(F.struct(
            F.lit(0).alias("position"), _item_string(F.col("doc"), "$.id").alias("id"),
            _item_string(F.col("doc"), "$.snippet.title").alias("snippet_title"))))
    loadable = parsed.where(F.col("loadable")).select("region", "file_date", "file_path", triples.alias("items"))
    best = loadable.groupBy("region").agg(F.max(F.struct(
        F.col("file_date").isNotNull().alias("dated"), "file_date", "file_path", "items")).alias("w"))
    items = best.select(F.col("w.file_path").alias("_source_file"), F.explode("w.items").alias("it")).select(
        "_source_file", "it.position", "it.id", "it.snippet_title")
    last = best_row_per_key(items.where(F.col("id").isNotNull()), ["_source_file", "id"], ["position"])
    return category_lookup(last)


def category_lookup(reference: DataFrame) -> DataFrame | None:
    """Global id -> name lookup: one row per integer id across all regions,
    the least title by code point (NULL titles ignored). None if the table
    has no ids or titles."""
    title = next((c for c in ("snippet.title", "snippet_title") if c in reference.columns), None)
    if title is None or "id" not in reference.columns:
        return None
    return (reference
            .select(C.lenient_long("id").alias("category_id"), F.col(_quoted(title)).alias("category_name"))
            .where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.min("category_name").alias("category_name")))


def title_conflicts(flat: DataFrame) -> DataFrame:
    """Ids with several titles and titles shared by several ids."""
    rows = flat.where(F.col("id").isNotNull() & F.col("snippet_title").isNotNull()).select(
        "id", F.col("snippet_title").alias("title"), "region")
    by_id = (rows.groupBy("id").agg(F.array_sort(F.collect_set("title")).alias("values"),
                                     F.array_sort(F.collect_set("region")).alias("regions"))
             .where(F.size("values") > 1)
             .select(F.lit("id").alias("kind"), F.col("id").alias("subject"), "values", "regions"))
    by_title = (rows.groupBy("title").agg(F.array_sort(F.collect_set("id")).alias("values"),
                                          F.array_sort(F.collect_set("region")).alias("regions"))
                .where(F.size("values") > 1)
                .select(F.lit("title").alias("kind"), F.col("title").alias("subject"), "values", "regions"))
    return by_id.unionByName(by_title)


def schema_drift(parsed: DataFrame) -> DataFrame:
    """Leaf columns that some but not all loadable files have, with the
    number of files having and lacking each and their first and last dates."""
    per_file = item_leaves(document_rows(parsed)).select("name", "file_path", "file_date").distinct()
    total = parsed.where(F.col("loadable")).count()
    agg = per_file.groupBy(F.col("name").alias("column_name")).agg(
        F.count(F.lit(1)).cast("int").alias("files_with"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )
    return (agg.withColumn("files_without", (F.lit(total) - F.col("files_with")).cast("int"))
            .where(F.col("files_without") > 0)
            .select("column_name", "files_with", "files_without", "first_date", "last_date"))
