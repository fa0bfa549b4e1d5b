"""Landing raw payloads in the Bronze folders, and reading them back.

Statistics envelopes land as one JSON document per file under
``region=/date=/hour=/``. File names carry the unique id of their landing, so a
later landing in the same hour never replaces an earlier file. Historical CSV rows land under
``region=/source_file=/`` with a header and RFC 4180 quoting, which keeps
multi-line fields intact.

Raw folders filled by others hold both shapes at different depths below one
root; `scan_statistics` and `read_documents` find their files by name and take
partition values from the paths.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.request import url2pathname

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse import schemas
from trendhouse.functions import columns as C

LANDING_PARTITIONS = ["region", "date", "hour"]


def _mounted_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of `root` if it lies on a disk that every machine mounts, not in another store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return url2pathname(uri.getRawPath()) if uri.getScheme() == "file" else None


def land_documents(documents: DataFrame, root: str, partitions: list[str], **options: str) -> None:
    """Append each row as a JSON document in a file of its own; nothing is overwritten.

    On a mounted disk, Spark's writer starts two processes per file to set
    permissions, which takes longer than all else. There the tasks create the
    files themselves. A task that runs again writes the same files again.
    """
    folder, landing = _mounted_folder(documents.sparkSession, root), uuid.uuid4()
    if folder is None:
        documents.write.mode("append").options(maxRecordsPerFile="1", **options).partitionBy(*partitions).json(root)
        return

    def escaped(value: str) -> str:  # as Spark's writers name folders
        return re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__"

    def write(rows: Iterable[Row]) -> None:
        task, made = TaskContext.get().partitionId(), set()
        for n, row in enumerate(rows):
            target = "/".join([folder, *(f"{key}={escaped(row[key] or '')}" for key in partitions)])
            name = f"part-{task:05d}-{landing}-{n:06d}.json"
            if target not in made:
                os.makedirs(target, exist_ok=True)
                made.add(target)
            with open(f"{target}/.{name}", "wb") as file:
                file.write(row["document"] + b"\n")
            os.replace(f"{target}/.{name}", f"{target}/{name}")  # readers see whole documents only

    os.makedirs(folder, exist_ok=True)
    fields = [c for c in documents.columns if c not in partitions]
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]), options)
    documents.select(*partitions, text.cast("binary").alias("document")).foreachPartition(write)


def land_responses(envelopes: DataFrame, root: str) -> None:
    """Append envelopes (items, _pipeline_metadata, region, date, hour) as
    one JSON document per file; nothing is overwritten."""
    land_documents(envelopes.select("items", "_pipeline_metadata", *LANDING_PARTITIONS), root, LANDING_PARTITIONS, ignoreNullFields="false")


def land_categories(documents: DataFrame, root: str) -> None:
    """Append category documents by region and date; columns hold their fields
    as VARIANT, so that a field is missing, null or anything else as fetched."""
    land_documents(documents, root, LANDING_PARTITIONS[:2])


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Read landed envelopes, one document per file, pretty-printed or not,
    with the declared schema; partition values stay text (``hour=07`` is
    ``"07"``)."""
    schema = T.StructType(schemas.ENVELOPE_SCHEMA.fields
                          + [T.StructField(c, T.StringType()) for c in LANDING_PARTITIONS])
    return spark.read.schema(schema).option("multiLine", "true").json(root)


CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               # fields stay as they are: padding, and NULL apart from empty text
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "\\N"}


def land_csv_by_region(rows: DataFrame, root: str) -> None:
    """Append CSV rows under region folders derived from the file name
    (first two letters, lower-cased), one sub folder per source file."""
    out = rows.withColumn("region", F.lower(F.substring("source_file", 1, 2)))
    (out.select(*schemas.CSV_FIELDS, "region", "source_file")
     .write.mode("append").options(**CSV_OPTIONS)
     .partitionBy("region", "source_file").csv(root))


def read_statistics_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read landed CSV files: 16 text fields plus the folder values."""
    schema = T.StructType(schemas.CSV_SCHEMA.fields + [T.StructField("region", T.StringType()),
                                                       T.StructField("source_file", T.StringType())])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(root)


# In exports by others, an empty field is NULL and a quoted empty field is empty text.
EXPORT_OPTIONS = {key: value for key, value in CSV_OPTIONS.items() if key != "nullValue"}
# Stands for quoted empty fields while the reader turns empty text into NULL.
_EMPTY = "\0"


def _relative_path(root: str, uri: str = "_metadata.file_path") -> Column:
    """The path of a scanned file below `root`, with its characters unescaped."""
    # In a path, a plus sign stands for itself.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    below = root.split(":", 1)[-1].rstrip("/").lstrip("/") + "/"
    return F.substring(path, F.locate(below, path) + F.lit(len(below)), F.length(path))


def _folder_value(path: Column, key: str) -> Column:
    """The value of a `key=` folder; the writer of such folders escapes special characters once more."""
    return F.url_decode(F.replace(C.path_segment_value(path, key), F.lit("+"), F.lit("%2B")))


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read some hundred small files per task.

    By default, opening a file counts as much as reading 4 MB, so that 32
    documents fill a task however small they are. A year of polls then makes so
    many tasks that starting them and moving their rows takes longer than reading."""
    name = "spark.sql.files.openCostInBytes"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(256 * 1024))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def scan_statistics(spark: SparkSession, root: str) -> list[DataFrame]:
    """The CSV exports and the API documents at any depth below `root`.

    The two frames have the columns of the raw tables; their columns tell
    which is which.
    """
    def files(ending: str):
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{ending}")

    path = _relative_path(root)
    exports = files("csv").options(**EXPORT_OPTIONS, emptyValue=_EMPTY).schema(schemas.CSV_SCHEMA).csv(root)
    fields = [F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in schemas.CSV_FIELDS]
    envelopes = files("json").option("multiLine", "true").schema(schemas.ENVELOPE_SCHEMA).json(root)
    return [exports.select(*fields, _folder_value(path, "region").alias("region"), F.substring_index(path, "/", -1).alias("source_file")),
            envelopes.select(path.alias("file_path"), "*", *(_folder_value(path, c).alias(c) for c in LANDING_PARTITIONS))]


def read_documents(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Whole JSON documents at any depth below `folder` of `root`: path below `root`, and content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .load(f"{root.rstrip('/')}/{folder}"))
    texts = files.select(_relative_path(root).alias("file_path"), F.col("content").cast("string").alias("content"))
    # Scans pass over empty files, but the listing names them.
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "uri string").select(_relative_path(root, "uri").alias("file_path"))
    return texts.unionByName(listed.join(texts.select("file_path"), "file_path", "left_anti").withColumn("content", F.lit("")))
