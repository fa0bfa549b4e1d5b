"""Landed files must hold what was put into them."""

from trendhouse import schemas
from trendhouse.runtime import new_run_folder
from trendhouse.sources import landing, tables


def test_csv_fields_come_back_unchanged(spark, medium_dir):
    columns = [*schemas.CSV_FIELDS, "source_file"]
    rows = tables.trending_csv(spark, medium_dir).select(columns)
    target = new_run_folder(spark).path("csv")
    landing.land_csv_by_region(tables.trending_csv(spark, medium_dir), target)
    back = landing.read_statistics_csv(spark, target).select(columns)
    assert rows.exceptAll(back).count() == 0
    assert back.exceptAll(rows).count() == 0


def test_documents_land_in_the_folders_of_sparks_writer(spark, tmp_path):
    """Without the checksum files of that writer. All values are made up."""
    names = ["us", "", " É ", "a/b=c%{[^]}\"'#*:?\\\x7f\n"]
    rows = spark.createDataFrame([(n, None, "é\n") for n in names * 2], "region string, empty string, text string")
    landing.land_documents(rows, f"{tmp_path}/landed", ["region"], ignoreNullFields="false")
    landing.land_documents(rows, f"{tmp_path}/landed", ["region"], ignoreNullFields="false")
    rows.write.partitionBy("region").json(f"{tmp_path}/written")
    files = [f for f in tmp_path.joinpath("landed").rglob("*") if f.is_file()]
    assert {f.read_text() for f in files} == {'{"empty":null,"text":"é\\n"}\n'}
    assert sorted(f.parent.name for f in files) == sorted([f.name for f in tmp_path.joinpath("written").glob("region=*")] * 4)


def test_many_small_documents_are_read_by_few_tasks(spark, tmp_path):
    """All values are made up."""
    landing.land_documents(spark.range(400).selectExpr("'us' region", "id"), str(tmp_path), ["region"])
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    with landing.small_files(spark):
        documents = spark.read.schema("id long").json(str(tmp_path))
        assert documents.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert documents.distinct().count() == 400
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual
