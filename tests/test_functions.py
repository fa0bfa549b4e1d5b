"""Column functions on small made-up values."""

from datetime import date

from pyspark.sql import functions as F

from trendhouse.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return many(spark, expr, [value], schema)[0]


def many(spark, expr, values, schema="v string"):
    """Evaluate `expr` over several values in one query, in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, " + schema)
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def check(spark, expr, cases):
    got = many(spark, expr, list(cases))
    assert dict(zip(cases, got)) == cases


def test_lenient_long(spark):
    check(spark, C.lenient_long, {"12": 12, " 12 ": 12, "+7": 7, "-1": -1, "12.5": None, "N/A": None, "": None,
                                  None: None, "99999999999": 99999999999, "99999999999999999999": None, "1e3": None})


def test_lenient_bool(spark):
    check(spark, C.lenient_bool, {"True": True, " false ": False, "YES": True, "n": False, "1": True, "0": False,
                                  "maybe": None, None: None})


def test_compact_and_mixed_dates(spark):
    check(spark, C.parse_compact_date, {"17.14.11": date(2017, 11, 14), "23.31.02": None, "17.1.2": None,
                                        " 17.14.11": None, "99.01.01": date(2099, 1, 1)})
    check(spark, C.parse_mixed_date, {"2024-01-05": date(2024, 1, 5), "17.14.11": date(2017, 11, 14),
                                      "2024-02-30": None, "junk": None})


def test_rates_round_half_away_and_zero_views(spark):
    df = spark.createDataFrame([(1, 3000, 0, 0), (5, 0, 0, 0), (150, 100, 10, 40)],
                               "likes long, views long, dislikes long, comments long")
    rows = df.select(C.like_ratio("likes", "views").alias("lr"),
                     C.engagement_rate("likes", "dislikes", "comments", "views").alias("er")).collect()
    assert [(r.lr, r.er) for r in rows] == [(0.0333, 0.0333), (0.0, 0.0), (150.0, 200.0)]


def test_path_values(spark):
    df = spark.createDataFrame([
        ("raw_statistics/region=US /date=2024-01-05/hour=07/x.json",),
        ("raw_statistics_reference_data/misc/kr_category_id.json",),
        ("a/notregion=xx/region=gb/date=2024-13-01/file.json",),
    ], "p string")
    rows = df.select(C.region_from_path("p").alias("r"), C.date_from_path("p").alias("d"),
                     C.hour_from_path("p").alias("h")).collect()
    assert [(r.r, r.d, r.h) for r in rows] == [("us", date(2024, 1, 5), "07"), ("unknown", None, None),
                                               ("gb", None, None)]


def test_object_key_round_trip(spark):
    paths = ["raw_statistics/region=us/date=2024-01-05/a b+c~d*e(é).json", "plain/path_1-2.json"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select("p", C.encode_object_key("p").alias("e")).select(
        "p", "e", C.decode_object_key("e").alias("d")).collect()
    for r in rows:
        assert r.d == r.p
    enc = {r.p: r.e for r in rows}
    assert enc[paths[0]] == "raw_statistics/region%3Dus/date%3D2024-01-05/a+b%2Bc~d%2Ae%28%C3%A9%29.json"
    assert one(spark, C.decode_object_key, "bad%zz") is None


def test_csv_tags_and_week(spark):
    df = spark.createDataFrame([('"a"|" b c "|"x"',), ("[none]",), (None,)], "t string")
    got = [r.a for r in df.select(C.csv_tag_array("t").alias("a")).collect()]
    assert got == [["a", " b c ", "x"], [], []]
    assert one(spark, C.week_start, date(2024, 1, 7), "v date") == date(2024, 1, 1)


def test_dates_and_times_must_be_whole(spark):
    row = spark.range(1).select(
        C.parse_compact_date(F.lit("23.14.11\n")).alias("line_break"), C.parse_compact_date(F.lit("23.14.11")).alias("date"),
        C.parse_utc(F.lit("12:30")).alias("time_only"), C.parse_utc(F.lit("2023")).alias("year_only"),
        C.parse_utc(F.lit("2023-11-14T01:02:03.000Z")).isNotNull().alias("whole"),
        C.exact_rate_mean(F.lit(9e18)).alias("extreme")).first()
    assert (row.line_break, str(row.date), row.time_only, row.year_only, row.whole) == (None, "2023-11-14", None, None, True)
    assert row.extreme == 9e18
