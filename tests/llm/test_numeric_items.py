"""Benchmark items that are mostly numbers, units or names. All items here are made up."""

from trendhouse.llm.benchmark_leaks import benchmark_leaks


def test_verbatim_copies_of_numeric_items_are_found(spark):
    sums = "Calculate 12 + 7 - 3 * 4 / 2 + 9 - 1"
    names = "Order Anna Bob 12 kg 15 kg Carl Dora 7 kg Emil 9 kg 11 kg by weight"
    items = spark.createDataFrame([(1, sums), (2, names), (3, "3 4 5 6 7")], "item_id int, text string")
    texts = [f"Try this: {sums} = ?", sums.replace("12", "13"), f"Q. {names}!", names.replace("15", "16"), "so 3, 4, 5, 6, 7 it is"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = benchmark_leaks(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in rows] == [(0, 1, True), (2, 2, True), (4, 3, True)]
