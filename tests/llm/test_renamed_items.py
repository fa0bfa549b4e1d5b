"""Benchmark items with other names. All items here are made up."""

from trendhouse.llm.benchmark_leaks import benchmark_leaks


def test_names_that_open_a_sentence_may_change(spark):
    item = "Anna has 3 apples. Anna buys 4 more at the market and gives 2 to her brother. How many apples are left?"
    bob = item.replace("Anna", "Bob").replace("3", "8")
    texts = [bob, f"so {bob}", item.lower(), bob.replace("Bob buys", "Carl buys"),
             "Anna has a cat. Anna buys food at the market and gives it to her cat. How many cats are left?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.verbatim) for r in rows if r.doc_id != 3] == [(0, False), (1, False), (2, True)]
