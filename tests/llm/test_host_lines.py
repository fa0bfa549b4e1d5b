"""Lines that a host repeats, on made-up texts."""

from trendhouse.llm.line_quality import apply_quality_rules


def prose(start, n):
    """Different words; without digits, as those count as alike."""
    return " ".join(f"{start}x{i}" for i in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))


def judged(spark, texts):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return apply_quality_rules(df).orderBy("row.doc_id").collect()


def test_a_line_on_a_small_share_of_a_large_host_stays(spark):
    line = prose("shared", 30)
    texts = [f"{line}\n{prose(i, 22)}" for i in range(40)] + [prose(i, 25) for i in range(40, 1000)]
    rows = judged(spark, texts)
    assert all(r.kept for r in rows)
    assert [r.clean_text for r in rows] == texts
    assert not any(r.kept for r in judged(spark, texts[:100])[1:40])  # the same line on two fifths of a host


def test_a_short_document_that_keeps_most_words_stays(spark):
    texts = [f"{prose('licence', 9)}\n{prose(i, 12)}" for i in range(40)]
    rows = judged(spark, texts)
    assert all(r.kept for r in rows)
    assert [r.n_left_words for r in rows] == [21] + [12] * 39
