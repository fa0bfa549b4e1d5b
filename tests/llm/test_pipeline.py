"""The corpus pipeline from documents to tokens. Texts, items and credentials are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from trendhouse.runtime import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 120) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghijklmnop", k=made.randrange(2, 9))) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "host", len(text or "")) for i, text in rows], SCHEMA)


def _after(spark, folder, docs, stages):
    """Each stage reads what the one before wrote."""
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:stages]):
        path = new_run_folder(spark).path(str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def test_every_stage_takes_effect(spark, tmp_path):
    item = "Which river flows past the old mill before it reaches the harbour of the northern town in the evening light?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    near = _text(1).rsplit(" ", 2)[0] + " other end"
    rows = [(1, _text(1)), (2, _text(1)), (3, near), (4, _text(4)), (5, _text(5) + " " + item + " " + _text(6)),
            (6, _text(7) + " password = hunter2hunter2 " + _text(8)), (7, "too short"), (8, None), (9, ""), (10, "same words " * 100)]
    docs = _documents(spark, rows)
    folder = str(tmp_path)
    assert {r.doc_id for r in _after(spark, folder, docs, 1).collect()} == {1, 2, 3, 4, 5, 6}
    assert {r.doc_id for r in _after(spark, folder, docs, 2).collect()} == {1, 4, 5, 6}
    assert {r.doc_id for r in _after(spark, folder, docs, 3).collect()} == {1, 4, 6}
    masked = {r.doc_id: r for r in _after(spark, folder, docs, 4).collect()}
    assert "hunter2" not in masked[6].text and masked[6].text.endswith(_text(8)) and masked[6].n_chars == len(masked[6].text)
    assert (masked[1].text, masked[4].text) == (_text(1), _text(4))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert tokens.keys() == {1, 4, 6} and all(t.n_tokens == len(t.token_ids) > 0 for t in tokens.values())
    assert tokens[4].n_bytes == len(_text(4))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([(1, "An item of the benchmark")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    _documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
