"""Words of one class differ in likelihood by how often they occur."""

import math

import numpy as np
import pyarrow as pa
import pytest

from trendhouse.llm import pseudo_likelihood
from trendhouse.llm.word_hashes import text_blocks


@pytest.mark.parametrize("common_part", [2**18, 1])  # all counts known to the tasks, or all joined
def test_a_rare_word_is_less_likely_than_a_common_one_of_its_class(spark, monkeypatch, common_part):
    monkeypatch.setattr(pseudo_likelihood, "COMMON_PART", common_part)
    names = [f"w{i}" for i in range(3000)]
    _, _, block = next(text_blocks(pa.array([" ".join(names)])))
    classes = pseudo_likelihood._examples(block)[2]
    common, rare = (names[i] for i in np.flatnonzero(classes == classes[0])[:2])
    docs = spark.createDataFrame([(None, common)] * 7 + [(1, rare), (2, None)], "doc_id long, text string")
    weights = pseudo_likelihood.initial_weights()
    rows = pseudo_likelihood.score_documents(docs, weights).collect()
    assert len(rows) == 9
    score = {r.doc_id: r.log_likelihood for r in rows}
    assert score[None] - score[1] == pytest.approx(math.log(7))
    assert score[2] == 0
