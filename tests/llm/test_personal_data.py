"""Personal data spans. All names, addresses and numbers here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from trendhouse.llm.personal_data import BASE_KINDS, all_spans, base_spans, find_personal_data, made_sentences, personal_data_spans, trained_model


def plain_base_spans(text: str) -> list[tuple[int, int, str]]:
    """The strict formats as plain expressions, with the check digit summed from the left."""
    def luhn(number: str) -> bool:
        total = 0
        for i, c in enumerate(number):
            d = int(c) * (1 + (len(number) - i) % 2 * -1 + 1)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m.group())

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(*m.span(), kind) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m)]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def test_strict_formats_equal_plain_expressions():
    made = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "+1", "12", "255", "256.", "1.2.3.4", "4539 1488 0343 6467", "0000", "(030)", "_", "é", "\n"]
    for _ in range(4000):
        text = "".join(made.choices(pieces, k=made.randrange(1, 16)))
        assert base_spans(text) == plain_base_spans(text), text


def test_new_sentences_are_judged_right():
    sentences = list(made_sentences(1500, seed=2025))
    right = 0
    for (_, private), found in zip(sentences, all_spans([text for text, _ in sentences], trained_model()), strict=True):
        added = [(s.start, s.end, s.kind) for s in found if s.kind not in BASE_KINDS]
        right += added == ([private] if private else [])
    assert right / len(sentences) > 0.95


def test_sentences_unlike_those_for_training():
    private = {"If you need a hand, my mobile is 555 014 2233, ask for Lu.": "local_phone", "Phone (555) 010-7788 before noon": "local_phone",
               "send a mail to lu.b (at) example (dot) org please": "written_email", "His social security number, 123-45-6789, leaked.": "national_id"}
    for text, kind in private.items():
        assert kind in [s.kind for s in all_spans([text], trained_model())[0]], text
    for text in ("We sold 1200300 units in 2019 and 1400500 in 2020.", "Invoice 4471-2290 is due.", "The train leaves at 12:30:45 sharp.",
                 "Have a look at example.com for more.", "Release 10.4.1200 is out since 2021-03-04."):
        assert not all_spans([text], trained_model())[0], text


def test_odd_rows(spark):
    long = "word " * 300_000 + "x" * 200_000 + " a@b.de"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, None), (3, long, None)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert sorted((r["row"]["doc_id"], [s["kind"] for s in r["spans"]]) for r in found.collect()) == [(1, []), (2, []), (3, ["email"]), (3, ["email"])]
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_report_of_a_folder(spark, tmp_path):
    rows = [(1, "Ask x@y.org or +1 (555) 010-0199."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert (found[1]["n_email"], found[1]["n_phone"], found[1]["n_card"], found[1]["spans"]) == (1, 1, 0, "email:4:11,phone:15:32")
    assert found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
