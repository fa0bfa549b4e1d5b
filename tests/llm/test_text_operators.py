"""Text operators on small made-up rows, odd ones included. All credentials here are invented for the tests."""

import os
import random
import re

import tiktoken

from trendhouse.llm import benchmark_leaks, byte_bpe, line_quality, pseudo_likelihood, secret_scan
from trendhouse.llm.main_text import extract_main_text

DOCS = "doc_id long, text string, source string, row string, words string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "host", "x", "y") for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    bpe = byte_bpe.load(path)
    ranks = {token: i for i, token in enumerate(bpe.tokens)}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "don't  stop\n\n", "Ünï 漢字 🙂‍\u0000 1234", "<unk><s>", "a" * 5000, "a" * 5000]
    rows = byte_bpe.encode_and_decode(docs(spark, texts), path).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_bpe.encode_and_decode(docs(spark, []), path).collect() == []


def test_host_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = "Home  News 12 " + " ".join(f"m{i}" for i in range(30))
    texts = [f"{menu}\n{prose(60)}" for _ in range(5)] + [f"{menu.upper()}\n{prose(25)}", None, "", prose(40), " ".join(["same"] * 50)]
    rows = line_quality.apply_quality_rules(docs(spark, texts), max_texts=4).orderBy("row.doc_id").collect()
    assert [r.kept for r in rows] == [True] * 5 + [False, False, False, True, False]
    assert rows[0].clean_text == texts[0]  # the first document keeps the line
    assert rows[1].clean_text == texts[1].split("\n")[1]
    assert [r.base_failed for r in rows[5:]] == [False, True, True, False, True]
    assert rows[9].n_repeat_words == 50
    assert line_quality.apply_quality_rules(docs(spark, [])).collect() == []


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Z" * 16
    texts = [None, "", f"é {key} é", 'TOKEN = "abcdef" and secret: token: abcdefgh', "0123456789abcdef" * 2, "token: abc"]
    found = secret_scan.find_secrets(docs(spark, texts)).withColumn("masked", secret_scan.masked(secret_scan.F.col("text"), secret_scan.F.col("spans")))
    rows = found.orderBy("row.doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [
        [], [], [("access", 2, 22)], [("assign", 0, 15)], [("hex", 0, 32)], []]
    assert [r.masked for r in rows] == ["", "", "é [secret] é", '[secret]" and secret: token: abcdefgh', "[secret]", "token: abc"]
    assert secret_scan.mandatory_trigrams("[0-9a-f]{24,}") == []


def test_benchmark_items_are_found_with_other_numbers(spark):
    item = "A train leaves Paris at 9 with 120 people and after 9 hours it meets a slower train from the coast."
    changed = item.replace("9", "7").replace("120", "88").replace("Paris", "Rome")
    inconsistent = item.replace("after 9", "after 5")
    texts = [None, "", f"Well, {item} Yes.", item.upper(), f"so: {changed}", inconsistent, "A train leaves the town at noon with nobody."]
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "")], "item_id int, text string")
    rows = benchmark_leaks.benchmark_leaks(docs(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in rows if r.doc_id != 3] == [(2, 1, True), (4, 1, False)]
    assert benchmark_leaks.benchmark_leaks(docs(spark, []), items).collect() == []


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div><div id=content><h1>Storm &amp; sea</h1><p>The wind rose, and
    the boats came  home early.<p>Short.</p><script>var a = "<p>";</script><p>Nobody was hurt, said the harbour master.</p></div>
    <div class="comments"><p>First! Great article, thanks, really, truly.</p></div><form>Sign up</form><footer>&copy;</footer>"""
    assert extract_main_text(page) == ("Storm & sea\nThe wind rose, and the boats came home early.\nShort.\n"
                                       "Nobody was hurt, said the harbour master.")
    assert extract_main_text("") == extract_main_text("<nav>Menu</nav>") == extract_main_text("<p") == ""


def test_likelihood_tells_order_from_disorder(spark):
    rng = random.Random(2)
    cycle = [f"w{i}" for i in range(40)]

    def ordered():
        at = rng.randrange(40)
        return [cycle[(at + i) % 40] for i in range(60)]

    weights = pseudo_likelihood.train_on_corpus(docs(spark, [" ".join(ordered()) for _ in range(1500)]), rounds=2)
    held_out = [ordered() for _ in range(20)]
    texts = [" ".join(x) for x in held_out] + [" ".join(rng.sample(x, len(x))) for x in held_out] + [None, ""]
    scores = [r.mean_log_probability for r in pseudo_likelihood.score_documents(docs(spark, texts), weights).orderBy("doc_id").collect()]
    assert min(scores[:20]) > max(scores[20:40])
    assert scores[40:] == [None, None]


def test_word_pattern():
    assert re.findall(line_quality.WORD, "a b c\x0bd") == ["a b", "c", "d"]
