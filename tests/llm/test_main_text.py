"""Main text of made-up pages whose layout gives no reliable names."""

import pytest

from trendhouse.llm import main_text

STORM = ("The wind rose, and the boats came home early. Nobody was hurt, said the harbour master.", "Short.",
         "On Monday, the port opens again; ships may leave at noon, weather permitting.")
ARTICLE = "".join(f"<p>{p}</p>" for p in STORM)
TEXT = "\n".join(STORM)


@pytest.mark.parametrize("page", [
    f'<div class="no-sidebar"><article>{ARTICLE}</article></div>',
    f'<div class="post has-share">{ARTICLE}</div>',
    f"<form><nav>Menu</nav><div>{ARTICLE}</div></form>",
    f"<form><article>{ARTICLE}</article><input></form>",
    f'<div class="wrap widget">{ARTICLE}</div><div class="ad">Buy, buy, buy. Now.</div>'])
def test_wrappers_with_misleading_names_keep_their_article(page):
    assert main_text.extract_main_text(page) == TEXT


@pytest.mark.parametrize("page", [
    f"<div><a href=/>Home</a> <a href=/n>News</a></div>{ARTICLE}<div><a href=/x>Cheap phones here</a></div>",
    f"<ul><li><a>Home</a><li><a>News</a></ul>{ARTICLE}",
    f"<div><p>Log in</p></div><div>{ARTICLE}</div><div><a>Imprint</a> <a>Contact</a> <a>Press and investors</a></div>"])
def test_menus_and_adverts_without_names_go_by_their_scores(page, monkeypatch):
    assert main_text.extract_main_text(page) == TEXT
    monkeypatch.setattr(main_text, "_path_scores", lambda blocks: (main_text.np.ones(len(blocks)),) * 2)
    assert main_text.extract_main_text(page) != TEXT


def test_asides_alone_are_no_article():
    for page in ("<form>Sign up</form>", '<div class="cookie-notice">We use cookies, really, and more.</div>',
                 f'<div class="comments">{ARTICLE}</div>'):
        assert main_text.extract_main_text(page) == ""


def test_every_row_has_a_text(spark):
    rows = [(1, None, "a", "b"), (2, "", "a", "b"), (3, ARTICLE, None, None), (3, ARTICLE, None, None), (None, "plain words", "a", "b")]
    pages = spark.createDataFrame(rows, "page_id long, html string, row string, text string")
    found = sorted(((r.row.page_id or 0, r.text) for r in main_text.main_texts(pages).collect()))
    assert found == [(0, "plain words"), (1, ""), (2, ""), (3, TEXT), (3, TEXT)]
    assert main_text.main_texts(pages.limit(0)).collect() == []
