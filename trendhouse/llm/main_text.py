"""Extract the main text of web pages by tag-path ratios.

A page is read into text nodes, each with its path of tags from the root.
Nodes that share a path share a role on the page, so text length and
punctuation are averaged per path. Both ratios are smoothed over the page in
reading order and multiplied; paths that score above the page's spread are
content. The element that holds the content paths gives the article: all its
blocks count, the short ones too.

Menus, footers and reader comments never count. Names such as "sidebar" and
forms only raise a suspicion: such an element goes unless the content lies in
it. Lists and boxes of links go without any name if their paths score low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?][^>]*(?:>|\Z)"
    r"|<[a-z][^<>]*\Z", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：¿¡]")

# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay within a line of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp
s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that never hold the article's text.
ASIDE = set("nav footer aside button select option menu dialog head object canvas audio video".split())
# Words in class, id or role of reader comments, which read like an article.
COMMENT_NAMES = set("comment comments disqus replies respond reply".split())
# Words in class, id or role of other elements beside the article.
ASIDE_NAMES = set("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion
nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside footer masthead topbar toolbar pagination pager
cookie cookies consent gdpr notice notices alert popup modal overlay
newsletter subscribe subscription signup login share sharing social related recommended search widget skip
complementary contentinfo""".split())
# An opening tag that ends an open element of these kinds.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
# Names that tell what an element has or lacks, such as "no-sidebar", not what it is.
_STATE = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S*", re.IGNORECASE)
_HOLDERS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote"}


@dataclass
class _Block:
    """Text between two block borders, with the elements around it: (tag, number) from the root."""

    path: tuple[tuple[str, int], ...]
    text: str
    is_link: bool  # all of the text lies in links


def _names(attributes: str) -> set[str]:
    """The words in class, id and role."""
    names = _STATE.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)))
    return set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


def _is_aside(tag: str, attributes: str, inside: list[tuple[str, int]]) -> bool:
    if tag in ASIDE or (tag == "header" and not any(t in ("article", "main") for t, _ in inside)):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    return bool(_HIDDEN.search(attributes)) or not COMMENT_NAMES.isdisjoint(_names(attributes))


def _is_suspect(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    return tag == "form" or bool(attributes) and not ASIDE_NAMES.isdisjoint(_names(attributes))


def _read_blocks(html: str) -> tuple[list[_Block], set[tuple[str, int]]]:
    """The page's text blocks in order, without those of aside elements, and the suspect elements."""
    blocks: list[_Block] = []
    suspects: set[tuple[str, int]] = set()
    stack: list[tuple[str, int]] = []
    aside_at: int | None = None  # depth of the aside element that is open
    pieces: list[str] = []
    outside_links = False  # whether the open block has text outside links
    number = at = 0

    def add(text: str) -> None:
        nonlocal outside_links
        pieces.append(text)
        outside_links = outside_links or not text.isspace() and text != "" and all(t != "a" for t, _ in stack)

    def end_block() -> None:
        nonlocal outside_links
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(_Block(tuple(e for e in stack if e[0] not in INLINE), text, not outside_links))
        pieces.clear()
        outside_links = False

    for markup in _MARKUP.finditer(html):
        if aside_at is None:
            add(html[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if aside_at is None:
                end_block()
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID:
            continue
        if markup["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None or tag in INLINE and any(t not in INLINE for t, _ in stack[depth:]):
                continue
            del stack[depth:]
        else:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _ENDS.get(tag, ()) or stack[i][0] == "p" and tag not in INLINE:
                    del stack[i:]
                    break
                if stack[i][0] in _HOLDERS:
                    break
            if aside_at is not None and len(stack) <= aside_at:
                aside_at = None
            number += 1
            if aside_at is None and _is_aside(tag, markup["attributes"], stack):
                end_block()
                aside_at = len(stack)
            elif aside_at is None and tag not in INLINE and _is_suspect(tag, markup["attributes"]):
                suspects.add((tag, number))
            if not _CLOSED.search(markup["attributes"]) or tag in ("div", "p"):
                stack.append((tag, number))
        if aside_at is not None and len(stack) <= aside_at:
            aside_at = None
    if aside_at is None:
        add(html[at:])
        end_block()
    return blocks, suspects


def _path_scores(blocks: list[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """Each block's fused score, text ratio times punctuation ratio of its path: smoothed over the page, and as it is."""
    paths: dict[tuple[str, ...], int] = {}
    path_of = np.array([paths.setdefault((*(t for t, _ in b.path), "a" * b.is_link), len(paths)) for b in blocks])
    count = np.bincount(path_of)
    length = np.bincount(path_of, [len(b.text) for b in blocks]) / count
    punctuation = np.bincount(path_of, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / count
    weights = np.exp(-np.arange(-2, 3) ** 2 / 2)
    around = np.convolve(np.ones(len(blocks)), weights)[2:-2]

    def smooth(ratio: np.ndarray) -> np.ndarray:
        return np.convolve(ratio[path_of], weights)[2:-2] / around

    score = smooth(length) * smooth(punctuation + 0.1)
    return (np.bincount(path_of, score) / count)[path_of], (length * (punctuation + 0.1))[path_of]


def _around_content(blocks: list[_Block], is_content: np.ndarray, suspects: set[tuple[str, int]]) -> set[tuple[str, int]]:
    """The suspect elements that hold the page's content, so that they are no asides."""
    free = 0
    marked: dict[tuple[tuple[str, int], ...], int] = {}  # path of an article -> its content
    own: dict[tuple[str, int], list[int]] = {}  # innermost suspect -> content and its number of blocks
    around: dict[tuple[str, int], set[tuple[str, int]]] = {}
    for block, counts in zip(blocks, is_content, strict=True):
        inner = [i for i, e in enumerate(block.path) if e in suspects]
        article = next((i for i, (tag, _) in enumerate(block.path) if tag in ("article", "main")), None)
        if article is not None:
            if not inner or inner[0] > article:
                return set()  # an article stands outside of them
            path = block.path[:article]
            marked[path] = marked.get(path, 0) + len(block.text) * bool(counts)
        elif not inner:
            free += len(block.text) * bool(counts)
        elif counts:
            element = block.path[inner[-1]]
            around[element] = suspects.intersection(block.path)
            size = own.setdefault(element, [0, 0])
            size[0] += len(block.text)
            size[1] += 1
    if marked:
        return suspects.intersection(max(marked, key=marked.__getitem__))
    largest = max(own, key=own.__getitem__, default=None)
    # One block of text may be a notice or an advert on a page without an article.
    return around[largest] if largest and own[largest][0] > free and own[largest][1] > 1 else set()


def _link_boxes(blocks: list[_Block], is_content: np.ndarray) -> set[tuple[str, int]]:
    """Elements that hold links only, none of them content by its own path: menus, adverts and the like."""
    seen: dict[tuple[str, int], bool] = {}
    for block, counts in zip(blocks, is_content, strict=True):
        for element in block.path:
            if element[0] in _HOLDERS:
                seen[element] = seen.get(element, True) and block.is_link and not counts
    return {element for element, only_links in seen.items() if only_links}


def extract_main_text(html: str) -> str:
    """The article's blocks joined by line breaks; empty if the page has none."""
    blocks, suspects = _read_blocks(html)
    if not blocks:
        return ""
    scores, own_scores = _path_scores(blocks)
    enough = min(scores.std(), scores.max())
    asides = suspects - _around_content(blocks, scores >= enough, suspects) | _link_boxes(blocks, own_scores >= enough)
    kept = [i for i, b in enumerate(blocks) if asides.isdisjoint(b.path)]
    if not kept:
        return ""
    blocks = [blocks[i] for i in kept]
    scores, _ = _path_scores(blocks)
    content = [b for b, s in zip(blocks, scores, strict=True) if s >= min(scores.std(), scores.max())]
    # The article is the innermost element around most of the content text.
    inside: dict[tuple[str, int], int] = {}
    for block in content:
        for element in block.path:
            inside[element] = inside.get(element, 0) + len(block.text)
    total = sum(len(b.text) for b in content)
    marked = [e for e in inside if e[0] in ("article", "main")]
    holder = max(marked, key=lambda e: (inside[e], e[1]), default=None)
    if holder is None or 2 * inside[holder] < total:
        holder = max((e for e, n in inside.items() if 10 * n >= 9 * total and e[0] in _HOLDERS), key=lambda e: e[1], default=None)
    return "\n".join(b.text for b in blocks if holder is None or holder in b.path)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Return `row` (the input row as a struct, so that no names clash) and its main text.

    A null or empty page, or one without an article, gives the empty text.
    Every row is judged by itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(c for c in pages.columns if c != html_col)).alias("row"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
