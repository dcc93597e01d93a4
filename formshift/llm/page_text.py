"""Main text of web pages, from containers that a host's pages agree on.

Pages of one host share a layout. Each page scores its containers by the running
text they hold and votes for the best one, named by a path of tags and classes.
Spark counts the votes of every host, and each page is then read again at the path
that won. A page on which that path finds little keeps its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.joins import join_frequent_keys
from formshift.session import new_run_path
from formshift.sources.tables import load_table

# Elements without article text.
OTHER_TAGS = frozenset(
    "nav aside footer form template svg canvas object button select dialog menu audio video".split()
)
# Words in a class, id or role that mark an element as no part of the article.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo newsletter subscribe signup"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar widget"
    " footer masthead contentinfo complementary search cookie cookies consent notice alert popup modal dialog"
    " comment comments commentlist disqus reply replies respond share sharing social related recommended".split()
)
# A header belongs to the article inside one, or if its names hold one of these words.
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Elements whose text is a block of its own.
BLOCK_TAGS = frozenset(
    "html head body article main section div header hgroup p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody"
    " tfoot tr td th caption blockquote pre figure figcaption address hr fieldset details summary center".split()
)
# Elements that can hold an article; paths consist of these.
CONTAINER_TAGS = frozenset("body article main section div td center".split())
INLINE_TAGS = frozenset("a abbr b big cite code em font i label q s small span strong sub sup u".split())
VOID_TAGS = frozenset("hr br img input meta link wbr source track area base col embed param".split())
# The open elements that an opening tag ends, as these need no closing tag.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
    **dict.fromkeys(BLOCK_TAGS - {"li", "dt", "dd", "tr", "td", "th", "html", "head", "body"}, {"p"}),
}
# How far up an opening tag looks for them: cells and rows to their own table.
CELLS, TABLE = frozenset(["td", "th", "tr"]), frozenset(["table"])
SCOPES = CONTAINER_TAGS | OTHER_TAGS | {"ul", "ol", "dl", "table"}
# Containers nested deeper than this count as the one at this depth.
MOST_NESTED = 40
# Share of its score that a container passes on to the one around it.
PASSED_ON = 0.9
# A heading outside the best container is taken in if that adds at most this share of text.
HEADING_SHARE = 0.25
# The host's path counts if it finds this share of what the page's own best container holds.
HOST_SHARE = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>=]*+(?:=\s*+(?:\"[^\"]*\"|'[^']*')?+[^>=]*+)*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass(slots=True)
class Other:
    """An element marked as no part of the article. A form or division that holds
    the page's main heading and half of its text is a wrapper around everything,
    and is not."""

    outer: Other | None
    may_wrap: bool
    n_chars: int = 0
    headed: bool = False

    def drops(self, page_chars: int) -> bool:
        wrapper = self.may_wrap and self.headed and 2 * self.n_chars >= page_chars
        return not wrapper or (self.outer is not None and self.outer.drops(page_chars))


@dataclass(slots=True)
class Open:
    """An open element: its tag, the path of its container, whether an article is
    around it, the nearest marked element, and whether it is a marked part of a line."""

    tag: str
    path: str = "page"
    in_article: bool = False
    other: Other | None = None
    silent: bool = False


@dataclass(slots=True)
class Block:
    """A block's text, its container, and how much of it is links."""

    path: str
    text: str
    linked: int
    headed: bool


def _opened(tag: str, attributes: str, parent: Open) -> Open:
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if "=" in attributes else {}
    words = {w.lower() for name in names.values() for w in _WORD.findall(name)}
    in_article = parent.in_article or tag in ("article", "main")
    marked = tag in OTHER_TAGS or (tag not in ("html", "body", "main") and not words.isdisjoint(OTHER_WORDS))
    header = (tag == "header" or "header" in words) and not in_article and words.isdisjoint(ARTICLE_WORDS)
    marked, may_wrap = marked or header, tag in ("form", "div", "section") and not header
    path = parent.path
    if tag in CONTAINER_TAGS and path.count("/") < MOST_NESTED:
        classes = sorted({re.sub(r"\d+", "#", c) for c in names.get("class", "").replace("/", "").split()})
        path = f"{path}/{'.'.join([tag, *classes])}"
    if parent.silent or (marked and tag in INLINE_TAGS):
        return Open(tag, path, in_article, parent.other, silent=True)
    return Open(tag, path, in_article, Other(parent.other, may_wrap) if marked else parent.other)


def article_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without those of marked elements."""
    stack, found, parts = [Open("")], [], []
    linked, in_link, headed, at = 0, False, False, 0

    def end_block() -> None:
        nonlocal linked, headed
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1]
            found.append((top.other, Block(top.path, text, linked, headed)))
        parts.clear()
        linked, headed = 0, False

    def close(tags: set[str], until: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in until:
                return

    # The added sign closes a tag that the page leaves open at its end.
    for token in _TOKEN.finditer(f"{html}>"):
        if token.start() > at and not stack[-1].silent:
            text = unescape(html[at : token.start()])
            parts.append(text)
            linked += len(text) if in_link else 0
        at, tag = token.end(), (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag and token[2]:
            in_link = in_link and tag != "a"
            if tag in BLOCK_TAGS or tag in OTHER_TAGS:
                end_block()
            close({tag}, frozenset())
        elif tag:
            in_link = in_link or tag == "a"
            if tag in BLOCK_TAGS or tag in OTHER_TAGS:
                end_block()
                headed = tag == "h1"
                close(ENDS.get(tag, set()), TABLE if tag in CELLS else SCOPES)
            element = _opened(tag, token[4], stack[-1])
            if tag not in VOID_TAGS and (tag not in INLINE_TAGS or element.silent):
                stack.append(element)
    parts.append("" if stack[-1].silent else unescape(html[at:]))
    end_block()

    n_chars = sum(len(block.text) for _, block in found)
    for other, block in found:
        while other:
            other.n_chars, other.headed, other = other.n_chars + len(block.text), other.headed or block.headed, other.outer
    return [block for other, block in found if other is None or not other.drops(n_chars)]


def best_container(blocks: list[Block]) -> tuple[str, int]:
    """The path of the container with most running text, and its code points. Text
    in links counts against a container. Inside an article, it is the article."""
    scores, held, headed = defaultdict(float), defaultdict(int), set()
    for block in blocks:
        path, score = block.path, max(0, len(block.text) - 2 * block.linked)
        while path:
            scores[path] += score
            held[path] += len(block.text)
            if block.headed:
                headed.add(path)
            path, score = path.rpartition("/")[0], score * PASSED_ON
    if not scores:
        return "page", 0
    best = path = max(scores, key=lambda p: (scores[p], len(p)))
    while path:
        if path.rpartition("/")[2].partition(".")[0] == "article":
            return path, held[path]
        if path in headed and best not in headed and held[path] <= (1 + HEADING_SHARE) * held[best]:
            best = path
        path = path.rpartition("/")[0]
    return best, held[best]


def article_text(html: str | None, host_path: str = "") -> str:
    """The page's article, a line per block."""
    blocks = article_blocks(html or "")
    path, n_chars = best_container(blocks)
    for chosen in (host_path, path):
        texts = [b.text for b in blocks if f"{b.path}/".startswith(f"{chosen}/")]
        if chosen and sum(map(len, texts)) >= HOST_SHARE * n_chars:
            return "\n".join(texts)
    return ""


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [best_container(article_blocks(html.as_py() or "")) for html in batch["html"]]
        paths, n_chars = zip(*votes, strict=True) if votes else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array(paths, pa.string()), pa.array(n_chars, pa.int64())], names=["host", "path", "n_chars"]
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(html.as_py(), path.as_py()) for html, path in zip(batch["html"], batch["path"], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments. Each block is a line, with its
    character references decoded and its white space turned into single spaces.
    ``n_chars`` counts code points. A null or empty page, or one without an article,
    gives an empty text. A page whose address names no host is judged by itself.
    Repeated rows are pages like others, and further columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
        F.lower(F.coalesce(F.regexp_extract("url", _HOST, 1), F.lit(""))).alias("host"),
    )
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, n_chars long")
    paths = votes.groupBy("host", "path").agg(F.sum("n_chars").alias("n_chars"), F.count("*").alias("n_pages"))
    found = new_run_path(spark, "host-paths")
    paths.groupBy("host").agg(
        F.max(F.struct("n_chars", "path")).alias("most"), F.sum("n_pages").alias("n_pages")
    ).select("host", F.when(F.col("host") == "", "").otherwise(F.col("most.path")).alias("path"), "n_pages").write.parquet(found)
    hosts = spark.read.parquet(found)
    n_pages = hosts.agg(F.sum("n_pages")).first()[0] or 0
    return join_frequent_keys(pages, hosts, ["host"], F.col("n_pages") > n_pages / 1000).select(
        "page_id", "url", "html", "path"
    ).mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(load_table(spark, folder, "pages"))
