"""Main texts of hand-made pages."""

from __future__ import annotations

import pytest

from formshift.llm.page_text import article_text, page_texts

PAGES = "page_id long, url string, html string, path string"
LONG = "a sentence that runs on for a while, " * 5


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no <b>tags</b> around", "no tags around"),
        ("<title>T</title><nav>menu</nav><p>a &amp; b&nbsp; c<br>d<p>e<script>var x = '<p>'</script>", "a & b c d\ne"),
        ("<body><header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x</p><footer>by</footer></article>", "T\nx"),
        (f"<form><div class=post><h1>T</h1><div class=text><p>{LONG}</div></div><p>tail</form>", f"T\n{LONG.strip()}"),
        ("<article><p>a</p><div class='ad-box'>buy</div><aside>b</aside><section id=comments><p>nice</article>", "a"),
        ("<article><ul><li>1<ul class=menu><li>2<li>3</ul><li>4</ul><table><tr><td>5<td>6</table></article>", "1\n4\n5\n6"),
        ("<article><p>a <span class=share>tweet</span>b</p></article><div class=cookie-notice>ok?</div>", "a b"),
        ("<p>a < b <!-- <p>no</p> --> c<a href='x", "a < b c"),
    ],
)
def test_article_of_a_page(html, text):
    assert article_text(html) == text


@pytest.mark.parametrize("unit", ["<div>", "<a b=\"", "<p class=ad>", "<!--", "&amp;<td>"])
def test_broken_pages_take_time_in_proportion(unit):
    article_text(unit * 100_000)


def test_pages_follow_the_path_of_their_host(spark):
    # On the last page the comments outweigh the text; only the other pages tell that "body-text" holds it.
    page = "<body><div class=body-text><p>{}</div><div class=voices><p>{}</div>".format
    rows = [(i, f"https://h.example/{i}", page(f"{LONG}{i}", "hm"), "x") for i in range(5)]
    rows += [(5, "https://user@H.example:80/5", page(LONG, LONG + "yes"), "x"), (6, None, "<p>x", None), (6, "no address", None, "x")]
    got = page_texts(spark.createDataFrame(rows, PAGES)).collect()
    texts = [f"{LONG}{i}" for i in range(5)] + [LONG.strip()]
    assert {(r["page_id"], r["text"]) for r in got} == {*enumerate(texts), (6, "x"), (6, "")}
    assert all(r["n_chars"] == len(r["text"]) for r in got) and len(got) == len(rows)


def test_an_empty_table_has_no_texts(spark):
    assert page_texts(spark.createDataFrame([], PAGES)).collect() == []
