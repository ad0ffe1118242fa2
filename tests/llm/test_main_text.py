"""Main text of pages in several layouts.  All pages are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from vitrine.llm.main_text import extract_main_text, main_text

HEAD = "<!DOCTYPE html><html><head><title>A title &amp; more</title><style>p{margin:0}</style><script>var t='<p>No.</p>'</script></head>"
MENU = '<ul class="{}">' + "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(9)) + "</ul>"


def prose(seed: int, blocks: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("w" * rng.randrange(1, 9) + ("," if rng.random() < 0.1 else "") for _ in range(rng.choice([1, 9, 40, 90]))) + "." for _ in range(blocks)]


def paragraphs(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


LAYOUTS = {
    "declared": '<body><nav>{menu}</nav><div class="ad">Buy this, and buy it now. Really.</div><article><h1>{title}</h1>{text}'
                '<div class="share"><a>Share</a></div></article><footer>&copy; us. All rights reserved, always.</footer>',
    "classes": '<body class="has-sidebar"><div class="site-header">Our site, since 1999.</div><div id="top-menu">{menu}</div><div class="page"><div class="post-content"><h1>{title}</h1>'
               '{text}</div><div class="sidebar"><p>Read this too, it is long enough to look like text. Or that.</p></div></div><div id="comments"><h3>Comments</h3>{comments}</div>',
    "plain": "<body>{menu}<div><h1>{title}</h1><div>{text}</div></div><div><a href=/>Home</a> | <a href=/x>Imprint</a></div>",
    "header inside": "<main><article><header><h1>{title}</h1><span>By someone, today.</span></header>{text}<form>Your name: <input></form></article>"
                     "<aside><p>An aside of some length, with commas, and more. And more.</p></aside></main>",
    "cookie notice": '<body><div class="cookie-notice"><p>We use cookies, as all do. Please accept them, or leave.</p></div><div class="story"><h1>{title}</h1>{text}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(3))
def test_only_the_article_is_kept(layout, seed):
    texts = prose(seed, 12)
    page = HEAD + LAYOUTS[layout].format(menu=MENU.format("list"), title="A title", text=paragraphs(texts), comments=paragraphs(prose(9, 5))) + "</body></html>"
    assert main_text(page) == "\n\n".join(["A title", *texts])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>Menu</nav>", ""), ("Just text", "Just text"), ("<article><p>A.</article><div>Much longer than the article, that is. Much.</div>", "A."),
    ("<article><h1>T&amp;am &eacute;</h1>\n<p>One<br>two <b>thr</b>ee&nbsp; &lt;p>\n<p><i>Four<p>Five</article>", "T&am é\n\nOne two three <p>\n\nFour\n\nFive"),
    ("<article><ul><li>a<li>b</ul><table><tr><td>1<td>2</table><pre>x\n y</pre></article>", "a\n\nb\n\n1\n\n2\n\nx y"),
    ("<article>kept<!-- dropped --><p hidden>dropped<p style='display: none'>dropped</p><p>kept</p></article>", "kept\n\nkept")])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, blocks", [
    ("<div>x. " * 20_000, 20_000), ("<ul><li>x" * 10_000, 10_000), ("<table><td>x" * 10_000, 10_000), ("<p>" * 20_000, 0), ("<b>x" * 20_000, 1)])
def test_time_grows_with_the_page(page, blocks):
    began = time.process_time()
    found = main_text(page)
    assert time.process_time() - began < 2 and len(found.split("\n\n")) == max(1, blocks)


def test_every_page_has_a_row(spark):
    pages = [(1, "<article>a</article>", "old", None), (1, "<article>a</article>", "old", None), (None, None, None, 3), (2, "<p>b", "", 4)]
    table = spark.createDataFrame(pages, "page_id long, html string, text string, path long")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "path", "text"]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [(1, None, "a"), (1, None, "a"), (None, 3, ""), (2, 4, "b")]))
    assert extract_main_text(table.limit(0)).collect() == []
