"""Tests for main text extraction and boilerplate removal. All sites and pages are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from laketier.llm.html_tree import parse
from laketier.llm.site_templates import extract_main_text, extract_host
from tests.llm.corpora import prose
from tests.support import frame, collect_sorted_tuples


def run_text_extraction(spark, pages):
    indexed_pages = ((n, *page) for n, page in enumerate(pages))
    df = frame(spark, "n int, url string, html string", indexed_pages)
    return [
        text for _, text in collect_sorted_tuples(extract_main_text(df), "n", "text")
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c<p>d<br>e</p>f", "abc d e f"),
        ("<p> 1 &lt; 2 &amp;amp;&#233;\n&copy; </p>", "1 < 2 &amp;é ©"),
        (
            '<title>t</title><SCRIPT>"</p>"</Script><!-- <p>x --><a title="a>b">c</a> < d',
            "c < d",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        ("<b><p>one</b>two</p></div>three<p class='cut", "onetwo three"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["inline", "references", "hidden", "implied", "damaged", "deep"],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert parse(html).text() == text


def test_boilerplate_without_markup_hints_is_detected_only_by_repetition(
    spark, either_size
):
    random = Random(1)
    blurb, promo, call_to_action = (prose(random, n_words) for n_words in (300, 10, 8))
    articles = [(prose(random, 20), prose(random, 20)) for _ in range(12)]
    pages = [
        f"<div><p>{blurb}</div><div id=c><p>{first}<div>{promo}</div><p>{second}<p>{call_to_action}</div>"
        for first, second in articles
    ]
    urls = [f"https://{'www.' * (n % 2)}a.example/{n}" for n in range(10)] + [
        "//b.example",
        None,
    ]

    texts = run_text_extraction(spark, zip(urls, pages, strict=True))
    assert texts[:10] == [" ".join(article) for article in articles[:10]]
    assert all(blurb in text for text in texts[10:])


def test_duplicate_articles_and_quotes_are_not_treated_as_boilerplate(spark):
    random = Random(2)
    quote = prose(random, 10)
    articles = [
        [prose(random, 30), quote if n < 4 else prose(random, 10)] for n in range(10)
    ]
    articles += articles[:1] * 50
    pages = [
        ("http://a.example", f"<div><p>{'<p>'.join(article)}</div>")
        for article in articles
    ]
    assert run_text_extraction(spark, pages) == [
        " ".join(article) for article in articles
    ]


def test_preserves_article_repeated_on_all_pages_of_host(spark):
    article = "<article><h1>T</h1><p>one</p><div>two</div></article>"
    pages = [("http://a.example", f"<div>visit {i}</div>{article}") for i in range(5)]
    assert run_text_extraction(spark, pages) == ["T one two"] * 5


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>N</nav><main><article><header><h1>T</h1></header>{}"
        "<aside>A</aside><div class='inlineAd'>Buy</div><footer>F</footer></article>"
        "<section id=comments><article><p>{}</article></section></main><form>Mail</form>",
        "<form><div class='has-sidebar'><div class=post><h1>T</h1><div>{}</div></div>"
        "<div class=sidebar>S</div><div class=x><div><p>{}</div></div></div></form>",
        "<div class=a><a>Home</a> <a>News</a></div><div class=b><h1>T</h1>{}"
        "<ul><li><a>More</a><li><a>Next</a></ul></div><div class=c><div><p>{}</div></div>",
        "<div><h2>T</h2><div id=p1>{}</div></div><div><div><a>{}</a></div></div>",
        "<article><p>Teaser</article><div class='post has-comments'><h1>T</h1>{}</div>"
        "<div class=comments><p>{}</div>",
    ],
    ids=["semantic", "named", "anonymous", "lead", "teaser"],
)
def test_single_page_extraction_uses_markup_heuristics(spark, layout):
    random = Random(3)
    first, second, comment = (prose(random, n_words) for n_words in (40, 30, 90))
    page = layout.format(f"<p>{first}</p><p hidden>H</p><ul><li>{second}</ul>", comment)
    assert run_text_extraction(spark, [("http://a.example", page)]) == [
        f"T {first} {second}"
    ]


def test_preserves_article_elements_with_boilerplate_like_names(spark):
    elements = [
        "<pre><code>Related <span class='token comment'>work</span></code></pre>",
        "<h2 id=related-work>Related work</h2>",
        "<section id=related_work><h2>Related work</h2></section>",
        "<section><header><h2>Related</h2></header>work</section>",
        "<table><tr class=header><th>Related<tr><td>work</table>",
        "<div aria-label='Social history'>Related work</div>",
    ]
    pages = [
        (None, f"<article><h1>T</h1><p>Lead</p>{element}</article>")
        for element in elements
    ]
    assert run_text_extraction(spark, pages) == ["T Lead Related work"] * len(elements)


def test_removes_comments_and_notices_regardless_of_position_or_length(spark):
    body = prose(Random(4), 30)
    boilerplate_text = prose(Random(5), 400)
    boilerplate_blocks = [
        "<section class=x><h3>3 Comments</h3><div><p>{}</div></section>",
        "<div><h2>Kommentare (4)</h2><p>{}</div>",
        "<ol class=commentlist><li><p>{}</ol>",
        "<div role=alert>{}</div>",
        "<div aria-label=Advertisement>{}</div>",
    ]
    layouts = [f"<div><h1>T</h1><p>{body}</div>{block}" for block in boilerplate_blocks]
    boilerplate_blocks.append("<section><article><p>{}</article></section>")
    layouts += [
        f"<article><h1>T</h1><p>{body}</p>{block}</article>"
        for block in boilerplate_blocks
    ]
    texts = run_text_extraction(
        spark, [(None, layout.format(boilerplate_text)) for layout in layouts]
    )
    assert texts == [f"T {body}"] * len(layouts)


def test_extracts_full_article_without_article_tag(spark):
    layouts = [
        "<header>Site</header><div class=post><header><h1>T</h1></header><p>one<p>two</div>",
        "<div><h1>Site</h1><p>A long motto</div><div role=main><h2>T</h2><p>one<p>two</div>",
        "<div><h1>T</h1><section><p>one</section><ul><li>two</ul><ul><li><a>Home</a></ul></div>",
        "<table><tr><td><a>Home</a> <a>News</a><td><h1>T</h1><p>one<p>two</table>",
    ]
    lead = prose(Random(6), 30)
    pages = [(None, layout.replace("one", lead)) for layout in layouts]
    assert run_text_extraction(spark, pages) == [f"T {lead} two"] * len(layouts)


def test_pages_without_main_content_return_empty_text(spark):
    pages = [
        (None, None),
        ("", ""),
        ("http://a.example", "<nav><a>Home</a></nav>"),
        ("?", "bare"),
    ]
    assert run_text_extraction(spark, pages) == ["", "", "", "bare"]


def test_extract_host_ignores_case_userinfo_and_port(spark):
    urls = ["HTTP://me@WWW.A.example:80/x@y", "a.example?q", "//a.example#f"]
    df = frame(spark, "url string", zip(urls))
    assert set(collect_sorted_tuples(df.select(extract_host(col("url"))))) == {
        ("a.example",)
    }
