"""Test main text extraction on synthetic pages with known articles and on the sample dataset."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from txnsieve.llm.html_text import extract_main_text
from txnsieve.llm.kernels.markup import Page
from txnsieve.llm.queries import page_texts
from txnsieve.llm.tables import read_corpus
from txnsieve.operators import lookup

PAGES_SCHEMA = "page_id long, url string, html string"

MARKUP_CASES = {
    None: "",
    "": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<p> a \n\t b&nbsp;&amp;&#233;&lt;b&gt; <p>c<b>d</b> <i>e<br>f</P>": "a b &é<b>\ncd e\nf",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes': "yes",
    "<nav><ul><li>a<li>b</nav><p>kept</div></span></p><footer>c": "kept",
    "<header><h1>Site</h1></header><p>out</p><article><header><h1>Title</h1></header><p>in</article>": "Title\nin",
    '<article><p>a<span class="ad">buy</span> b<form>mail</form><aside>see</aside><p>c</article>': "a b\nc",
    '<main><p>post</p><div id="comments"><article><p>reply</article></div></main><p>out': "post",
    '<div class="page has-sidebar"><p>post</p><div class="cookieNotice">ok?</div><p hidden>no</div>': "post",
    '<div><a href="/">Home</a> <a href="/b">Blog</a></div><p>Text with <a href="/">a link</a>': "Text with a link",
    "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li><a>d</a></ul></article>": "a\nb\nc\nd",
    "<p>cut <a href='x": "cut",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
    "<article><p>" + LONG_TEXT.replace("\n", "<p>"): LONG_TEXT,
}


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(with_conflicting_columns(pages_df)).collect()
        )
    ]


def make_non_semantic_page(paragraphs: list[str], variant: int) -> str:
    """Build a page whose boilerplate is distinguishable from the article only by repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a{variant}"><div>Welcome to our site</div><div>Open every day</div></div>'
        f"<div><h1>{paragraphs[0][:20]}.</h1>{body}<p>Thanks for reading.</p></div>"
        f"<div><h3>Readers say</h3><div><b>Reader {variant}</b> agrees</div></div>"
        f"<div>Offer number {variant % 3}</div>"
    )


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = {}
    for page_id, url, html in read_corpus(spark, larger_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected[page_id] = (url, text, len(text))
    actual = page_texts(spark, larger_dir).collect()
    assert {row.page_id: row[1:4] for row in actual} == expected
    assert any(row.n_template_blocks for row in actual)


def test_handles_markup_edge_cases(spark):
    assert extract_texts(spark, [(None, html) for html in MARKUP_CASES]) == list(
        MARKUP_CASES.values()
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_removes_repeated_subtrees_only_within_same_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_LANE", 10)
    articles = [
        [generate_text(i, 30), *["A saying that many authors quote."] * (i % 2)]
        for i in range(12)
    ]
    articles += [articles[0]] * 12
    urls = ["https://News.example.com/a", "http://reader@news.example.com:8080/b?c"]
    pages = [
        (urls[i % 2], make_non_semantic_page(article, i))
        for i, article in enumerate(articles)
    ]
    pages += [("https://other.example.com/", pages[0][1]), ("?", pages[0][1])]
    *same_host_texts, other_host_text, no_host_text = extract_texts(spark, pages)
    assert same_host_texts == [
        "\n".join([f"{article[0][:20]}.", *article]) for article in articles
    ]
    assert no_host_text == other_host_text
    trailing_boilerplate = (
        "Thanks for reading.\nReaders say\nReader 0 agrees\nOffer number 0"
    )
    assert (
        other_host_text
        == f"Welcome to our site\nOpen every day\n{same_host_texts[0]}\n{trailing_boilerplate}"
    )


def test_duplicate_articles_with_different_ads_are_not_boilerplate(spark):
    pages = [
        f'<div class="ad">Offer {i}</div><article><p>The only story</p></article>'
        for i in range(9)
    ]
    assert (
        extract_texts(spark, [("https://a.example.com/", html) for html in pages])
        == ["The only story"] * 9
    )


def test_preserves_text_of_duplicate_rows_and_handles_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a.example.com", "<div>same</div>")] * 9, PAGES_SCHEMA
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == ["same"] * 9
    assert extract_texts(spark, []) == []


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> </tr> <br> <a> </a> <img/> x y z".split()
        )
    )
)
def test_parser_preserves_text_and_order_for_any_tag_sequence(fragments):
    assert "".join(block.text for block in Page("".join(fragments)).blocks) == "".join(
        filter(str.isalpha, fragments)
    )
