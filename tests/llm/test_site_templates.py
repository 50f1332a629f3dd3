"""Tests for HTML block extraction and site template (boilerplate) removal."""

import html
import re

import pytest
from hypothesis import given, strategies

from stargrove.llm.html_blocks import extract_blocks
from stargrove.llm.queries import page_texts
from stargrove.llm.site_templates import extract_main_text
from stargrove.runtime import bounded
from tests.helpers import to_sorted_rows, read_table_rows
from tests.llm.frames import documents, random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_content_blocks(source):
    return [block.text for block in extract_blocks(source) if not block.is_furniture]


def run_text_extraction(spark, pages):
    return to_sorted_rows(
        extract_main_text(documents(spark, pages, PAGE_SCHEMA)).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p> a \n\t b </p><P>c<b>d</b> e</P>", ["a b", "cd e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy", ["<b> &amp; é😀 ©"]),
        ("<p><b>one<br>two<p>three", ["one two", "three"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", [*"abcde"]),
        ("<div>a<p>b</p>c<hr>d</div>", [*"abcd"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><title>no</title>yes',
            ["yes"],
        ),
        ("a<!-- <p>no</p> -->b<!-- never closed <p>no", ["ab"]),
        ('<p title="a > b">1 < 2 and 3 > 2</p></div></span>', ["1 < 2 and 3 > 2"]),
        ("<p>a<span hidden>no<span>no</span>no</span>b <button>no</button>c", ["ab c"]),
        ('<div style="display: none"><p>no</p></div>yes', ["yes"]),
        (
            "<header>no</header><nav>no</nav>yes<aside>no</aside><form>no</form>",
            ["yes"],
        ),
        (
            '<div class="x ad">no</div><div class="read">yes</div><ol id=userComments>no',
            ["yes"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">B</a></div>see <a href="/c">c</a>',
            ["see c"],
        ),
        ("<article><header><h1>title</h1></header>body</article>", ["title", "body"]),
        (
            "<form><nav>no</nav><h1>title</h1>all the content</form>",
            ["title", "all the content"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_blocks(source, blocks):
    assert extract_content_blocks(source) == blocks


@given(
    strategies.lists(
        strategies.sampled_from(
            "< > </ /> <!-- --> = \" ' p li td div nav svg a script hidden &amp; x".split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    for block in extract_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""


def test_subtree_hash_depends_on_path_and_content_but_not_attributes():
    def get_first_hash(source):
        return extract_blocks(source)[0].subtree

    assert get_first_hash("<div id=1>a<p>b</p></div>") == get_first_hash(
        "<div id=2>a<p> b</p></div><p>c"
    )
    assert get_first_hash("<div>a<p>b</p></div>") != get_first_hash(
        "<div>a<p>c</p></div>"
    )
    assert get_first_hash("<p>a</p>") != get_first_hash("<div><p>a</p></div>")


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_blocks_repeated_within_host_without_markup_hints(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    render_page = (
        "<div><div>Acme News</div><p>{}</p><div>All rights reserved</div></div>".format
    )
    pages = [
        (i, f"https://Acme.example:80{i}/{i}", render_page(f"story {i}"))
        for i in range(4)
    ]
    pages += [(4, "http://other.example/", render_page("story 4"))]
    pages += [(i, None, render_page(f"story {i}")) for i in range(5, 9)]

    format_full_text = "Acme News\n\nstory {}\n\nAll rights reserved".format
    expected = [(i, f"story {i}" if i < 4 else format_full_text(i)) for i in range(9)]
    assert run_text_extraction(spark, pages) == expected


def test_removes_article_blocks_only_if_shared_by_nearly_all_pages(spark):
    def render_page(page_id):
        quote = "<p>a popular quote</p>" * (page_id % 2)
        return f"<p>outside {page_id}</p><article><p>story {page_id}</p>{quote}<p>Follow us</p></article>"

    pages = [(i, "http://a.example/", render_page(i)) for i in range(12)]
    expected = [(i, f"story {i}" + "\n\na popular quote" * (i % 2)) for i in range(12)]
    assert run_text_extraction(spark, pages) == expected


def test_duplicate_pages_keep_main_text(spark):
    pages = [
        (i, "http://a.example/", f"<aside>{i}</aside><p>story</p>") for i in range(9)
    ]
    assert run_text_extraction(spark, pages) == [(i, "story") for i in range(9)]


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 300_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "?", "a"),
        (3, "x", "b"),
        (3, "x", "b"),
    ]
    expected = [(1, ""), (2, ""), (3, "b"), (3, "b"), (4, long_text), (None, "a")]
    assert (
        run_text_extraction(spark, [*pages, (4, "//h", f"<p>{long_text}")]) == expected
    )
    assert run_text_extraction(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    results_by_id = {row.page_id: row for row in page_texts(spark, sample).collect()}
    for page in read_table_rows(sample, "pages"):
        row, expected = results_by_id[page["page_id"]], extract_article_text(
            page["html"]
        )
        assert (row.url, row.text, row.n_chars) == (
            page["url"],
            expected,
            len(expected),
        )
    assert any(row.n_template_blocks for row in results_by_id.values())
