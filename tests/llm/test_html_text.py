"""Test text extraction on synthetic HTML pages, many of them deliberately malformed."""

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.html_text import extract_text, render
from tagtide.llm.jobs import page_texts
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    sample_rows,
    table,
    with_clashing_columns,
)

VISIBLE_TAGS = (
    "a b blockquote br caption dd div h1 li ol p pre table tbody td th tr ul".split()
)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<h1>Title</h1><p>a\n  b<p>c<div>d</div>e", "Title\n\na b\n\nc\n\nd\ne"),
        ("un<b>bro</b>ken <i> and </i> spaced", "unbroken and spaced"),
        ("<p><b>bold<br><p>next", "bold\n\nnext"),
        ("a<br><br>b</br>c</p>d", "a\n\nb\nc\n\nd"),
        ("<b>x<p>y</b>z</p>", "x\n\nyz"),
        ("<pre>\n  a  b\n\n c</pre>d", "  a  b\n\n c\n\nd"),
        ("&lt;p&gt; &amp;amp; &copy 1 < 2&nbsp;&nbsp;&#x41;", "<p> &amp; © 1 < 2  A"),
        ('<a title="a > b" href=x>link</a><img alt="cut', "link"),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>", "* a\n  * b\n  * c\n* d\n  e"),
        ("<ol start=9><li>a<li hidden>x<li>b<li value=2>c</ol>", "9. a\n10. b\n2. c"),
        ("<ol reversed type=A><li>a<li>b</ol>", "B. a\nA. b"),
        (
            "<ol type=i start=3><li>a<li>b<li value=1994>c</ol>",
            "iii. a\niv. b\nmcmxciv. c",
        ),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n    meaning\nnext"),
    ],
)
def test_renders_blocks_lists_and_implied_tags(html, text):
    assert render(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<!DOCTYPE html><title>no</title><script>'</p>no'</script><!-- <p>no -->yes",
        "<p hidden>no<p>yes",
        "<div style='color: red; DISPLAY : none'><p>no</div>yes",
        "<p style=visibility:hidden>no <b style=visibility:visible>yes</b> no",
        "<style>.x, #y {display: none} /* p {display: none} */</style><i class='w x'>no</i><p>yes",
        "<style>#y {display: block} .x {display: none}</style><p id=y class=x>yes",
        "<style>@media print { p {display: none} }</style><p>yes",
        "<details><summary>yes</summary>no</details><dialog>no</dialog>",
        "<template><table><td>no</template><svg><title/><desc>no</desc></svg>yes<!-- no",
        "<table><tr hidden><td>no<tr><td style=display:none>no<td>yes</table>",
    ],
)
def test_renders_only_visible_text(html):
    assert render(html) == "yes"


@pytest.mark.parametrize(
    ("sheet", "body"),
    [
        ("NAV b {display: none}", "<nav><i><b>no</b></i></nav><b>yes</b>"),
        ("nav>b {display: none}", "<nav><b>no</b><i><b>yes</b></i></nav>"),
        (
            "nav > div b {display: none}",
            "<nav><div><div><b>no</b></div></div><b>yes</b></nav>",
        ),
        (".a.b {display: none}", "<p class='b a'>no<p class=a>yes"),
        (
            "[data-shut='1'], p[lang] {display: none}",
            "<p data-shut=1>no<p lang=x>no<p id=x>yes",
        ),
        (".plain * {display: none}", "<html class=plain><p>no</p>yes"),
        (
            ".a {display: none !important}",
            "<p class=a style='display: block'>no</p>yes",
        ),
        (
            ".a {display: none!important} .a, #b {display: block}",
            "<p class=a id=b>no</p>yes",
        ),
        (
            "div .a {display: block} .a {display: none}",
            "<div><p class=a>yes</div><p class=a>no",
        ),
        ("p:hover, i + p, p::after, p[id^=x], , > {display: none}", "<p>yes"),
    ],
)
def test_style_rules_cascade(sheet, body):
    assert render(f"<style>{sheet}</style>{body}") == "yes"


def test_long_selector_on_deep_tree_avoids_exponential_backtracking():
    assert (
        render(f"<style>nav {'div ' * 40}{{display: none}}</style>{'<div>' * 120}yes")
        == "yes"
    )


def test_css_text_align_applies_to_table_cells():
    rows = "<tr><td>four<td>four<tr style=text-align:right><td>1<td class=mid align=right>22"
    html = f"<style>.mid {{text-align: center}}</style><table>{rows}"
    assert render(html).split("\n") == ["four  four", "   1   22"]


def test_out_of_range_character_reference_becomes_replacement_character():
    assert render(f"a&#{'9' * 5000};b") == f"a{chr(0xFFFD)}b"


def test_table_cells_are_aligned():
    html = """<table>stray<caption>Stock</caption><tfoot><td colspan=2>in all<td align=right>1012
        <thead><th>kind<th>name<th>number<tbody><td rowspan=2>fruit<td>梨子<td align=right>12
        <tr><td>red<br>currant<td align=right>1000</table>"""
    assert render(html).split("\n") == [
        "stray",
        "Stock",
        "kind   name     number",
        "fruit  梨子         12",
        "       red        1000",
        "       currant",
        "in all            1012",
    ]


def test_long_cell_is_not_truncated_and_does_not_pad_other_rows():
    first, second = render(f"<table><td>{'x' * 5000}<td>y<tr><td>a<td>b").split("\n")
    assert first == "x" * 5000 + "  y" and len(second) < 100


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x " * 3000).count("x") == 3000


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=30,
    )
)
def test_tag_soup_renders_every_word_once(tags):
    text = render(
        "".join(f"<{slash}{tag}> w{n}w " for n, (slash, tag) in enumerate(tags))
    )
    assert [text.count(f"w{n}w") for n in range(len(tags))] == [1] * len(tags)


def test_handles_edge_case_pages(spark):
    expected = {
        None: None,
        "": "",
        "<script>": "",
        "<p>a" * 50_000: "\n\n".join("a" * 50_000),
    }
    pages_df = table(
        spark, [(None, html) for html in expected] * 2, "page_id long, html string"
    )
    rows = extract_text(with_clashing_columns(pages_df, "text")).collect()
    assert len(rows) == 8 and all(row.text == expected[row.html] for row in rows)
    assert_clashing_columns_kept(rows)


def test_sample_page_letters_match_stdlib_parser(spark, sample_dir):
    class ReferenceParser(HTMLParser):
        shown, inside = "", None

        def handle_starttag(self, tag, attrs):
            self.inside = tag

        def handle_endtag(self, tag):
            self.inside = None

        def handle_data(self, data):
            self.shown += "" if self.inside in ("script", "style", "title") else data

    def extract_letters(text):
        return "".join(filter(str.isalpha, text))

    rendered = {
        row.page_id: row.text for row in page_texts(spark, sample_dir).collect()
    }
    for page_id, html in sample_rows(sample_dir, "pages", "page_id", "html"):
        parser = ReferenceParser()
        parser.feed(html)
        parser.close()
        assert extract_letters(rendered[page_id]) == extract_letters(parser.shown)
