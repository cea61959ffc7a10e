"""Test that the HTML parser builds the same elements as a browser.

All markup here is synthetic, and most of it is deliberately malformed.
"""

import re
import time
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators import page_records
from forecourt.sources.markup import Page
from forecourt.sources.pages import (
    Attribute,
    AllMatches,
    FirstMatch,
    LabelledMatches,
    Text,
    scan_pages,
)
from tests.support import create_input_df

ICON = '<svg><title/><path d="M0"/></svg>'
DOCUMENT_WRITE_SCRIPT = '<script><!-- document.write("<script>x</script><span>fuel: diesel</span>") --></script>'


def read(reader, html):
    return reader.read(Page(html), 0)


@pytest.mark.parametrize(
    ("selector", "html", "texts"),
    [
        ("li", "<ul><li>a<li>b</ul>c", ["a", "b"]),
        ("li", "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>", ["abcd", "b", "c", "e"]),
        ("li", "<ul><LI><p><span>a<Li><div>b</UL>c", ["a", "b"]),
        ("p", "<p>a<p>b<div>c</div>", ["a", "b"]),
        ("td", "<table><tr><td>a<td>b<tr><th>c<td>d</table>e", ["a", "b", "d"]),
        ("tr", "<table><td>a<tr><td>b<tbody><td>c</table>", ["a", "b", "c"]),
        (
            "td",
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            ["abc", "b", "d"],
        ),
        ("td", "<td>outside a table</td>", []),
        ("td", "<div><table><tr><td>a</div>b</table>", ["ab"]),
        (
            "option",
            "<select><option>a<optgroup><option>b<optgroup><option>c</select>d",
            ["a", "b", "c"],
        ),
        ("a", "<a>a<a>b</a>c", ["a", "b"]),
        ("span", "<p><span>a</p>b", ["a"]),
        ("span", "<span>a<span>b</span>c</i></div>d</span>e", ["abcd", "b"]),
        ("span", "<span/>a<br>b<img src=x>c</body></html>d", ["abcd"]),
        (
            "span",
            "<script>'<span>a</span>'</script><!-- <span>b</span> --><span>c</span>",
            ["c"],
        ),
        ("span", "<span>a<STYLE>b</Style >c<!---->d<!-->e<?pi?>f</span>", ["acdef"]),
        (
            "span",
            "<span>a<textarea rows=2><span>&lt;</textarea>b</span>",
            ["a<span><b"],
        ),
        ("section", "<section>" + "<b>a" * 600 + "</section>b", ["a" * 600]),
        ("span", "<span>a<!-- never closed <span>b", ["a"]),
        ("span", "<span>a<script>never closed <span>b", ["a"]),
        ("span", "<span>a<b title='cut > off", ["a"]),
        ("span", "<span>1 < 2 <3 > 2</span>", ["1 < 2 <3 > 2"]),
        (
            "span",
            "<span>&lt;b&gt;&amp;amp;&#x27;&nbsp;&am<b></b>p;</span>",
            ["<b>&amp;'\xa0&amp;"],
        ),
        ("span", "<span>a\r\nb\rc</span>", ["a\nb\nc"]),
        (
            "a.x.y",
            "<a class='y  z\nx'>a</a><a class=x>b</a><a class='xy'>c</a><a CLASS='X y'>d</a>",
            ["a"],
        ),
        (
            "section",
            "<font>" * 1000 + "<section>one <b>two</b> three</section>",
            ["one two three"],
        ),
        (
            "span",
            "<div><font>" * 1000 + "<span>fuel: <b>gas</b></span>x",
            ["fuel: gas"],
        ),
        *[
            (
                "span",
                f"<span>fuel: gas</span><{tag}><span>fuel: diesel</span></{tag}><span>b",
                ["fuel: gas", "b"],
            )
            for tag in ("iframe", "noembed", "noframes", "xmp", "template")
        ],
        (
            "p",
            "<p>a<xmp><b>&lt;</xmp>b<template><div>c<template></template>d</p></template>e</p>f",
            ["a<b>&lt;be"],
        ),
        ("span", "<h2><span>fuel: gas</h3>rest of page", ["fuel: gas"]),
        ("h2", "<h2>a<h3>b</h2>c", ["a"]),
        (
            "span",
            "<table><tr><td><span>a</span></td><span>b<i>c</i></span></tr></table><span>d",
            ["bc", "a", "d"],
        ),
        (
            "div",
            "<div>a<table> <tr>b<td>d</td><p>c<tr><td>e</table>f</div>",
            ["abc def"],
        ),
        (
            "table",
            "<table><tr><td>a</td>b<span>c<td>d</td><table><td>e</table>f",
            ["ad", "e"],
        ),
        (
            "td",
            "<table><td>a<table><td>c</td><b>b</table>d</td>e<td>f",
            ["abcd", "c", "f"],
        ),
        ("p", "<p>a</p><table>b<td>c", ["a"]),
        (
            "a.x",
            "<table><td><a class=x>b</a></td><a class=x>a</a><a>c</a></table>",
            ["a", "b"],
        ),
        ("span", f"<span>a{ICON}b</span>c", ["ab"]),
        ("span", "<span>a<svg/><title><b></title></span>", ["a<b>"]),
        (
            "span",
            "<span><svg><style/><script/>a<style>b</style><script><g>c</g></script>d</svg>e</span>f",
            ["ade"],
        ),
        (
            "span",
            "<span><svg><title>a<span>b</span></title><desc><style><i></style>c</desc></svg>",
            ["abc", "b"],
        ),
        ("span", "<svg><g><path d=M0/><span>a</span><title/><span>b</span>", ["a"]),
        (
            "span",
            "<div><svg><g></div><textarea><span>a</span></textarea><span>b</span>",
            ["b"],
        ),
        (
            "span",
            "<span><svg><![CDATA[<span>&lt;]]></svg><![CDATA[b]]>c</span>",
            ["<span>&lt;c"],
        ),
        (
            "span",
            "<span><math><mi>a</mi><mspace/><title/><mtext><span>b</span></mtext></math>c</span>d",
            ["abc", "b"],
        ),
        (
            "span",
            "<math><annotation-xml encoding=text/html><xmp><span>a</xmp></annotation-xml></math><span>b",
            ["b"],
        ),
        ("span", "<math><annotation-xml><xmp/></annotation-xml></math><span>a", ["a"]),
        ("span", "<svg><font><title/><font size=1><title/><span>a", []),
        ("span", f"<template>{ICON}<span>a</span></template><span>b", ["b"]),
        (
            "p",
            "<p>a<svg><foreignObject><p>b<svg><title/></svg></p></foreignObject></svg>c</p>d",
            ["abc", "b"],
        ),
        ("a", "<a>a<svg><a>b</a></svg>c</a>d", ["abc"]),
        ("b", "<table><b>a<template><table>b", ["a"]),
        ("td", "<table><template><tr><td>a</table></template><tr><td>b</table>", ["b"]),
        ("span", f"<span>a</span>{DOCUMENT_WRITE_SCRIPT}<span>b", ["a", "b"]),
        ("a#k", "<a id=k>a</a><a id=kk>b</a><a title='id=k'>c</a><b id=k>d</b>", ["a"]),
        ("a[class*='x y']", "<a class='ax yb'>a</a><a class='y x'>b</a>", ["a"]),
    ],
)
def test_element_texts(selector, html, texts):
    assert read(AllMatches(selector), html) == texts


@pytest.mark.parametrize(
    ("tag", "value"),
    [
        ("<a href=plain/path>", "plain/path"),
        ('<a title="it\'s > 1" HREF = "x">', "x"),
        ("<a href='a' href='b'>", "a"),
        ("<a href>", ""),
        ("<a data-href='x'>", None),
        ("<a href='?a=1&amp;b=2&copy=3&notes&#33;'>", "?a=1&b=2&copy=3&notes!"),
    ],
)
def test_attribute_values(tag, value):
    assert read(FirstMatch("a", Attribute("href")), tag) == value


def test_nested_readers_are_scoped_to_parent_element():
    reader = AllMatches(
        "li",
        {
            "all": Text(),
            "bold": FirstMatch("b"),
            "links": AllMatches("a", Attribute("href")),
        },
    )
    assert read(
        reader, "<b>0</b><li></li><li><b>1</b><b>2</b><a href=x></a></li><a href=y></a>"
    ) == [
        {"all": "", "bold": None, "links": []},
        {"all": "12", "bold": "1", "links": ["x"]},
    ]


def find_script_end(text):
    """Return the offset where the script content ends, following the HTML standard's tokenizer states."""
    escape_level = 0
    for pos in range(len(text)):
        if re.match(r"(?i)</script[\s/>]", text[pos:]):
            if escape_level < 2:
                return pos
            escape_level = 1
        elif text.startswith("-->", pos):
            escape_level = 0
        elif re.match(["<!--", r"(?i)<script[\s/>]", "(?!)"][escape_level], text[pos:]):
            escape_level += 1
    return len(text)


@settings(max_examples=500, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from("<!-- --> - > < <SCRIPT> <scripts> </script> x".split()),
        max_size=12,
    )
)
def test_script_end_matches_html_standard(fragments):
    content = "".join(fragments) + "</script><b>after"
    remaining_html = content[find_script_end(content) + len("</script>") :]
    assert Page(f"<script>{content}").text(0) == Page(remaining_html).text(0)


_HTML_FRAGMENTS = "<span> </span> <table> <td> </table> <svg> </svg> <title> <template> </template> <p> a: b: a : b &#58;".split()


@settings(max_examples=800, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(["<span>", *_HTML_FRAGMENTS]), max_size=25))
def test_interval_label_lookup_matches_substring_search(fragments):
    html = "".join(fragments)
    labels = {"b:": "first", "a:": "second"}
    labelled_texts = [
        (next((labels[key] for key in labels if key in text), None), text)
        for text in read(AllMatches("span"), html)
    ]
    assert read(LabelledMatches("span", labels), html) == {
        name: text for name, text in labelled_texts if name
    }


def test_nested_spans_use_linear_memory():
    peaks = []
    for count in (2000, 8000):
        tracemalloc.start()
        read(
            LabelledMatches("span", page_records.ATTRIBUTE_LABELS),
            "<span>fuel: gas " * count,
        )
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 5 * peaks[0] and peaks[1] < 8 << 20


@pytest.mark.parametrize(
    "nuisance", [ICON, DOCUMENT_WRITE_SCRIPT], ids=["icon", "written script"]
)
def test_all_page_parsers_ignore_inline_svg_and_scripts(spark, nuisance):
    def parse_first_row(parser, html, *columns):
        pages_df = create_input_df(
            spark, "ad_pages", [{"html": nuisance + html.replace("|", nuisance)}]
        )
        return tuple(parser(pages_df).selectExpr(*columns).first())

    ad_html = "<section id=postingbody>a|b</section><span>fuel:| gas</span>|"
    assert parse_first_row(page_records.parse_ad_pages, ad_html, "body", "fuel") == (
        "ab",
        " gas",
    )
    results_html = (
        "<ul class=rows><li>|<a class='result-title hdrlnk'>a|b</a><li>|</ul>"
    )
    assert parse_first_row(
        page_records.parse_result_pages, results_html, "cards.title"
    ) == (["ab", None],)
    directory_html = (
        "<table class='wikitable sortable'><tr><th>City|<tr><td>a|b<tr><td>c</table>"
    )
    assert parse_first_row(
        page_records.parse_directory_pages, directory_html, "rows.cells"
    ) == ([["ab"], ["c"]],)
    fuel_html = "<table class='cars display responsive stickyHeader'><tr class=ymm-row><td><a>|2001<td class=mpg-comb>2|1"
    assert parse_first_row(
        page_records.parse_fuel_pages, fuel_html, "vehicles.year", "vehicles.mpg"
    ) == ([2001], [21])
    menu_html = "<select id=mnuMake><option><option selected>a</select>|<select id=mnuModel><option><option>b</select>"
    assert parse_first_row(
        page_records.parse_menu_pages, menu_html, "make", "models"
    ) == ("a", ["", "b"])


def test_unclosed_spans_yield_innermost_values(spark):
    html = (
        "<section id=postingbody>a</section><span>drive: fwd" + "<span>fuel: gas" * 8000
    )
    ad = page_records.parse_ad_pages(
        create_input_df(spark, "ad_pages", [{"html": html}])
    ).first()
    assert (ad.body, ad.fuel, ad.drive, ad.type) == (
        "a",
        " gas",
        " fwd" + "fuel: gas" * 8000,
        None,
    )


@pytest.mark.parametrize(
    "piece",
    [
        *[
            "<",
            "<a ",
            "<a b='",
            "<!--",
            "<script>",
            "<div>",
            "</b>",
            "<b><i></u>",
            "&",
            "<b><div></b>",
            "<table>a<td>",
        ],
        *[
            "<script><!--",
            "<script><!--<script></script>",
            "<svg></g>",
            "<svg><![CDATA[",
            "<template></b>",
        ],
    ],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_large_page_batch_is_fully_parsed_with_bounded_memory(spark, monkeypatch):
    pages_df = spark.createDataFrame([], "page_id bigint, html string")
    monkeypatch.setattr(
        type(pages_df), "mapInArrow", lambda _, function, schema: function
    )
    parse_batches = scan_pages(pages_df, {"text": FirstMatch("p")})
    texts = [
        None if page_id % 7 == 0 else f"{page_id} " * (10**6 if page_id == 5 else 2000)
        for page_id in range(4000)
    ]
    pages = {
        "page_id": range(len(texts)),
        "html": [text and f"<p>{text}" for text in texts],
    }
    batch = pa.record_batch(pages | {"fetched": list(map(bool, texts))})
    tracemalloc.start()
    parsed = pa.Table.from_batches(parse_batches([batch]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parsed["text"].to_pylist() == texts and parsed[
        "page_id"
    ].to_pylist() == list(pages["page_id"])
    assert peak_bytes < batch.nbytes / 3
