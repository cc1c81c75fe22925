import html
import math
import re

import pyarrow as pa
import pytest

from tabspark.llm.jobs import page_main_text
from tabspark.llm.main_text import extract_main_text
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    make_prose,
    read_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema({"name": pa.string(), "html": pa.string()})
A = make_prose(1, 90)
B = make_prose(2, 60)
C = make_prose(3, 70)
TALK = make_prose(4, 400)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))

CASES = {
    "landmarks": (
        f"<title>Tab</title><header><h1>Site</h1></header><nav>{MENU}</nav><main>"
        "<article><header><h1>Title</h1></header>"
        f"<p>{A}</p><aside>{TALK}</aside><p>Short.</p><footer>Filed.</footer></article></main><footer>{TALK}</footer>",
        ["Title", A, "Short."],
    ),
    "comments longer than the article": (
        f'<div id="cookieBar">{C}</div><div class="post"><h1>Title</h1><p>{B}<div class="ad-slot">Buy, now!</div></div>'
        f'<section id="comments"><article><p>{TALK}</p></article></section><form><p>Write to us.</p></form>',
        ["Title", B],
    ),
    "names that say nothing": (
        f'<div class="q"><ul>{MENU}</ul></div><div class="w">We use biscuits.</div><div class="e"><h1>Title</h1>'
        f'<div class="r"><p>{A}</p><h2>More</h2><ul><li>One<li>Two</ul><p>{C}</p></div></div>'
        '<div class="t"><div class="y"><p>First, again.</p></div><div class="y"><p>Well said.</p></div></div>',
        ["Title", A, "More", "One", "Two", C],
    ),
    "no names at all": (
        f"<div><p>Welcome.</p></div><div><p>{A}</p><p>{B}</p></div><div><p>Bye.</p></div>",
        [A, B],
    ),
    "layout table": (
        f"<table><tr><td>{MENU}<td>{A}<br><br>{B}<td>Weather: fine.</table>",
        [A, B],
    ),
    "data table": (
        f"<article><p>{A}<table><tr><th>x<td>1<tr><th>y<td>2</table></article>",
        [A, "x", "1", "y", "2"],
    ),
    "a form around it all": (
        f"<form><nav>{MENU}</nav><h1>Title</h1><p>{A}<button>Go</button></form>",
        ["Title", A],
    ),
    "a wrapper that names the layout": (
        f'<div class="has-sidebar"><p>{A}<div class="sidebar">{TALK}</div></div>',
        [A],
    ),
    "references and white space": (
        "<P>  caf&eacute;\n &amp;lt; &#x1F600;&#65;&nbsp; un<B>bro</B>ken<br>line, 1 < 2 <a href='>'>ok</a>.",
        ["café &lt; 😀A unbroken line, 1 < 2 ok."],
    ),
    "hidden parts": (
        f'<p>{A}<script>var p = "</p><p>no";</script><!-- <p>no --><style>p {{}}</style><span hidden>no</span>'
        f'<p style="display: none">no</p><svg><path/><text>no</text></svg><p>{B}<script>never closed',
        [A, B],
    ),
    "unclosed tags": (
        f"<article><h1>Title</h1><p><b>{A}<br><p>{B}</article><footer>{C}",
        ["Title", A, B],
    ),
    "tied paths": (f"<div><p>{A}</p></div><div><p>{A}</p></div>", [A, A]),
    "sections that are named like furniture": (
        f'<article><h1>Title</h1><section id="intro"><p>{A}</section><section id="related-work"><h2>Others</h2><p>{B}'
        f'</section><div class="side-effects"><p>None.</div><section id="discussion"><p>{C}</section></article>',
        ["Title", A, "Others", B, "None.", C],
    ),
    "a wrapper that is named after its sidebar": (
        f'<h1>Title</h1><div class="content-sidebar-wrap"><article><p>{A}</article><div id="sidebar">{B}</div></div>',
        ["Title", A],
    ),
    "a body that is called a widget": (
        f'<article><h1>Title</h1><div class="text-widget"><p>{A}</div>',
        ["Title", A],
    ),
    "a form with a lesser title": (
        f"<form><h2>Title</h2><div><p>{A}<p>{B}</div></form>",
        ["Title", A, B],
    ),
    "a named word": (
        '<p>Never take <span class="search-hit">ASPIRIN</span> with it.',
        ["Never take ASPIRIN with it."],
    ),
    "foreign names within the main element": (
        f'<main><h1>Titel</h1><p>{A}<div class="werbung"><p>Jetzt kaufen, nur heute!</div><p>{B}'
        '<div class="kommentare"><h3>Kommentare</h3><p>Danke, sehr gut.<p>Stimmt nicht, finde ich!</div></main>',
        ["Titel", A, B],
    ),
    **{
        f"an advert at depth {depth}": (
            "<div>" * depth + f"<div><p>{A}<p>{B}</div><div><p>Buy, now!</div>",
            [A, B],
        )
        for depth in (10, 70, 700)
    },
    "only furniture": (f"<nav>{MENU}</nav><article></article><footer>{A}</footer>", []),
    "no markup": ("Just text.", ["Just text."]),
    "null": (None, []),
    "empty": ("", []),
    "long": (
        f"<article><p>{LONG_TEXT}" + "<p>Again." * 20_000,
        [LONG_TEXT, *["Again."] * 20_000],
    ),
    "deep": (
        "<div>" * 20_000 + A + "&#" + "9" * 5_000 + ";" + "<a b='" * 20_000,
        [A + "�"],
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = table(
        spark, [(name, markup) for name, (markup, _) in CASES.items()] * 2, PAGE_SCHEMA
    )
    return extract_main_text(with_conflicting_columns(pages)).toArrow().to_pylist()


@pytest.mark.parametrize("name", CASES)
def test_extracts_article_and_removes_boilerplate(extracted, name):
    assert [page["text"] for page in extracted if page["name"] == name] == [
        "\n\n".join(CASES[name][1])
    ] * 2


def test_preserves_other_columns(extracted):
    assert {page[name] for page in extracted for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = extract_main_text(spark.range(0).selectExpr("string(id) AS html"))
    assert result_df.count() == 0
    assert "Exchange" not in get_physical_plan(result_df)


def test_threshold_filters_tag_paths_by_relative_fused_score(spark):
    def compute_fused_score(blocks):
        punctuation_count = sum(len(re.findall("[.,]", block)) for block in blocks)
        return math.sqrt(sum(map(len, blocks)) * (punctuation_count + 1) / len(blocks))

    paths = [
        [make_prose(f"{n} {block}", 9 * n) for block in range(1 + n % 3)]
        for n in (3, 9, 1, 6, 12, 5)
    ]
    pages = table(
        spark,
        [("", "".join(f"<div><p>{'<p>'.join(blocks)}</div>" for blocks in paths))],
        PAGE_SCHEMA,
    )
    relative_scores = [
        compute_fused_score(blocks) / max(map(compute_fused_score, paths))
        for blocks in paths
    ]
    for threshold in (
        score + epsilon for score in relative_scores[:3] for epsilon in (-1e-9, 1e-9)
    ):
        expected = [
            block
            for blocks, score in zip(paths, relative_scores)
            if score >= threshold
            for block in blocks
        ]
        assert extract_main_text(
            pages, threshold=threshold
        ).first().text == "\n\n".join(expected)


def reference_article_text(markup):
    fragments = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return "\n\n".join(
        " ".join(html.unescape(fragment).split())
        for fragment in fragments
        if fragment.strip()
    )


def test_job_matches_reference(spark, small_dir):
    pages = read_rows(small_dir, "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            reference_article_text(markup),
            len(reference_article_text(markup)),
        )
        for page_id, url, markup in pages
    ]
    assert sorted(collect_rows(page_main_text(spark, small_dir))) == sorted(expected)


def test_extracts_articles_without_semantic_tags_or_attributes(spark, small_dir):
    def strip_semantic_markup(markup):
        return re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", markup)

    pages = [
        (reference_article_text(markup), strip_semantic_markup(markup))
        for (markup,) in read_rows(small_dir, "pages", "html")
    ]
    assert (
        extract_main_text(table(spark, pages, PAGE_SCHEMA))
        .filter("text != name")
        .collect()
        == []
    )
