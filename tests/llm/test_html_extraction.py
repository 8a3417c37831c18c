import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    html_to_main_text,
    two_means_threshold,
)
from spinney.llm.queries import page_main_text
from tests.helpers import assert_same_rows, collect_records, records
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    sorted_tuples,
    text,
    with_clashing_columns,
)

BLOCKS = ["A title", text(80, 1), "Short.", text(60, 2), text(90, 3), "End."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = "<ul>" + "<li><a href='/'>Some page</a>" * 8 + "</ul>"
ASIDE_HTML = f"<p>{text(70, 4)}</p>"
LAYOUTS = {
    "declared": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{ASIDE_HTML}</aside>",
    "named": f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div id='readerComments'>{ASIDE_HTML * 9}</div></div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>Since 1999</p></div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><a href=/>Ann</a>{ASIDE_HTML}</div>' * 4}</div>",
    "headline apart": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div><div>Legal</div>",
    "wrapped": f"<div class='sidebar-left'><article class='comments-open'>{ARTICLE_HTML}</article><div>{ASIDE_HTML}</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Buy</b> <i>now</i></table>",
    "bare": f"<title>Site</title>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
    "divs": f"<div>{MENU_HTML}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div><div>{MENU_HTML}Legal</div>",
    "breaks": f"<div>{MENU_HTML}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{MENU_HTML}Legal</div>",
    "in a form": f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}<form>Sign up <input></form></article></form>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>{MENU_HTML}{'<article><h2>Next</h2><p>More</p></article>' * 3}</main>",
    "furniture inside": f"<article>{ARTICLE_HTML}<div class='ad'>Buy</div>{MENU_HTML}<ol class='comments'>{ASIDE_HTML}</ol></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_to_main_text(
        f"<html><body>{LAYOUTS[layout]}</body></html>"
    ) == " ".join(BLOCKS)


def test_handles_entities_whitespace_and_inline_markup():
    page = "<script>'</p>'</script><p> a&amp;b \n\t un<b>bro</b>ken<!-- x --> &#x1F600;<br>&lt;i&gt; <a href=/>link</a>"
    assert html_to_main_text(page) == "a&b unbroken 😀 <i> link"


def test_gaussian_smoothing_and_two_means_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 0, 1.0, 0, 0, 0, 0]), sigma=1)
    assert smoothed[3:6] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert two_means_threshold(np.array([9.0, 1, 2, 8, 0, 1])) == 8


MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<article>",
    "<main>",
    "<a href=x>",
    "<![",
    "<!",
    "<",
    ">",
    "&#",
    "x",
    " ",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=20).map("".join))
def test_normalizes_whitespace_in_malformed_html(page):
    assert html_to_main_text(page) == " ".join(html_to_main_text(page).split())


def test_preserves_rows_and_columns_for_edge_cases(spark):
    long_page = f"<article>{'<div>' * 5_000}{ARTICLE_HTML * 1_000}"
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Menu</nav>", ""),
        *[("plain", "plain")] * 2,
        (long_page, " ".join(BLOCKS * 1_000)),
    ]
    table = pa.table(
        {
            "page_id": [None, 1, 1, 2, 2, 3],
            "html": [page for page, _ in cases],
            "text": range(6),
        }
    )
    actual_df = extract_main_text(with_clashing_columns(spark, table))
    expected = (
        (page_id, main_text, *CLASHING_COLUMNS)
        for page_id, (_, main_text) in zip(table["page_id"].to_pylist(), cases)
    )
    assert sorted_tuples(actual_df.collect()) == sorted_tuples(expected)
    assert extract_main_text(with_clashing_columns(spark, table[:0])).collect() == []


def test_query_extracts_article_from_every_page(spark, small_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        plain_text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": plain_text,
            "n_chars": len(plain_text),
        }

    assert_same_rows(
        collect_records(page_main_text(spark, small_dir)),
        list(map(build_expected_row, records(small_dir, "pages"))),
    )
