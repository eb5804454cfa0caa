import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricelake.llm import extraction, queries
from pricelake.llm.article import select_article_blocks
from pricelake.llm.extraction import extract_main_text
from pricelake.llm.markup import parse_page
from pricelake.llm.suffix_array import shared_substrings, suffix_array
from pricelake.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import random_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "p",
    "div",
    "article",
    "h1",
    "a href",
    "nav",
    "script",
    "<!--",
    "=",
    '"',
    " ",
    "&#",
    "9",
]


def extract_single_page_text(page: str) -> str:
    elements, blocks = parse_page(page)
    return " ".join(
        block.text
        for block in select_article_blocks(
            elements, blocks, [0] * len(blocks), [0] * len(blocks), 1
        )
    )


def test_query_extracts_full_article_text(spark, small_dir, corpus_sql):
    expected = []
    for page_id, url, page in corpus_sql.execute("SELECT * FROM pages").fetchall():
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, small_dir), expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 15_000])
def test_detects_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    notice = random_text("notice", 25)
    quote = random_text("quote", 15)
    layouts = {
        "flat": (3, f"<p>{random_text('menu', 8)}</p>%s<p>{notice}</p>"),
        "boxes": (
            40,
            f"<div>{notice}</div><div class=x>%s<div class=y>ADVERT</div></div><div>{random_text('end', 9)}</div>",
        ),
        "bare": (20, f"<div>{notice}</div><div>%s<div>ADVERT</div></div>"),
        "marked": (12, f"<article>%s<p>{notice}</p></article>"),
    }
    rows, expected = [], []
    for host, (n_pages, layout) in layouts.items():
        for page_index in range(n_pages):
            paragraphs = [random_text((host, page_index, i), 20) for i in range(3)] + [
                quote
            ] * (page_index % 4 == 0)
            page = layout.replace("ADVERT", random_text(page_index % 5, 10)) % "".join(
                f"<p>{paragraph}</p>" for paragraph in paragraphs
            )
            rows.append((len(rows), f"http://{host}.example/{page_index}", page))
            expected.append((len(expected), " ".join(paragraphs)))
    assert (
        collect_sorted_rows(
            extract_main_text(
                table(spark, PAGES_SCHEMA, rows), shard_bytes=shard_bytes
            ),
            "page_id",
            "text",
        )
        == expected
    )


def test_removes_sitewide_notice_regardless_of_host_page_count(spark):
    page_keys = [
        (n_pages, page_index)
        for n_pages in (2, 3, 7, 8)
        for page_index in range(n_pages)
    ]
    articles = [random_text(page_key, 60) for page_key in page_keys]
    layout = f"<article><p>%s</p><p>{random_text('notice', 25)}</p></article>"
    rows = [
        (n, "http://of%d.example/%d" % page_key, layout % articles[n])
        for n, page_key in enumerate(page_keys)
    ]
    assert collect_sorted_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    ) == list(enumerate(articles))


def test_host_with_large_pages_sends_only_repeated_text_to_all_shards(
    spark, monkeypatch
):
    articles = [random_text(page_id, 400) for page_id in range(60)]
    layout = f"<p>%s</p><p>{random_text('notice', 25)}</p>"
    rows = [
        (page_id, f"http://large.example/{page_id}", layout % article)
        for page_id, article in enumerate(articles)
    ]
    original_filter = extraction._on_share_of_host
    row_counts = []

    def filter_spy(*args):
        filtered_df = original_filter(*args)
        row_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr(extraction, "_on_share_of_host", filter_spy)
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows), shard_bytes=15_000)
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(articles)
    )
    assert row_counts == [21, 21]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200_000, 9_000])
def test_page_count_threshold_is_exact_regardless_of_sharding(spark, shard_bytes):
    at_threshold = random_text("advert", 20)
    below_threshold = random_text("quote", 20)
    snippets = (
        [random_text("banner", 20)] * 20
        + [random_text("notice", 20)] * 19
        + [at_threshold] * 2
        + [below_threshold]
        + [""] * 158
    )
    rows, expected = [], []
    for page_id, snippet in enumerate(snippets):
        article = random_text(page_id, 60)
        rows.append(
            (
                page_id,
                f"http://a.example/{page_id}",
                f"<article><p>{article}</p><div>{snippet}</div></article>",
            )
        )
        expected.append(
            (page_id, f"{article} {snippet}" if snippet == below_threshold else article)
        )
    assert (
        collect_sorted_rows(
            extract_main_text(
                table(spark, PAGES_SCHEMA, rows), shard_bytes=shard_bytes
            ),
            "page_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [2 << 20, 30_000])
def test_removes_rotating_adverts_and_keeps_reprinted_leads_and_quotes(
    spark, shard_bytes
):
    cases = []
    for page_id in range(150):
        article = random_text(page_id, 60)
        advert = f"{random_text(('advert', page_id % 15), 20)} offer{page_id}"
        cases.append((f"<p>{article}</p><div>{advert}</div>", article))
    lead = random_text("lead", 20)
    quote = random_text(0, 15)
    for article in (random_text("reprint", 60), random_text("reprint", 62)):
        cases.append(
            (
                f"<div>{lead}</div><p>{article}</p><div>{random_text(('advert', 0), 20)}</div>",
                f"{lead} {article}",
            )
        )
    cases.append(
        (
            f"<p>{random_text('reply', 60)}</p><div>{quote}</div>",
            f"{random_text('reply', 60)} {quote}",
        )
    )
    rows = [
        (n, f"http://a.example/{n}", f"<article>{body}</article>")
        for n, (body, _) in enumerate(cases)
    ]
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, rows), shard_bytes=shard_bytes
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_preserves_text_of_edge_case_rows_and_duplicate_pages(spark):
    article = random_text(1, 30)
    long_text = random_text(2, 200_000)
    cases = [
        (1, "http://a.example/", None, ""),
        (2, None, "", ""),
        (None, None, "bare text", "bare text"),
    ]
    cases += [(3, "http://a.example/long", "<div>" * 20_000 + long_text, long_text)]
    cases += [
        (4, "http://mirror.example/", f"<div><p>{article}</p></div>", article)
    ] * 10
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases]),
        "text",
        "host",
        "shard",
    )
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert collect_sorted_rows(extract_main_text(pages.limit(0))) == []


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; caf&eacute;&#33;\n\t x<br>y<b>z</b> 1 < 2",
            "a&b <i> café! x yz 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            "x",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>x<footer>f</footer>",
            "Head x",
        ),
        (
            "<article><p>x<div class='ad-slot'>a</div><form><p>f</form><p>y<span hidden>h</span><aside>s</aside>",
            "x y",
        ),
        (
            "<main><h1>H</h1><p>x</p><div id=userComments><article>a very long remark</article></div></main>",
            "H x",
        ),
        (
            "<form><div class='layout has-sidebar'><h1>H</h1><p>the story</p></div></form>",
            "H the story",
        ),
        (
            "<div><h1>H</h1><p>the story</p><ul><li><a href=1>More</a><li><a href=2>Less</a></ul></div>",
            "H the story",
        ),
        (
            "<div class=a><h1>H</h1><p>the story</p></div><div class=b><div><p>a long remark</p></div>",
            "H the story",
        ),
        (
            "<div><h2>H</h2><p>the story</p></div><div><p>a long remark</p></div>",
            "H the story",
        ),
        (
            "<div class=c1><h1>H</h1><p>x</p></div><div class=c2><p>ad</p></div><div class=c1><p>y</p></div>",
            "H x y",
        ),
        (
            "<article><h1>H</h1><p>x</p><div><h3>2 Comments</h3><p>a long remark</p></div></article>",
            "H x",
        ),
        (
            "<div>A shop that sells things</div><div id=content>the story<br>goes on</div>",
            "the story goes on",
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(14),
)
def test_extracts_visible_main_text_from_html(page, text):
    assert extract_single_page_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_whitespace(page):
    text = extract_single_page_text(page)
    assert text == " ".join(text.split())


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    order, _ = suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in range(len(tokens))]
    assert [prefixes[start] for start in order] == sorted(prefixes)


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5))
def test_shared_substrings_match_brute_force(pages):
    starts, n_pages = shared_substrings(
        TokenizedTexts(pa.array([" ".join(page) for page in pages])),
        length=3,
        min_pages=2,
    )
    windows = {
        page[start : start + 3] for page in pages for start in range(len(page) - 2)
    }
    expected = sorted(
        window for window in windows if sum(window in page for page in pages) >= 2
    )
    actual = ["".join(pages)[start : start + 3] for start in starts]
    assert sorted(actual) == expected
    assert n_pages.tolist() == [
        sum(window in page for page in pages) for window in actual
    ]
