"""Tests for main-text extraction from HTML. The pages and hosts here are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows
from waybill.llm import queries
from waybill.llm.html_blocks import Zone, extract_blocks
from waybill.llm.html_extraction import extract_main_text, repeat_support, suffix_array


@pytest.fixture
def pages(table):
    return lambda rows: table(rows, page_id="int64", url="string", html="string")


def paragraph(seed, num_words=40):
    return generate_text(seed, num_words, per_line=num_words)


@pytest.mark.parametrize(
    "page, content",
    [
        (
            "<P>a &amp;lt; b&#33;&nbsp; <b>c</B>d\n e<br>f<br> <br>g<p>h < i",
            ["a &lt; b! cd e f", "g", "h < i"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p title='>'>a",
            ["a"],
        ),
        (
            "<nav>n</nav><p>out</p><article><header><h1>T</h1><p>by</p></header><p>a<footer>f",
            ["T", "a"],
        ),
        (
            "<article><p>a <span class=ad>buy</span>b<form>f</form><div id=comments><article>c",
            ["a b"],
        ),
        (
            "<body class=sidebar><div class='wrap sidebar-left'><main><p>the text</main><aside>s",
            ["the text"],
        ),
        (
            "<form><div class=menu>m</div><h1>Title</h1><p>all in a form</form>",
            ["Title", "all in a form"],
        ),
        (
            "<ul><li class=promo>p<li>kept<li><a href=/>link</a></ul><p hidden>h<p style='display: none'>h",
            ["kept"],
        ),
        (
            "<div class=cookieNotice>c</div><article class='tag-cookies comments-open'>a</article>",
            ["a"],
        ),
        (
            "</div></p>a<svg><text>s</text></svg>b<p>&#" + "9" * 5000 + ";<a href='",
            ["ab", "\ufffd"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<form><label>Name</label><input></form>", []),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_extracts_content_blocks_from_single_page(page, content):
    assert [
        block.text for block in extract_blocks(page) if block.zone != Zone.FURNITURE
    ] == content


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_suffix_array_is_sorted_to_given_depth(depth):
    tokens = np.random.default_rng(1).integers(3, size=2000)

    suffixes, is_group_start = suffix_array(tokens, depth)

    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(2000))
    assert is_group_start.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


def test_repeat_support_counts_distinct_pages_and_respects_page_boundaries():
    tokens = np.array([1, 2, 3, 1, 2, 3, 9, 1, 2, 3, 4, 5, 6, 7, 4, 5, 6])
    offsets = np.array([0, 6, 11, 13, 17])
    assert repeat_support(tokens, offsets, np.arange(4), 3).tolist() == [2] * 6 + [
        0,
        2,
        2,
        2,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_removes_template_without_semantic_markup_per_host_across_shards(pages):
    def build_page(seed):
        blocks = (
            paragraph(-1, 12),
            paragraph(seed),
            f"{paragraph(-2, 20)} {seed}",
            paragraph(seed + 500),
        )
        return "".join(f"<div>{block}</div>" for block in blocks), blocks

    rows = [
        (seed, f"https://Big.example/{seed}", build_page(seed)[0])
        for seed in range(10, 130)
    ]
    rows.append((1, "http://other.example/", build_page(3)[0]))

    texts = dict(
        extract_main_text(pages(rows), shard_pages=30)
        .select("page_id", "text")
        .collect()
    )

    assert texts == {
        seed: "\n\n".join(build_page(seed)[1][1::2]) for seed in range(10, 130)
    } | {1: "\n\n".join(build_page(3)[1])}


def test_removes_unique_ads_and_comments_around_untagged_article(pages):
    def build_page(seed):
        title, first, second, advert, comment = (
            paragraph(10 * seed + i, 30 - 3 * i) for i in range(5)
        )
        page_html = f"""<div class=a1><div class=a2><p>{advert}</p></div><div><div><p>Read on</p></div></div></div>
            <div class=b1><div class=b2><h1>{title}</h1><p>{first}</p></div><div class=ad>{advert}</div>
            <div class=b2><ul><li>{second}</ul></div></div>
            <div class=c1><h3>Opinions</h3><div class=c2><div><p>{comment}"""
        return page_html, f"{title}\n\n{first}\n\n{second}"

    extracted_df = extract_main_text(
        pages([(seed, "//a.example", build_page(seed)[0]) for seed in range(1, 6)])
    )

    assert_same_rows(
        extracted_df.drop("url"), [(seed, build_page(seed)[1]) for seed in range(1, 6)]
    )


def test_keeps_quotes_and_duplicate_articles_but_removes_sitewide_notice(pages):
    notice = paragraph(-1, 12)
    quote = paragraph(-2, 30)
    articles = [[paragraph(seed + 10), *[quote] * (seed % 2)] for seed in range(20)]
    rows = [
        (i, "//a.example", f"<article><p>{'<p>'.join([*article, notice])}")
        for i, article in enumerate(articles)
    ]
    rows += [
        (i, "//copies.example", f"<p>{paragraph(5)}<p>{paragraph(6)}{'!' * (i % 2)}")
        for i in range(20, 24)
    ]
    articles += [[paragraph(5), paragraph(6) + "!" * (i % 2)] for i in range(20, 24)]

    assert_same_rows(
        extract_main_text(pages(rows)).drop("url"),
        enumerate(map("\n\n".join, articles)),
    )


def test_handles_edge_cases(pages):
    paragraphs = [paragraph(seed) for seed in range(5000)]
    rows = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (5, "http://c.example/5", "<nav>only a menu</nav>", ""),
        (6, None, None, ""),
        (None, None, "<p>no id, no url", "no id, no url"),
        (3, "not a url", "plain   text", "plain text"),
        (
            3,
            "http://a.example/3",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        *[(4, "http://b.example/4", f"<p>{paragraphs[0]}", paragraphs[0])] * 3,
    ]
    assert_same_rows(
        extract_main_text(pages([row[:3] for row in rows])),
        [(*row[:2], row[3]) for row in rows],
    )


def test_empty_input_returns_no_rows(pages):
    assert extract_main_text(pages([])).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, small_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    sample_pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in sample_pages
    ]
    assert_same_rows(queries.page_texts(spark, small_dir), expected)
