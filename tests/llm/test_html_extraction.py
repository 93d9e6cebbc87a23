"""Tests for main-text extraction. The sites and their malformed markup are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.measuring import recorded_stages
from trendlake.llm.boilerplate import main_texts
from trendlake.llm.html_blocks import parse_page_blocks
from trendlake.llm.html_extraction import extract_main_text
from trendlake.llm.runs import page_texts, read_table
from trendlake.llm.suffix_array import (
    compute_covering_max,
    count_pages_per_substring,
    build_suffix_array,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extract_texts(*pages):
    return [
        text
        for text, _ in main_texts(
            [parse_page_blocks(page) for page in pages], min_repeat=4
        )
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    pages=st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    length=st.integers(1, 7),
)
def test_suffix_array_matches_brute_force(pages, length):
    tokens = [
        token for page_id, page in enumerate(pages) for token in (*page, 3 + page_id)
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    ngrams = [tokens[start : start + length] for start in range(len(tokens))]
    suffix_order, _ = build_suffix_array(np.array(tokens), length)
    assert [ngrams[start] for start in suffix_order] == sorted(ngrams)
    expected_counts = [
        len({page_id for other, page_id in zip(ngrams, page_ids) if other == ngram})
        for ngram in ngrams
    ]
    expected_max = [
        max(expected_counts[max(position - length + 1, 0) : position + 1])
        for position in range(len(tokens))
    ]
    page_counts = count_pages_per_substring(
        np.array(tokens), np.array(page_ids), length
    )
    assert (
        page_counts.tolist() == expected_counts
        and compute_covering_max(page_counts, length).tolist() == expected_max
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>un<b>broken</b> word<br>next\n\t line", "unbroken word next line"),
        ("<p>R&amp;D&nbsp;&#233;&#x41; &lt;b&gt;", "R&D éA <b>"),
        (
            '<title>t</title><script>a="</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<div><p><b>open<p>tags</div></i></section>", "open tags"),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one two a b"),
        (
            "<p>shown<span hidden>not</span><svg><text>not</text></svg><svg/><p>too<script>cut off",
            "shown too",
        ),
        (
            '<body class="has-sidebar"><header>Site</header><article><header><h1>Head</h1></header><p>Text',
            "Head Text",
        ),
        (
            '<article><p>Text<div class="ad-box">Buy</div><p>More<form>Mail</form></article><p>Below',
            "Text More",
        ),
        (
            '<main><p>Text</p><section id="comments"><article><p>A rather long comment</article></section>',
            "Text",
        ),
        (
            '<form id="page"><div class="menu">Home</div><main>Text</main></form>',
            "Text",
        ),
        ("<nav>Home</nav><aside>Tip</aside><footer>Imprint</footer>", ""),
        (
            'Skip<div class="text-and-sidebar"><article><h1>Head</h1>Text<aside>Tip</aside></article>',
            "Head Text",
        ),
        (
            "<table><tr><td><a>Home</a><td><p>One<li><a>x</a><li><a>y</a><li><a>z</a></li><p>Two<td><a>Up</a>",
            "One Two",
        ),
        ("plain text", "plain text"),
        ("<a " * 20_000, ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert extract_texts(page) == [expected]


def test_removes_repeated_boilerplate_without_semantic_markup():
    articles = [generate_text(seed, 60) for seed in range(8)]
    pages = (
        f"<div>Home News Sport</div><div>{article[:200]}</div><div>We use cookies here</div>"
        f"<div>{article[200:]} Sign up today for our letter and never miss a story</div><div>Page {page_id} of the Daily "
        "Example, printed in Exampleton since 1900</div>"
        for page_id, article in enumerate(articles)
    )
    assert extract_texts(*pages) == [
        " ".join(f"{article[:200]} {article[200:]}".split()) for article in articles
    ]


def test_removes_rotating_ads_and_unmarked_comments_but_keeps_shared_quotation():
    rng, quotation = Random(0), generate_text(99, 60)
    articles = [
        (
            generate_text(seed, 6),
            generate_text(seed + 20, 90),
            quotation if seed < 4 else generate_text(seed + 40, 60),
        )
        for seed in range(12)
    ]
    pages = (
        f'<div class="a"><a href="/">Home</a></div><h1>{title}</h1><div class="b"><p>{first}</p>'
        f'<div class="c">{generate_text(70 + page_id % 4, 12)}</div><p>{second}</p></div>'
        f'<div class="d"><p>{generate_text(rng.randrange(100, 10**6), 25)}</p></div>'
        for page_id, (title, first, second) in enumerate(articles)
    )
    assert extract_texts(*pages) == [" ".join(article) for article in articles]


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_near_duplicate_articles_are_not_treated_as_boilerplate(wrapper):
    texts = [f"{generate_text(1, 80)} version {page_id % 7}" for page_id in range(9)]
    assert (
        extract_texts(
            *(f"<nav>Home</nav><{wrapper}><p>{text}</{wrapper}>" for text in texts)
        )
        == texts
    )


def test_splitting_large_host_does_not_change_result(spark):
    rows = [
        (
            page_id,
            f"https://User@NEWS.example.com:443/{page_id}",
            f"<p>All the news of the day<p>{generate_text(page_id, 30)}",
        )
        for page_id in range(120)
    ]
    rows.append((120, "https://other.example.com/", "<p>All the news of the day"))
    extracted_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA), panel_pages=20)
    expected = [
        *((page_id, generate_text(page_id, 30)) for page_id in range(120)),
        (120, "All the news of the day"),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)


def test_detects_boilerplate_despite_many_duplicate_pages(spark):
    articles = [
        *(generate_text(seed, 30) for seed in range(6)),
        *[generate_text(9, 30)] * 300,
    ]
    rows = [
        (page_id, "//a.example", f"<p>All the news of the day<p>{article}")
        for page_id, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA), panel_pages=20)
    assert_rows(extracted_df.select("page_id", "text"), list(enumerate(articles)))


@pytest.mark.parametrize("panel_pages", [1, 50, 1000])
def test_counts_repeats_per_host_regardless_of_group_size(spark, panel_pages):
    # Of 100 distinct pages, the first ad appears on 2 (exactly the repeat threshold) and the second on only 1.
    ads = [
        *[generate_text(200, 8)] * 2,
        generate_text(201, 8),
        *(generate_text(202 + i % 3, 8) for i in range(97)),
    ]
    pages = [
        f'<div class="b">{generate_text(page_id, 40)}<div class="c">{ad}</div>{generate_text(page_id + 100, 40)}</div>'
        for page_id, ad in enumerate(ads)
    ]
    pages += [*[pages[0], pages[2]] * 30, "", None]
    rows = [(page_id, "//a.example", page) for page_id, page in enumerate(pages)]
    expected = main_texts(
        [parse_page_blocks(page or "") for page in pages], min_repeat=4
    )
    assert [
        page_id for page_id, ad in enumerate(ads) if ad in expected[page_id][0]
    ] == [2]
    extracted_df = extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA).repartition(3), panel_pages=panel_pages
    )
    assert_rows(
        extracted_df.drop("url"),
        [(page_id, *result) for page_id, result in enumerate(expected)],
    )


@pytest.mark.parametrize("panel_pages", [40, 1000])
def test_removes_rare_ads_but_keeps_equally_rare_quotation(spark, panel_pages):
    articles = [
        (generate_text(page_id, 40), generate_text(1000 + max(page_id, 1), 40))
        for page_id in range(400)
    ]
    rows = [
        (
            page_id,
            "//a.example",
            f'<div>{first}<div class="c">{generate_text(2000 + page_id // 2, 8)}</div>{second}</div>',
        )
        for page_id, (first, second) in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA), panel_pages=panel_pages
    )
    assert_rows(
        extracted_df.select("page_id", "text"), list(enumerate(map(" ".join, articles)))
    )


def test_all_passes_over_large_host_reuse_one_parse_and_shuffle(spark, tmp_path):
    rows = [
        (
            page_id,
            "//a.example",
            f"<p>All the news of the day<p>{generate_text(page_id, 30)}",
        )
        for page_id in range(40)
    ]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages"))
    extracted_df = extract_main_text(
        spark.read.parquet(str(tmp_path / "pages")), panel_pages=10
    )
    extracted_df.collect()
    plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert [
        plan.count(f"{step}(")
        for step in ("_parse_and_deal", "nominate", "recount", "weigh_slots")
    ] == [1] * 4


def test_large_host_shuffles_fewer_bytes_than_input_html(spark, tmp_path):
    rows = [
        (
            page_id,
            "//a.example",
            f"<p>All the news of the day<p>{generate_text(page_id, 1500)}",
        )
        for page_id in range(80)
    ]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages"))
    with recorded_stages(spark) as stages:
        extracted_df = extract_main_text(
            spark.read.parquet(str(tmp_path / "pages")), panel_pages=20
        )
        assert_rows(
            extracted_df.select("page_id", "text"),
            [(page_id, generate_text(page_id, 1500)) for page_id in range(80)],
        )
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(page) for *_, page in rows)
    )


def test_returns_text_for_every_edge_case_page(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (None, "no url", ""),
        (3, "", "<p>é🎉"),
        *[(4, "http://a.example/", f"<p>{long_text}")] * 2,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)).withColumnRenamed(
            "row", "text"
        )
    )
    expected = [
        (1, None, ""),
        (None, "no url", ""),
        (3, "", "é🎉"),
        *[(4, "http://a.example/", long_text)] * 2,
    ]
    assert_rows(extracted_df.drop("n_repeated_words"), expected)
    assert collect_rows(extract_main_text(make_df(spark, [], PAGES_SCHEMA))) == []


def test_extracts_articles_from_sample_corpus(spark, sample_corpus):
    expected = []
    for page_id, page in collect_rows(
        read_table(spark, sample_corpus, "pages").select("page_id", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert_rows(
        page_texts(spark, sample_corpus).select("page_id", "text", "n_chars"), expected
    )
