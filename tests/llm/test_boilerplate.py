"""Tests for suffix arrays, HTML parsing and main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.boilerplate import (
    RepeatIndex,
    TemplateSettings,
    extract_main_text,
    extract_host_texts,
    suffix_array,
)
from holdfast.llm.jobs import page_texts
from holdfast.llm.markup import Page
from holdfast.llm.page_streams import TokenStream, packed
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns


def article(seed):
    return [generate_text(seed * 10 + part, 25) for part in range(3)]


def make_page_without_semantic_tags(paragraphs, advert=0):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    top, middle, bottom = (generate_text(-part, 12) for part in (101, 102, 103))
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>{top}</div><div>Home</div>{body}<div>{middle}</div><div>{generate_text(9000 + advert, 9)}</div><p>{bottom}"


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_array_sorts_suffixes(symbols):
    symbols = [*symbols, -1]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=60), st.integers(1, 9))
@settings(deadline=None)
def test_suffix_array_sorts_to_requested_depth(symbols, depth):
    symbols = [*symbols, -1]
    order = suffix_array(np.array(symbols), depth).tolist()
    prefixes = [symbols[i : i + depth] for i in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)


HTML_FRAGMENT_STRATEGY = st.lists(
    st.sampled_from(["a ", "b ", "<p>", "<b>"]), max_size=30
).map("".join)


@given(st.lists(HTML_FRAGMENT_STRATEGY, min_size=1, max_size=5))
@settings(deadline=None)
def test_page_counts_and_coverage_match_brute_force(markups):
    parsed = [Page(markup) for markup in markups]
    size = 3
    ngrams = [
        [tuple(page.tokens[i : i + size]) for i in range(len(page.tokens) - size + 1)]
        for page in parsed
    ]
    counts = Counter(ngram for page_ngrams in ngrams for ngram in set(page_ngrams))
    expected = []
    for page, page_ngrams in zip(parsed, ngrams, strict=True):
        covered = {
            i + offset
            for i, ngram in enumerate(page_ngrams)
            if counts[ngram] >= 2
            for offset in range(size)
        }
        for block_id in range(len(page.blocks)):
            is_covered = [
                i in covered
                for start, end, block in page.runs
                if block == block_id
                for i in range(start, end)
            ]
            expected.append(np.mean(is_covered) >= 0.75)

    repeat_index = RepeatIndex(
        TokenStream(map(packed, markups)), TemplateSettings(min_tokens=size)
    )
    page_counts = repeat_index.holders(np.ones(len(parsed), bool))
    assert sorted(page_counts[:-1]) == sorted(counts.values()) and page_counts[
        -1
    ] == len(parsed)
    assert repeat_index.covered_blocks(page_counts >= 2).tolist() == expected


def test_removes_template_slots_with_unique_text():
    def make_page(seed):
        article_html = f"<div><h1>{generate_text(seed, 6)}</h1></div><div>{''.join(f'<p>{text}</p>' for text in article(seed))}</div>"
        return f"<body><div>{generate_text(-seed - 500, 12)}</div><div>{article_html}</div><div>{generate_text(-seed - 900, 12)}</div></body>"

    seeds = range(20, 30)
    assert extract_host_texts(list(map(make_page, seeds))) == [
        "\n".join([generate_text(seed, 6), *article(seed)]) for seed in seeds
    ]
    assert extract_host_texts([make_page(20)])[0].startswith(generate_text(-520, 12))


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "opening",
    [
        '<article class="post comments-open">',
        '<article class="post sponsored">',
        '<div class="content-sidebar-wrap"><article>',
        '<div class="sidebar-right"><article>',
        '<div id="page" class="nav-closed"><article>',
        '<div class="header-fixed"><article>',
        '<main><article class="story share-enabled">',
        '<div class="entry share-enabled">',
    ],
)
def test_keeps_article_despite_boilerplate_class_names(opening, heading):
    markups = [
        f"{opening}<{heading}>{generate_text(seed, 5)}</{heading}><p>{generate_text(-seed - 50, 40)}</p>"
        for seed in range(6)
    ]
    expected = [
        f"{generate_text(seed, 5)}\n{generate_text(-seed - 50, 40)}"
        for seed in range(6)
    ]
    assert (
        extract_host_texts(markups) == expected
        and extract_host_texts(markups[:1]) == expected[:1]
    )


def test_boilerplate_hint_applies_only_to_elements_repeated_within_host():
    def make_page(seed, element_id):
        article_html = (
            f"<h1>{generate_text(seed, 5)}</h1><p>{generate_text(seed + 50, 60)}</p>"
        )
        return f"<article>{article_html}<div id={element_id}>{generate_text(seed + 90, 20)}</div></article>"

    texts = extract_host_texts(
        [
            make_page(0, "social-history"),
            *(make_page(seed, f"reader-comment-{seed}") for seed in range(1, 9)),
        ]
    )
    assert [len(text.splitlines()) for text in texts] == [3] + [2] * 8


def test_removes_template_and_rotating_ads_by_repetition_alone():
    articles = [article(seed) for seed in range(20, 40)]
    texts = extract_host_texts(
        [
            make_page_without_semantic_tags(paragraphs, advert=i % 10)
            for i, paragraphs in enumerate(articles)
        ]
    )
    assert texts == ["\n".join(paragraphs) for paragraphs in articles]


def test_keeps_near_duplicate_articles_and_rarely_repeated_sentences():
    near_duplicates = [[*article(50), f"revision {i}"] for i in range(10)]
    with_shared_sentence = [
        [generate_text(seed, 30), generate_text(777, 12), generate_text(seed + 1, 30)]
        for seed in (600, 700)
    ]
    articles = (
        near_duplicates
        + with_shared_sentence
        + [article(seed) for seed in range(20, 30)]
    )
    assert extract_host_texts(
        [make_page_without_semantic_tags(paragraphs) for paragraphs in articles]
    ) == ["\n".join(paragraphs) for paragraphs in articles]


def test_removes_notice_repeated_inside_every_article_tag():
    notice = "Subscribe today and never miss one of our stories again"
    texts = extract_host_texts(
        [
            f"<article><p>{generate_text(seed, 30)}<p>{notice}</article>"
            for seed in range(6)
        ]
    )
    assert texts == [generate_text(seed, 30) for seed in range(6)]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;\n b&#233; <b>bo</b>ld <i>x</i> <i>y</i></p><p>1 < 2<br>c",
            "a & bé bold x y\n1 < 2\nc",
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">kept',
            "kept",
        ),
        (
            "<header>site</header><nav>menu</nav><article><header>head</header>body</article><footer>f",
            "head\nbody",
        ),
        (
            '<p class="cookie-notice">no<p>yes<div id=comments><article>no</article></div><form>no</form>',
            "yes",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>see <a href=/x>this</a> one",
            "see this one",
        ),
        (
            '<form><div class="has-sidebar"><main>in <span class=ad>no</span>it</main></div></form>',
            "in it",
        ),
        (
            '</div><p hidden>no</p><p style="display: none">no</p><svg/>a<script>never closed',
            "a",
        ),
        (
            "<h1>title</h1>today<main><article>the long story</article>a reader</main>",
            "title\nthe long story",
        ),
        (
            "<p>the story is not marked</p><article>a card</article>",
            "the story is not marked\na card",
        ),
        ("&#" + "9" * 5000 + ";" + "<div>" * 5000 + '<a b="' * 5000, "�"),
    ],
    ids=[
        "blocks",
        "not text",
        "landmarks",
        "names",
        "links",
        "wrappers",
        "hidden",
        "outside",
        "cards",
        "hostile",
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_host_texts([markup]) == [text]


def test_splits_large_host_and_keeps_edge_case_rows(spark, as_on_a_cluster):
    long_text = generate_text(1, 200_000)
    cases = [
        (
            n,
            f"https://Big.example/{n}",
            make_page_without_semantic_tags(article(n)),
            "\n".join(article(n)),
        )
        for n in range(20, 220)
    ]
    cases += [
        (1, None, "<p>no address", "no address"),
        (2, "not a url", "", ""),
        (3, "https://big.example/none", None, ""),
        (None, "https://other.example/", f"<p>{long_text}", long_text),
        *[
            (
                5,
                "https://twice.example/",
                f"<p>{generate_text(5, 40)}",
                generate_text(5, 40),
            )
        ]
        * 2,
    ]
    actual = extract_main_text(
        pages(spark, [case[:3] for case in cases]), group_bytes=40_000
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize("limits", [{}, {"group_pages": 2}, {"group_bytes": 10_000}])
def test_page_frequencies_are_per_host_regardless_of_group_size(spark, limits):
    sidebar, quoted, cases = generate_text(801, 20), generate_text(802, 20), []
    for i in range(100):
        paragraphs = article(100 + i) + [quoted] * (i % 5 == 0)
        cases.append(
            (
                make_page_without_semantic_tags([sidebar] * (i < 35) + paragraphs),
                "\n".join(paragraphs),
            )
        )
    revisions = [[*article(50), f"revision {i}"] for i in range(40)]
    cases += (
        [cases[0]] * 40
        + [
            (make_page_without_semantic_tags(paragraphs), "\n".join(paragraphs))
            for paragraphs in revisions
        ]
        + [("", "")]
    )
    rows = [
        (i, f"https://big.example/{i}", markup) for i, (markup, _) in enumerate(cases)
    ]
    actual = sorted(extract_main_text(pages(spark, rows), **limits).collect())
    assert [row.text for row in actual] == [text for _, text in cases]


def test_extracts_articles_from_sample_pages(spark, small):
    expected = {}
    for page_id, markup in read_sample_rows(small, "pages", ("page_id", "html")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", markup, re.DOTALL)[0]
        )
        expected[page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert {
        row.page_id: row.text for row in page_texts(spark, small).collect()
    } == expected
