"""Tests for main-text extraction using synthetic pages with known article text."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_pages import parse_page
from tallyhouse.llm.main_text import extract_main_text_local
from tallyhouse.llm.queries import page_articles
from tallyhouse.llm.suffix_array import count_sharing_streams, sort_suffixes
from tests.llm.support import random_words

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_main_texts(sources):
    return extract_main_text_local(
        [parse_page(source) for source in sources], passage_tokens=6
    )


def random_sentences(rng, count, words=15):
    return [" ".join(random_words(rng, words)) for _ in range(count)]


def make_div_only_site(rng, articles):
    """Build pages of plain ``div`` elements, so boilerplate is detectable only by repetition."""
    header, notice, footer, *ads = random_sentences(rng, 5, words=40)
    return [
        f"<div><div>{header} {page_index}</div><div>Menu</div></div>"
        f"<div><div>{ads[page_index % 2]}</div></div>"
        f"<div>{''.join(f'<div>{text}</div>' for text in [article[0], notice, *article[1:]])}</div>"
        f"<div><div>{footer}</div></div>"
        for page_index, article in enumerate(articles)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**25]), min_size=1, max_size=40),
    st.integers(1, 45),
)
def test_sorts_suffixes_to_given_depth(tokens, depth):
    order, ranks = sort_suffixes(np.array(tokens), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefixes[start]) for start in order
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=6), st.integers(1, 5))
def test_shared_passage_counts_match_brute_force(texts, length):
    def count_sharing_texts(text, position):
        starts = range(
            max(position - length + 1, 0), min(position, len(text) - length) + 1
        )
        counts = [
            sum(text[start : start + length] in other for other in texts)
            for start in starts
        ]
        return max(counts, default=1)

    actual = count_sharing_streams(
        [np.array([*text.encode()], np.int64) for text in texts], length
    )
    expected = [
        [count_sharing_texts(text, position) for position in range(len(text))]
        for text in texts
    ]
    assert [counts.tolist() for counts in actual] == expected


def test_removes_repeated_boilerplate_without_markup_hints():
    rng = random.Random(1)
    articles = [
        [*random_sentences(rng, 3), "Short."[: page_index + 1]]
        for page_index in range(6)
    ]
    pages = make_div_only_site(rng, articles)
    assert extract_main_texts(pages) == [" ".join(article) for article in articles]
    assert "Menu" in extract_main_texts(pages[:1])[0]


def test_preserves_republished_articles_and_quoted_passages():
    rng = random.Random(2)
    original, (quote,) = random_sentences(rng, 6), random_sentences(rng, 1, words=60)
    articles = [original] * 4 + [[*random_sentences(rng, 3), quote] for _ in range(4)]
    articles += [random_sentences(rng, 3) for _ in range(4)]
    assert extract_main_texts(make_div_only_site(rng, articles)) == [
        " ".join(article) for article in articles
    ]
    assert extract_main_texts([f"<article><p>{quote}</article>"] * 9) == [quote] * 9


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain  text\n&amp; &#x1F642;&nbsp;&lt;b&gt;", "plain text & 🙂 <b>"),
        (
            "<p>un<b>brok</b>en<br>line<p>next</i></div><ul><li>a<li>b",
            "unbroken line next a b",
        ),
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>seen",
            "seen",
        ),
        ("<p>a<span hidden>x<span>y</span>z</span>b<button>Go</button></p>", "ab"),
        (
            "<body class=with-menu><nav><a href=/>Unclosed</nav><p class=c3ad7f>Story",
            "Story",
        ),
        ("<nav>Home</nav><article><h1></h1></article><footer>Ours</footer>", ""),
        (
            "<header>Site</header><div>Unmarked</div><article><header><h1>Title</h1></header>"
            "<p>See <a href=/>this longer link</a>.<div class='inlineAd'>Buy</div><p>End."
            "<form>Email</form><section id=comments><article><p>A far longer comment than the "
            "whole of the article is.</article></section></article><aside>More</aside>",
            "Title See this longer link. End.",
        ),
        (
            "<body class='has-sidebar'><form><div><h1>Title</h1><p>One two three four.</div>"
            "<div class=sidebar><article>Teaser</article></div></form>",
            "Title One two three four.",
        ),
        (
            "<div><p>The story itself.<p>It goes on.</div>"
            "<div><a href=/a>Older</a> <a href=/b>Newer</a></div>",
            "The story itself. It goes on.",
        ),
    ],
)
def test_extracts_single_page_using_markup(source, expected):
    assert extract_main_texts([source]) == [expected]


LAYOUTS = {
    "columns": "<div class=a>{menu}</div><div class=b>{notice}</div><div class=c><div class=d>"
    "<h1>{title}</h1><div class=e>{paragraphs}</div><div class=f>{comments}</div></div>"
    "<div class=g><p>{advert}</p>{menu}</div></div>",
    "flat": "<body>{menu}<div>{advert}</div><h1>{title}</h1>{paragraphs}<div>{comments}</div>"
    "<p>{notice}</p></body>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{advert}<tr><td>{comments}"
    "<tr><td>{notice}</table>",
    "sections": "<div>{notice}</div><main><div><h1>{title}</h1></div>{sections}<div>{menu}</div>"
    "<div>{comments}</div></main><div>{advert}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_unique_comments_links_and_ads_without_semantic_class_names(layout):
    rng, pages, expected = random.Random(5), [], []
    (notice,) = random_sentences(rng, 1, words=200)
    for _ in range(10):
        title, ad, *links = random_sentences(rng, 6, words=7)
        texts = random_sentences(rng, rng.randrange(1, 5), words=40)
        fields = {
            "menu": "<ul>"
            + "".join(f"<li><a href=/>{link}</a>" for link in links)
            + "</ul>",
            "comments": "".join(
                f"<div><b>Jo</b><p>{text}</div>" for text in random_sentences(rng, 9)
            ),
            "paragraphs": "".join(f"<p>{text}</p>" for text in texts),
            "sections": "".join(f"<section><p>{text}</section>" for text in texts),
            "lines": "<br>".join(texts),
        }
        pages.append(
            LAYOUTS[layout].format(title=title, advert=ad, notice=notice, **fields)
        )
        expected.append(" ".join([title, *texts]))
    assert extract_main_texts(pages) == expected


@pytest.mark.parametrize("tag", ["p", "li", "td"])
@pytest.mark.parametrize(
    "frame", ["<div>{banner}</div>", "<body class={name}>", "<html lang={name}>"]
)
def test_removes_template_specific_notices_within_host(frame, tag):
    rng, pages, expected = random.Random(7), [], []
    quote, *ads = random_sentences(rng, 4)
    for language, page_count, word_count in [
        ("de", 12, 20),
        ("en", 9, 200),
        ("fr", 6, 20),
    ]:
        banner, notice = random_sentences(rng, 2, word_count)
        for page_index in range(page_count):
            title, first, last = random_sentences(rng, 3)
            last = quote if page_index < 2 else last
            pages.append(
                f"{frame.format(banner=banner, name=language)}<div>{ads[page_index % 3]}</div><article>"
                f"<h1>{title}</h1><p>{first}</p><{tag}>{notice}</{tag}><p>{last}</p></article>"
            )
            expected.append(f"{title} {first} {last}")
    assert extract_main_texts(pages) == expected


@pytest.mark.parametrize("size", [2, 3])
def test_removes_notice_but_preserves_duplicate_articles_on_small_host(size):
    rng = random.Random(8)
    notice, *texts = random_sentences(rng, size + 1)
    assert (
        extract_main_texts(
            [f"<article><p>{text}<p>{notice}</article>" for text in texts]
        )
        == texts
    )
    assert extract_main_texts([f"<div><p>{notice}</div>"] * size) == [notice] * size
    near_duplicates = [
        f"<article><p>{notice}<p>Update {page_index}</article>"
        for page_index in range(size)
    ]
    assert extract_main_texts(near_duplicates) == [
        f"{notice} Update {page_index}" for page_index in range(size)
    ]


def test_prefers_text_adjacent_to_title_over_long_shared_block():
    rng, pages, expected = random.Random(9), [], []
    (notice,) = random_sentences(rng, 1, words=200)
    for page_index in range(10):
        title, text = random_sentences(rng, 2)
        fields = dict(
            menu="", comments="", advert="", notice=notice if page_index < 3 else ""
        )
        pages.append(
            LAYOUTS["columns"].format(title=title, paragraphs=f"<p>{text}", **fields)
        )
        expected.append(f"{title} {text}")
    assert extract_main_texts(pages) == expected


def test_preserves_frequent_quote_despite_chance_correlation_with_ad():
    rng, pages, expected = random.Random(10), [], []
    quote, *ads = random_sentences(rng, 41)
    for page_index in range(200):
        texts = random_sentences(rng, 2) + [quote] * (page_index % 2)
        pages.append(
            f"<div>{rng.choice(ads)}</div><article><p>{'<p>'.join(texts)}</article>"
        )
        expected.append(" ".join(texts))
    assert extract_main_texts(pages) == expected


def test_counts_repeated_passage_once_per_page():
    rng, pages, expected = random.Random(12), [], []
    repeated_passage, *banners = random_sentences(rng, 3)
    for page_index in range(200):
        texts = random_sentences(rng, 9) + [repeated_passage] * (
            5 if page_index < 70 else 0
        )
        banner = banners[page_index % 2]
        pages.append(f"<div>{banner}</div><article><p>{'<p>'.join(texts)}</article>")
        expected.append(" ".join(texts))
    assert extract_main_texts(pages) == expected


def test_malformed_markup_does_not_raise():
    rng = random.Random(3)
    fragments = "< > </ <! <![ <!-- --> <? &# &#x ; p a div nav article svg script h1 li x ' = hidden"
    fuzzed_pages = [
        "".join(rng.choices([*fragments.split(), " "], k=60)) for _ in range(2000)
    ]
    assert (
        len(
            extract_main_texts(
                [*fuzzed_pages, "<div>" * 20_000 + "deep", "&#" + "9" * 5000 + ";"]
            )
        )
        == 2002
    )
