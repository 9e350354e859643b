"""Tests for main text extraction. All pages and sites are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.dom import Node, parse_page
from starmart.llm.wrappers import (
    Slot,
    extract_main_text,
    extract_site_articles,
    match_trees,
)
from tests.llm.corpora import generate_words, with_clashing_columns
from tests.support import assert_same_rows

PAGES = "page_id long, url string, html string"

LAYOUTS = {
    "unmarked": """<div><div>Welcome to the site that has this same greeting on every page</div>
        <div><h2>{title}</h2><p>{first}</p><p>Print this page</p><p>{second}</p></div>
        <div><p>Imprint</p></div></div>""",
    "table": """<table><tr><td><a href=x>{noise}</a><td><h1>{title}</h1>{first}<br>{second}
        <tr><td>Copyright the site</table>""",
    "marked": """<header><h1>Site</h1></header><nav>{noise}</nav><div class=cookie-bar>{noise}</div>
        <main><article><header><h1>{title}</h1></header><p>{first}<div class=adSlot>{noise}</div>
        <p>{second}<div class=c7>Tell your friends</div><form>{noise}<input></form>
        <section id=comments><article><p>{noise} {noise}</article></section></article>
        <aside>{noise}</aside></main><footer>{noise}</footer>""",
    "wrapped": """<form><div class="with-sidebar"><div class=x1>{short}</div>
        <div class=x2><h1>{title}</h1><p>{first}</p><p>{second}</p></div>
        <div class=x3><ul><li><a href=x>{noise}</a></ul></div></div></form>""",
}


def extract_main_texts(*pages):
    return extract_site_articles([parse_page(page) for page in pages])


def generate_site(layout, num_pages, seed=1):
    """Generate HTML pages and their expected article texts."""
    rng, pages, articles = random.Random(seed), [], []
    for _ in range(num_pages):
        word_counts = {"title": 4, "first": 30, "second": 20, "noise": 60, "short": 5}
        parts = {
            name: " ".join(generate_words(rng, count))
            for name, count in word_counts.items()
        }
        pages.append(LAYOUTS[layout].format(**parts))
        articles.append("{title} {first} {second}".format(**parts))
    return pages, articles


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_template(layout):
    pages, articles = generate_site(layout, 6)
    assert extract_main_texts(*pages) == articles


def test_single_page_keeps_unmarked_boilerplate():
    assert (
        "Print this page" in extract_main_texts(generate_site("unmarked", 1)[0][0])[0]
    )


def test_optional_elements_do_not_shift_alignment():
    pages, articles = generate_site("unmarked", 6)
    pages[2] = pages[2].replace("<div><h2>", "<div><p>Hi</p></div><div><h2>")
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize("sections", [(1, 2, 30, 1, 90, 3), (90, 30, 1, 60, 2, 120)])
def test_removes_trailing_boilerplate_regardless_of_article_length(sections):
    rng, pages, articles = random.Random(1), [], []
    for count in sections:
        texts = [" ".join(generate_words(rng, 12)) for _ in range(3 * count)]
        body = ("<h2>{}</h2><p>{}</p><ul><li>{}</ul>" * count).format(*texts)
        pages.append(f"<article>{body}<p>Tell your friends</p></article>")
        articles.append(" ".join(texts))
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize("seed", range(10))
def test_finds_maximum_matching_for_wide_trees(seed):
    rng = random.Random(seed)

    def make_tree():
        if rng.random() < 0.3:
            return Node(rng.choice("ab"), "", [], [make_tree(), make_tree()])
        return Node(rng.choice("abc"), "", [(str(rng.randrange(20)), 0)], [])

    def to_slot(node):
        text_counts = Counter(text for text, _ in node.blocks)
        return Slot(
            node.tag, "", list(map(to_slot, node.children)), pages_with=text_counts
        )

    def max_match_score(left, right):
        scores = Counter()
        for i, a in enumerate(left.children):
            for j, b in enumerate(right.children):
                gain = max_match_score(a, b) if a.tag == b.tag else 0
                scores[i, j] = max(
                    scores[i - 1, j], scores[i, j - 1], scores[i - 1, j - 1] + gain
                )
        return (
            1 + bool({*left.blocks} & {*right.blocks}) + max(scores.values(), default=0)
        )

    shared_nodes = [make_tree(), make_tree()]
    left, right = (
        Node(
            "a",
            "",
            [],
            [*shared_nodes, *(make_tree() for _ in range(n)), *shared_nodes],
        )
        for n in (70, 130)
    )
    assert match_trees(to_slot(left), right)[0] == max_match_score(left, right)
    assert match_trees(to_slot(right), left)[0] == max_match_score(left, right)


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    (page,), (article,) = generate_site("marked", 1)
    word = article.split()[20]
    versions = [page, page, *(page.replace(f" {word} ", f" v{n} ") for n in range(8))]
    assert all(text.startswith(article[:25]) for text in extract_main_texts(*versions))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &am</p>", "a&b <i> é😀 &am"),
        (
            "<p> un<b>bro</b>ken \n\t line<br>next<p><b>open<p>end",
            "unbroken line next open end",
        ),
        ("<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a", "a"),
        (
            "<p>a<span hidden>b</span> <a href='>'>link</a> in some text",
            "a link in some text",
        ),
        ("</div><![oddity]><p>a</i></p></p><p>b", "a b"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_markup_edge_cases(page, text):
    assert extract_main_texts(page) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <svg> <! < & x".split()
        )
    )
)
def test_malformed_html_never_raises(tokens):
    assert len(extract_main_texts("".join(tokens), "".join(reversed(tokens)))) == 2


def test_extracts_articles_when_large_host_is_split_into_groups(spark, cluster_like):
    pages, articles = generate_site("unmarked", 200)
    rows = [(n, f"https://One.example:80/{n}", page) for n, page in enumerate(pages)]
    expected = [(n, url, articles[n], len(articles[n])) for n, url, _ in rows]
    assert_same_rows(extract_main_text(spark.createDataFrame(rows, PAGES)), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<p>word</p><h2>😀</h2>" * 20_000
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (2, None, "<p>a"), (None, "x", "b")]
    rows += [
        (3, "%% no url", None),
        (4, "", ""),
        (5, "x", long_page),
        (6, "x", long_page),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGES))
    actual = extract_main_text(pages_df).select("page_id", "n_chars").collect()
    assert sorted(actual) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 139_999),
        (6, 139_999),
    ]
    assert extract_main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_page_texts_query_returns_article_text(spark, medium_data, duck):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        n: extract_article_text(page)
        for n, page in duck("SELECT page_id, html FROM pages")
    }
    actual_df = queries.page_texts(spark, medium_data).select("page_id", "text")
    assert dict(actual_df.collect()) == expected
