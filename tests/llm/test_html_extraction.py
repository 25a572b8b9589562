"""Test leaf block parsing, the conditional random field, and extraction from held-out pages. All pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystick.llm import html_extraction, queries
from tallystick.llm.crf import LinearChainCRF, fit_crf
from tallystick.llm.html_blocks import leaf_blocks
from tests.llm.corpus import count_rows, table


def extract_article_text(page: str | None) -> str:
    """Return the article text of a sample page, assuming the article has only a heading and paragraphs."""
    blocks = re.split(
        "</?(?:h1|p)>", "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> LinearChainCRF:
    train_df = queries.read_corpus_table(spark, sample_dir, "pages").filter(
        "page_id % 2 = 0"
    )
    return html_extraction.train_extractor(
        html_extraction.label_by_markup(train_df), max_pages=60
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>no</title><p>a <b>b</b>c<br>d\n e<p>&lt;f&gt; &amp &#233;&nbsp;",
            ["a bc d e", "<f> & é"],
        ),
        ('<script>"</p><p>no"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ("<div>a<p>b</p>c</div></span></p>d", ["a", "b", "c", "d"]),
        ("<ul><li>a<li><p>b<li>c</ul><table><tr><td>d<td>e<tr><td>f", list("abcdef")),
        (
            '<p hidden>no<p>a<span style="display: none">no</span><svg><title>no</title></svg>b',
            ["ab"],
        ),
        ("\ufeff<p>&#" + "9" * 5000 + "; 1 < 2", ["\ufffd 1 < 2"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        ('<![if x]><p>cut off <a href="/', ["cut off"]),
    ],
    ids=[
        "inline",
        "unread",
        "stray ends",
        "implied ends",
        "hidden",
        "references",
        "deep",
        "cut off",
    ],
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_blocks_record_role_link_share_and_ancestors():
    page = '<article><p><b>a<p><span class="author">b</span> c<div id="userComments"><p><a href=/>d</a></div><p>e'
    actual = [
        (block.element.nearest_role, block.link_share, block.element.ancestors)
        for block in leaf_blocks(page)
    ]
    article_block = ("content", 0, {"article", "p"})
    assert actual == [
        article_block,
        article_block,
        ("comment", 1, {"article", "div", "p"}),
        article_block,
    ]


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <!-- --> & &# ; p li td div svg h1 script = " a'.split()
        )
        | st.text()
    )
)
@settings(max_examples=300, deadline=None)
def test_malformed_html_never_raises(fragments):
    blocks = leaf_blocks("".join(fragments))
    assert all(block.text for block in blocks) and len(
        html_extraction.extract_block_features(blocks)
    ) == len(blocks)


@pytest.mark.parametrize("length", range(8))
def test_viterbi_matches_exhaustive_search(length):
    rng = random.Random(length)
    for _ in range(20):
        scores, transitions = [rng.gauss() for _ in range(length)], [
            [rng.gauss(), rng.gauss()] for _ in range(2)
        ]
        path_scores = {
            labels: sum(s * n for s, n in zip(scores, labels))
            + sum(transitions[a][b] for a, b in pairwise((0, *labels, 0)))
            for labels in product([False, True], repeat=length)
        }
        crf = LinearChainCRF(
            {str(n): score for n, score in enumerate(scores)}, transitions
        )
        assert tuple(crf.best_labels([[str(n)] for n in range(length)])) == max(
            path_scores, key=path_scores.get
        )


def test_crf_learns_to_label_ambiguous_items_from_neighbours():
    def make_sequence(boundary_feature: str, length: int) -> list[list[str]]:
        return [[boundary_feature], *[["either"]] * length, [boundary_feature]]

    examples = [
        (
            make_sequence("no", n) + make_sequence("yes", n),
            [False] * (n + 2) + [True] * (n + 2),
        )
        for n in (1, 2, 3, 100) * 20
    ]
    labels = fit_crf(examples).best_labels(
        make_sequence("yes", 4) + make_sequence("no", 4) + make_sequence("yes", 1)
    )
    assert labels == [True] * 6 + [False] * 6 + [True] * 3


def test_extracts_text_from_held_out_pages(spark, sample_dir, model):
    held_out_df = queries.read_corpus_table(spark, sample_dir, "pages").filter(
        "page_id % 2 = 1"
    )
    for row in html_extraction.extract_main_text(held_out_df, model).collect():
        assert row.text == extract_article_text(row.html)


def test_extracts_text_from_sample_pages(spark, sample_dir):
    pages = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = Counter(
        (row.page_id, row.url, text := extract_article_text(row.html), len(text))
        for row in pages
    )
    assert count_rows(queries.page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark, model):
    paragraphs = [f"Paragraph {n} of a very long article 🙂." for n in range(20_000)]
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    pages = [
        (1, None),
        (2, ""),
        *[(3, "<nav><a href=/>Home</a></nav>")] * 2,
        (None, long_page),
    ]
    extracted_df = html_extraction.extract_main_text(
        table(spark, pages, "page_id", "html"), model
    )
    text = "\n\n".join(paragraphs)
    expected = Counter(
        [
            (1, "", 0, "row"),
            (2, "", 0, "row"),
            *[(3, "", 0, "row")] * 2,
            (None, text, len(text), "row"),
        ]
    )
    assert count_rows(extracted_df, "page_id", "text", "n_chars", "row") == expected


def test_handles_empty_input(spark):
    empty_df = table(spark, [], "page_id", "html")
    untrained_model = html_extraction.train_extractor(
        html_extraction.label_by_markup(empty_df)
    )
    assert html_extraction.extract_main_text(empty_df, untrained_model).isEmpty()
    assert html_extraction.main_text("<p>anything", untrained_model) == ""
