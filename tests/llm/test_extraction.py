"""Tests for main text extraction, using hand-written pages with layouts not seen in the training data."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crosswave.llm.extraction.features import Forest
from crosswave.llm.extraction.layouts import generate_layout_examples
from crosswave.llm.extraction.model import STATES, WRAPPER, pair_marginals
from crosswave.llm.extraction.outline import Outline
from crosswave.llm.extraction.pages import (
    extract_main_texts,
    train_content_model,
    with_main_text,
)
from crosswave.llm.queries import page_texts
from crosswave.runtime import create_small_dataframe
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns
from tests.support import to_multiset, rows, read_table_rows

TITLE = prose(0, 6)
FIRST = f"{prose(1, 70)}."
SECOND = "A short one."
THIRD = f"{prose(2, 35)}."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p><p>{THIRD}</p>"
MAIN_TEXT = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
BLURB = f"{prose(3, 25)}."


def build_thread_html(n_comments, tag="div"):
    return "".join(
        f"<{tag}><b>{prose(n, 1)}</b><p>{prose(n + 10, 60)}.</p></{tag}>"
        for n in range(n_comments)
    )


LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id=comments><h2>Comments</h2>{build_thread_html(4, "article")}</section></main><aside><p>{BLURB}</aside>
        <footer><p>{BLURB}</footer>""",
    "named boxes": f"""<div id=cookieBanner>{BLURB}<button>Agree</button></div><div class=top-menu>{LINKS}</div>
        <div class="wrap with-sidebar"><div class=post>{ARTICLE}</div><div class=sideBar><p>{BLURB}</p>{LINKS}</div>
        </div><div class=site-footer>{BLURB}</div>""",
    "nameless boxes": f"""<div class=x1>{LINKS}</div><div class=x2><div class=x3>{ARTICLE}</div>
        <div class=x4><h3>Replies</h3>{build_thread_html(5)}</div></div><div class=x5>{BLURB} <a href=/>Imprint</a></div>""",
    "layout table": f"""<table><tr><td colspan=2><a href=/>Home</a> | <a href=/n>News</a><tr><td>{LINKS}<td>{ARTICLE}
        <tr><td colspan=2>{BLURB}</table>""",
    "furniture inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class=advert>{BLURB}</div>
        <p>{SECOND}</p><aside>{BLURB}</aside><p>{THIRD}</p><form><p>{BLURB}</p><input></form>
        <div class=comments>{build_thread_html(3)}</div></article>""",
    "long thread": f"<div>{ARTICLE}</div><div id=discussion>{build_thread_html(800)}</div>",
    "one big form": f"<form><input type=hidden><div>{LINKS}</div><div id=content>{ARTICLE}</div></form>",
    "flat": f"<nav>{LINKS}</nav>{ARTICLE}<div class=ad>{BLURB}</div><footer>{BLURB}</footer>",
    "deep": f"<nav>{LINKS}</nav>{'<div>' * 5000}{ARTICLE}",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_content_model(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def test_page_texts_extracts_article_from_every_page(spark, larger_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_table_rows(larger_dir, "pages")
    }
    actual = collect_by_id(page_texts(spark, larger_dir), "text", "n_chars")
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert (
        extract_main_texts(
            model, [f"<title>{TITLE} - Site</title>{LAYOUTS[layout]}", LAYOUTS[layout]]
        )
        == [MAIN_TEXT] * 2
    )


def test_held_out_generated_pages_are_extracted_accurately(model):
    pages, labels = zip(*generate_layout_examples(300, seed=1))
    matched_chars = total_chars = 0
    for actual, expected in zip(extract_main_texts(model, pages), labels):
        matched_chars += 2 * sum(
            map(len, set(actual.split("\n\n")) & set(expected.split("\n\n")))
        )
        total_chars += len(actual.replace("\n", "")) + len(expected.replace("\n", ""))
    assert matched_chars / total_chars > 0.97


def test_learns_custom_layout_from_labelled_pages(spark, model):
    def make_labelled_page(n):
        blocks = [prose(n, 5), f"{prose(n + 100, 50)}."]
        return (
            f"<div><h1>{blocks[0]}</h1><p>{blocks[1]}</p><figure>{prose(n, 9)}</figure></div>",
            "\n\n".join(blocks),
        )

    labelled_df = create_small_dataframe(
        spark,
        [*map(make_labelled_page, range(60)), (None, "x"), ("x", None)],
        "html string, main_text string",
    )
    unseen_page, expected = make_labelled_page(99)
    assert extract_main_texts(model, [unseen_page]) != [expected]
    assert extract_main_texts(
        train_content_model(labelled_df.limit(0), labelled_df), [unseen_page]
    ) == [expected]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a &amp;amp;\n\t<b>b</b>c&nbsp;&#233;&lt;p&gt; </p><p>&nbsp;</p>",
            ["a &amp; bc\u00a0é<p>"],
        ),
        (f"&#{'0' * 5000}65;</p>&#{'9' * 5000};", ["A", "\ufffd"]),
        ("a<br>b<br> <br/>c<hr>d<div>e</div>f", ["a b", "c", "d", "e", "f"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p hidden>no<p>a<svg><text>no</text></svg>',
            ["a"],
        ),
        (
            '<P>a<span style="display: none">no<span>no</span>no</span>b</i></div><![if x]>c<![nonsense]>',
            ["abc"],
        ),
        (
            "<b><p>a</b>b</p><ul><li>c<ul><li>d</ul><li>e</ul>1 < 2<a href='cut",
            ["ab", "c", "d", "e", "1 < 2"],
        ),
    ],
    ids=["spaces", "long numbers", "breaks", "unseen", "stray tags", "misnesting"],
)
def test_parses_html_like_a_browser(markup, blocks):
    assert list(Outline(markup).blocks.values()) == blocks


def test_sum_product_marginals_match_brute_force():
    forest = Forest([Outline("<div><p>a</p>b</div>c"), Outline("")])
    n_nodes = len(forest.parent)
    log_potentials = np.random.default_rng(0).normal(size=(3, 3, n_nodes))
    expected = np.zeros((3, 3, n_nodes))
    for states in map(np.array, product(STATES, repeat=n_nodes)):
        pair_indices = (
            np.where(forest.own.depth == 0, WRAPPER, states[forest.parent]),
            states,
            np.arange(n_nodes),
        )
        expected[pair_indices] += np.exp(log_potentials[pair_indices].sum())
    assert np.allclose(
        pair_marginals(forest, log_potentials), expected / expected.sum(axis=(0, 1))
    )


def test_with_main_text_handles_edge_case_rows(spark, model):
    paragraphs = [f"{prose(n, 1 + n % 40)}." for n in range(8000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, FIRST, FIRST),
        (4, f"<nav>{LINKS}</nav>", ""),
    ]
    cases += [
        (5, ARTICLE, MAIN_TEXT),
        (5, ARTICLE, MAIN_TEXT),
        (6, long_page, "\n\n".join(paragraphs)),
    ]
    pages_df = create_small_dataframe(
        spark, [case[:2] for case in cases], "page_id long, html string"
    )
    pages_df = with_clashing_columns(pages_df).withColumn("text", lit(0))
    assert rows(
        with_main_text(pages_df, model), "page_id", "html", "text"
    ) == to_multiset(cases)
    assert with_main_text(pages_df.limit(0), model).isEmpty()
