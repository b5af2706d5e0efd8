"""Train the content model on a bounded sample of pages and extract the main text of every page."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length

from crosswave.llm.batches import as_strings, iter_chunks
from crosswave.llm.extraction.layouts import generate_layout_examples
from crosswave.llm.extraction.model import (
    BLOCK_SEPARATOR,
    content_marginals,
    fit_weights,
)
from crosswave.llm.extraction.outline import SemanticHint, NodeKind, Outline
from crosswave.llm.frames import collect_sample
from crosswave.tasks import ship_package

SAMPLE_PAGES = 100
SAMPLE_PAGE_BYTES = 256 << 10
LAYOUT_PAGES = 1800
BATCH_BYTES = 1 << 20


def extract_article_text(html: str) -> str | None:
    """Return the text of the page's only article element without boilerplate, or None if the markup is ambiguous."""
    outline, article_count = Outline(html), 0
    in_article, in_boilerplate = [False], [False]
    for node in outline.nodes[1:]:
        in_boilerplate.append(
            in_boilerplate[node.parent] or node.hint == SemanticHint.FURNITURE
        )
        in_article.append(in_article[node.parent] or node.kind == NodeKind.ARTICLE)
        article_count += node.kind == NodeKind.ARTICLE and not in_boilerplate[-1]
    article_blocks = [
        text
        for node, text in outline.blocks.items()
        if in_article[node] and not in_boilerplate[node]
    ]
    other_blocks = [
        text
        for node, text in outline.blocks.items()
        if not (in_article[node] or in_boilerplate[node])
    ]
    is_unambiguous = article_count == 1 and sum(map(len, article_blocks)) > sum(
        map(len, other_blocks)
    )
    return BLOCK_SEPARATOR.join(article_blocks) if is_unambiguous else None


def _sample_pages(pages: DataFrame, sample_size: int, *columns: str) -> Iterator[tuple]:
    for column in columns:
        pages = pages.where(octet_length(column) <= SAMPLE_PAGE_BYTES)
    return map(
        tuple,
        collect_sample(
            pages,
            sample_size,
            *[make_valid_utf8(column).alias(column) for column in columns]
        ),
    )


def train_content_model(
    pages: DataFrame,
    labelled_pages: DataFrame | None = None,
    sample_size: int = SAMPLE_PAGES,
) -> np.ndarray:
    """Train the content model and return its weights (a few thousand values).

    Training data comes from generated common layouts, ``pages`` with an unambiguous article element, and optional
    ``labelled_pages`` with ``html`` and ``main_text`` columns. At most ``sample_size`` rows are sampled from each
    DataFrame, skipping null values and values over 256 KB. If both are empty, only the generated layouts are used.
    """
    auto_labelled = [
        (html, extract_article_text(html))
        for (html,) in _sample_pages(pages, sample_size, "html")
    ]
    examples = [
        *generate_layout_examples(LAYOUT_PAGES),
        *(example for example in auto_labelled if example[1]),
    ]
    if labelled_pages is not None:
        examples += _sample_pages(labelled_pages, sample_size, "html", "main_text")
    return fit_weights(examples)


def extract_main_texts(model: np.ndarray, pages: list[str]) -> list[str]:
    """Return the main text of each HTML page, made of the blocks with a content probability above 0.5."""
    outlines = [Outline(html) for html in pages]
    return [
        BLOCK_SEPARATOR.join(
            text for node, text in outline.blocks.items() if marginals[node] > 0.5
        )
        for outline, marginals in zip(outlines, content_marginals(model, outlines))
    ]


def with_main_text(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full ``html``, without a shuffle.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and blocks are trimmed
    and joined by a blank line in page order. Pages that are null, empty or have no article produce an empty string.
    Duplicate rows and rows with a null id are processed normally. Empty input produces empty output.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        batches = iter_chunks([pa.record_batch({"html": html})], "html", BATCH_BYTES)
        texts = [
            text
            for batch in batches
            for text in extract_main_texts(model, as_strings(batch["html"]))
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text(col("html").cast("string")))
