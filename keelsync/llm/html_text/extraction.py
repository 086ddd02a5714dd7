"""Train the tree model on labelled pages and use it to extract the main text from HTML."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common.frames import (
    Columns,
    map_batches,
    weighted_sample,
    clean_text,
    with_computed_columns,
)
from keelsync.llm.html_text.dom import Forest
from keelsync.llm.html_text.features import MARKED_ARTICLE, MARKED_BOILERPLATE, zones
from keelsync.llm.html_text.layouts import RandomPage
from keelsync.llm.html_text.tree_model import TreeModel, fit_tree_model

MAX_TRAINING_PAGES = 600
MAX_TRAINING_PAGE_BYTES = 200_000

_ORIGINAL_PAGE_FRACTION = 0.25


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a `text` column with the `html` blocks whose content marginal exceeds `min_probability`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Malformed markup is parsed on a best-effort basis. Pages that
    are null, empty or have no article produce an empty string. Each row is processed independently
    and in full, with no deduplication or shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        forest = Forest(html_batch.to_pylist())
        blocks = forest.blocks_by_page(
            model.content_marginals(forest) > min_probability
        )
        return {"text": list(map("\n".join, blocks))}

    return with_computed_columns(
        pages_df, extract_batch, "text string", clean_text("html")
    )


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> TreeModel:
    """Train the extraction model on rows of `html` and the expected `text`.

    Collects at most `max_pages` rows to the driver, skipping rows larger than `max_page_bytes`.
    """
    df = labelled_df.select(clean_text("html"), clean_text())
    df = df.filter(F.octet_length("html") + F.octet_length("text") <= max_page_bytes)
    sample = (
        df.orderBy(F.xxhash64("html", "text")).limit(max_pages).toArrow().to_pydict()
    )
    forest = Forest(sample["html"])
    pages = zip(
        forest.blocks_by_page(np.ones(len(forest), bool)), sample["text"], strict=True
    )
    labels = [
        label for blocks, text in pages for label in _match_blocks_to_text(blocks, text)
    ]
    return fit_tree_model(forest, np.array(labels, bool))


def generate_labelled_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    """Generate (`html`, `text`) training rows from an unlabelled crawl.

    Samples at most `sample_size` pages and renders their prose in about `sample_size` random
    layouts. Some pages with exactly one `<article>` element are also included unchanged, with
    labels derived from their markup.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            html_pages, blocks = zip(
                *_generate_examples(row["html"], row["copies"]), strict=True
            )
            yield {"html": list(html_pages), "text": list(map("\n".join, blocks))}

    sample_df = weighted_sample(pages_df, "page_id", "html", sample_size)
    return map_batches(sample_df, label_batches, "html string, text string")


def _generate_examples(html: str, num_layouts: int) -> Iterator[tuple[str, list[str]]]:
    forest, rng = Forest([html]), Random(html)
    zone = zones(forest)
    is_article = forest.has_tag("article")
    if is_article.sum() == 1 and rng.random() < _ORIGINAL_PAGE_FRACTION * num_layouts:
        in_article = forest.inherited_max(is_article) & (zone == MARKED_ARTICLE)
        yield html, forest.blocks_by_page(in_article)[0]
    (prose,) = forest.blocks_by_page(
        (zone != MARKED_BOILERPLATE) & (forest.nodes.link_chars == 0)
    )
    for _ in range(num_layouts):
        page = RandomPage(prose, rng)
        yield page.html, page.blocks


def _match_blocks_to_text(blocks: list[str], text: str) -> np.ndarray:
    """Return a mask of blocks matching lines of `text`, aligned in order as blocks can repeat."""
    is_matched = np.zeros(len(blocks), bool)
    for start, _, length in SequenceMatcher(
        None, blocks, text.split("\n")
    ).get_matching_blocks():
        is_matched[start : start + length] = True
    return is_matched
