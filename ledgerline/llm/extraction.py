"""Extract the main text of web pages with a conditional random field over their leaf blocks.

The model is trained on a bounded sample of labelled pages. Inference runs map-side, so pages are
not shuffled and hosts with many pages cause no skew.
"""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.llm.crf import ChainModel, fit_chain_model
from ledgerline.llm.html_blocks import Page
from ledgerline.llm.html_features import block_features
from ledgerline.llm.tasks import map_rows, ship_library, with_result_columns

LABEL_ATTRIBUTE = "data-main"
# Maximum number of blocks per training chain, which bounds the size of the sample.
CHAIN_BLOCKS = 128


def train_extractor(
    labelled_df: DataFrame, sample_size: int = 2000, html_col: str = "html"
) -> ChainModel:
    """Train a model on pages whose main-text elements are labelled with `data-main="1"`.

    Each block inherits the label of its nearest labelled ancestor, so `data-main="0"` excludes a
    nested section. The label attribute is not used as a feature. Executors split the `sample_size`
    pages with the lowest hashes into chains of at most `CHAIN_BLOCKS` blocks, and the model is
    fitted on at most `sample_size` distinct chains. Null pages are skipped. A model trained on no
    blocks extracts nothing.
    """

    def build_chains(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (html,) in rows:
            page = Page(html)
            features = list(map(" ".join, block_features(page)))
            labels = marked_blocks(page)
            for start in range(0, len(labels), CHAIN_BLOCKS):
                yield features[start : start + CHAIN_BLOCKS], labels[
                    start : start + CHAIN_BLOCKS
                ]

    pages_df = labelled_df.select(
        F.make_valid_utf8(column_named(html_col)).alias("html")
    ).dropna()
    hashes_df = (
        pages_df.select(F.xxhash64("html").alias("hash")).distinct().orderBy("hash")
    )
    (hash_threshold,) = hashes_df.limit(sample_size).agg(F.max("hash")).first()
    sampled_df = pages_df.filter(F.xxhash64("html") <= (hash_threshold or 0))
    chains_df = map_rows(
        sampled_df, build_chains, "features array<string>, labels array<boolean>"
    ).distinct()
    sample = chains_df.orderBy(F.xxhash64("features", "labels")).take(sample_size)
    return fit_chain_model(
        [(list(map(str.split, row.features)), row.labels) for row in sample]
    )


def extract_main_text(
    pages_df: DataFrame, model: ChainModel, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks classified as main text, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null pages, empty pages and pages without main text produce an empty string. Each page is parsed
    independently and in full, regardless of size or depth, so duplicate rows and nulls in other
    columns are preserved. An existing `text` column is overwritten.
    """
    ship_library(pages_df.sparkSession)

    # Features come from fixed lists of tags and cues, so the model is small enough for a closure.
    @F.arrow_udf("string")
    def viterbi_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", model) for html in pages), pa.string()
        )

    return with_result_columns(
        pages_df, {"text": viterbi_text(F.make_valid_utf8(column_named(html_col)))}
    )


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    main_blocks = compress(page.blocks, model.decode(block_features(page)))
    return "\n\n".join(block.text for block in main_blocks)


def marked_blocks(page: Page) -> list[bool]:
    """Return whether each block of the page is labelled as main text."""
    labels = ["0"]
    for element in page.elements[1:]:
        labels.append(
            element.attributes.get(LABEL_ATTRIBUTE, labels[element.parent.number])
        )
    return [labels[block.element.number] == "1" for block in page.blocks]
