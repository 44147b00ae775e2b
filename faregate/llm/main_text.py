"""Extract the main text of web pages by classifying HTML blocks with a bidirectional LSTM.

The model reads all leaf blocks of a page in both directions (Leonhardt et al., 2020). This context
lets it keep a one-word paragraph inside an article and drop a long comment that follows it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from faregate.llm import lstm
from faregate.llm.batches import apply_text_udf
from faregate.llm.corpus import text_or_empty
from faregate.llm.html_blocks import parse_page
from faregate.llm.html_features import BlockVectors, build_markup_vocabulary
from faregate.llm.html_training import (
    SyntheticPageGenerator,
    labels_from_attributes,
    labels_from_markup,
)

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 200_000
SYNTHETIC_PAGES = 4000
EPOCHS = 6


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier and its vocabulary of tags and element names."""

    marks: Sequence[str]
    weights: lstm.Weights

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Return each page's main-content blocks in document order, joined by spaces."""
        pages = [parse_page(html) for html in htmls.to_pylist()]
        texts = [""] * len(pages)
        if non_empty_indices := [i for i, page in enumerate(pages) if page.blocks]:
            vectors = BlockVectors.of([pages[i] for i in non_empty_indices], self.marks)
            is_main = lstm.log_odds(self.weights, vectors) > 0
            for i, mask in zip(
                non_empty_indices, np.split(is_main, vectors.bounds[1:-1])
            ):
                texts[i] = " ".join(b.text for b in compress(pages[i].blocks, mask))
        return pa.array(texts, pa.string())


def sample_pages(
    pages: DataFrame, max_pages: int = SAMPLE_PAGES, max_bytes: int = SAMPLE_PAGE_BYTES
) -> list[str]:
    """Sample up to `max_pages` HTML pages by id and URL hash, dropping any over `max_bytes`."""
    hashed = pages.select(xxhash64("page_id", "url").alias("lot"), "html")
    # Compute the hash cutoff first so that each task does not have to send its own top-N pages.
    cutoff = (
        hashed.select("lot")
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled = hashed.filter(
        (col("lot") <= lit(cutoff)) & (octet_length("html") <= max_bytes)
    )
    htmls = sampled.select(text_or_empty("html").alias("html")).orderBy(
        xxhash64("html")
    )
    return [row.html for row in htmls.take(max_pages)]


def train_labeller(
    sample: Sequence[str],
    num_synthetic_pages: int = SYNTHETIC_PAGES,
    epochs: int = EPOCHS,
) -> BlockLabeller:
    """Train on a `sample` of crawled pages plus synthetic pages generated from their words."""
    crawled = [page for page in map(parse_page, sample) if page.blocks]
    words = [
        word for page in crawled for block in page.blocks for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words)
    synthetic = [parse_page(generator.page()) for _ in range(num_synthetic_pages)]
    labels = [
        *map(labels_from_markup, crawled),
        *map(labels_from_attributes, synthetic),
    ]
    vocabulary = build_markup_vocabulary(crawled + synthetic)
    vectors = BlockVectors.of(crawled + synthetic, vocabulary)
    return BlockLabeller(
        vocabulary, lstm.train(vectors, np.concatenate(labels), epochs)
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from each page's full `html`.

    Character references are decoded and whitespace is collapsed. Scripts, styles and controls are
    ignored. Pages with null or empty HTML, or with no main-content blocks, get an empty string.
    Malformed markup is parsed on a best-effort basis. Rows, including duplicates, are processed
    independently with no shuffle. If no `labeller` is given, one is trained on
    `sample_pages(pages)`.
    """
    labeller = labeller or train_labeller(sample_pages(pages))
    return pages.withColumn(
        "text", apply_text_udf("html", labeller.main_texts, "STRING")
    )
