"""Main text extraction from web pages, using a bidirectional LSTM to classify each block.

A page is parsed into a sequence of leaf blocks. Each block's feature vector holds its tag path, a hashed bag of words
and a few structural features. The LSTM runs in both directions, so every block is classified with full-page context.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import compress
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tallyhouse.llm.html_blocks import BLOCK_FLAGS, Block, extract_leaf_blocks
from tallyhouse.llm.lstm import BiLstm, fit
from tallyhouse.llm.page_examples import generate_synthetic_pages
from tallyhouse.llm.words import TokenizedTexts, map_texts, sanitize_text
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PAGES, MAX_PAGE_BYTES = 300, 128 << 10
NUM_SYNTHETIC_LAYOUTS = 1200
HIDDEN, EPOCHS = 16, 7

_WORD_BUCKETS = 32
_CHUNK_BYTES = 2 << 20

_BOILERPLATE_MASK = sum(
    BLOCK_FLAGS[name]
    for name in "navigation footer aside notice advert form control comments hidden".split()
)


def train_labeller(
    pages: DataFrame,
    ground_truth_col: str | None = None,
    max_pages: int = MAX_PAGES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> BiLstm:
    """Train the block labeller on at most `max_pages` pages of up to `MAX_PAGE_BYTES`, sampled by HTML hash.

    `ground_truth_col` names a column holding the expected main text, one block per line. If it is omitted, labels
    are derived from the markup of pages that have an <article>. In both cases `layouts` synthetic pages are added,
    generated from the sample's vocabulary. If the input is empty, they are the only training data.
    """
    ground_truth = col(ground_truth_col) if ground_truth_col else lit("")
    eligible = pages.select(
        sanitize_text(col("html")).alias("html"), ground_truth.alias("answer")
    )
    eligible = eligible.where(
        col("answer").isNotNull() & octet_length("html").between(1, MAX_PAGE_BYTES)
    )
    # Find the hash cutoff first, so that tasks don't each send their top pages only for most to be discarded.
    html_hash = xxhash64("html")
    sample_hashes = [
        row[0]
        for row in eligible.select(html_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .take(max_pages)
    ]
    sample = sorted(
        eligible.where(html_hash <= max(sample_hashes, default=None))
        .groupBy("html")
        .agg(F.min("answer"))
        .collect()
    )

    parsed_pages = [extract_leaf_blocks(html) for html, _ in sample]
    labelled_pages = [
        (
            blocks,
            (
                _labels_from_ground_truth(blocks, ground_truth)
                if ground_truth_col
                else _labels_from_markup(blocks)
            ),
        )
        for blocks, (_, ground_truth) in zip(parsed_pages, sample)
    ]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()[:8]
    ]
    for html, ground_truth in generate_synthetic_pages(words, layouts):
        blocks = extract_leaf_blocks(html)
        labelled_pages.append((blocks, _labels_from_ground_truth(blocks, ground_truth)))

    blocks, labels = zip(
        *((blocks, labels) for blocks, labels in labelled_pages if any(labels))
    )
    features = np.split(
        extract_block_features(blocks), np.cumsum([len(page) for page in blocks])
    )
    return fit(
        [(x, np.array(y, np.float32)) for x, y in zip(features, labels)], HIDDEN, EPOCHS
    )


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a `text` column with the main content blocks of `html` in page order, one per line. A <br> ends a block.

    Each row is processed independently and without truncation, including duplicates and rows with a null id. Pages
    that are null, empty or have no main content yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Empty input produces an empty result.
    """
    text = map_texts(
        col("html"), lambda: partial(main_texts, labeller), "string", _CHUNK_BYTES
    )
    return pages.withColumn("text", text)


def main_texts(labeller: BiLstm, htmls: pa.Array) -> pa.Array:
    pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
    lengths = np.array([len(blocks) for blocks in pages])
    predictions = np.split(
        labeller.predict(extract_block_features(pages), lengths) >= 0.5,
        np.cumsum(lengths),
    )
    texts = [
        "\n".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(pages, predictions)
    ]
    return pa.array(texts, pa.string())


def extract_block_features(pages: Iterable[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block: path flags, hashed words, length, structural features and a bias term."""
    blocks, structural_features = [], []
    for page in pages:
        max_container_chars = max(
            (block.container.characters for block in page), default=1
        )
        for prev_block, block in zip([None, *page], page):
            blocks.append(block)
            same_container = (
                prev_block is not None and prev_block.container is block.container
            )
            size_ratio = block.container.characters / max_container_chars
            is_sentence = block.text[-1] in ".!?"
            structural_features.append(
                (
                    block.closed,
                    block.opened,
                    block.link_share,
                    is_sentence,
                    same_container,
                    size_ratio,
                    1,
                )
            )
    structural_features = np.array(structural_features, np.float32).reshape(-1, 7)
    structural_features[:, :2] = np.log1p(structural_features[:, :2])

    flags = np.array([(block.path, block.near) for block in blocks], np.int64).reshape(
        -1, 2, 1
    )
    path_features = (flags >> np.arange(len(BLOCK_FLAGS)) & 1).reshape(
        -1, 2 * len(BLOCK_FLAGS)
    )

    words = TokenizedTexts(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    buckets = words.hashes().view(np.int64) % _WORD_BUCKETS
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, words.counts) + buckets
    )
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    word_counts = words.counts[:, None]
    return np.hstack(
        [
            path_features,
            bag_of_words / (word_counts + 4),
            np.log1p(word_counts) / 3,
            structural_features,
        ],
        dtype=np.float32,
    )


def _labels_from_ground_truth(blocks: Sequence[Block], ground_truth: str) -> list[bool]:
    lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
    return [block.text in lines for block in blocks]


def _labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    page_wide_flags = reduce(and_, (block.path for block in blocks), -1)

    def is_main(block: Block) -> bool:
        in_header = block.near & BLOCK_FLAGS["header"] and not block.near & (
            BLOCK_FLAGS["headline"] | BLOCK_FLAGS["heading"]
        )
        is_boilerplate = block.path & ~page_wide_flags & _BOILERPLATE_MASK or in_header
        return bool(block.path & BLOCK_FLAGS["article"]) and not is_boilerplate

    return [is_main(block) for block in blocks]
