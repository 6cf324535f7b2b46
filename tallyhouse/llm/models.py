"""Classifiers and tokenizer vocabularies used by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import repartition_if_small
from tallyhouse.llm.packing import SEQUENCE_LENGTH, pack_documents
from tallyhouse.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from tallyhouse.llm.secret_scan import SqlRandomForest, get_common_words, train_forest
from tallyhouse.llm.toxicity import (
    MAX_EXAMPLES,
    ClassifierChain,
    train_classifier_chain,
)
from tallyhouse.sources.datasets import discover_dataset

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# English insults, used only to derive the insult label for documents that are already labelled toxic.
_INSULT_WORDS = "bastard buffoon clown cretin dumb fool idiot imbecile jerk loser moron scum stupid".split()

_ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}


def load_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Load a corpus table, repartitioning it if it is small so that expensive per-row work runs in parallel."""
    return repartition_if_small(
        discover_dataset(spark, corpus_dir, table_name), _ID_COLUMNS[table_name]
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str, max_examples: int = MAX_EXAMPLES
) -> ClassifierChain:
    """Train a spam, insult and toxic classifier chain on the `labels` table. Low-quality documents count as spam."""
    is_toxic = col("toxic") == 1
    categories = {
        "spam": col("quality").eqNullSafe(0),
        "insult": is_toxic
        & col("text").rlike(rf"(?i)\b(?:{'|'.join(_INSULT_WORDS)})s?\b"),
        "toxic": is_toxic,
    }
    docs, labels = (
        discover_dataset(spark, corpus_dir, table_name)
        for table_name in ("documents", "labels")
    )
    return train_classifier_chain(docs, labels, categories, max_examples)


def train_secret_classifier(docs: DataFrame) -> SqlRandomForest:
    """Train a random forest on synthetic findings, using the common words in `docs` as its dictionary."""
    common_words = get_common_words(docs)
    return train_forest(
        generate_synthetic_findings(docs.sparkSession, common_words),
        [*common_words, *CODE_WORDS],
    )


def pack_for_training(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, sequence_length, by_word=True
    )
