"""Queries that run each corpus operator on a full table in a corpus directory, replacing large outputs with hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    trim,
)

from tallyhouse.llm import bpe, models
from tallyhouse.llm.corpus import get_coalesce_partition_count, collapse_whitespace
from tallyhouse.llm.exact_dedup import find_duplicate_groups, text_digest
from tallyhouse.llm.extraction import extract_main_text, train_labeller
from tallyhouse.llm.jaccard import find_near_duplicate_groups
from tallyhouse.llm.models import load_corpus_table
from tallyhouse.llm.packing import SEQUENCE_LENGTH
from tallyhouse.llm.secret_scan import find_secrets
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.substrings import WINDOW_WORDS, remove_duplicate_substrings
from tallyhouse.llm.top_k import quantize, top_inner_products
from tallyhouse.llm.toxicity import MAX_EXAMPLES, TOXICITY_THRESHOLD, score_toxicity


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every candidate credential in the documents and whether the random forest classifies it as a secret."""
    docs = load_corpus_table(spark, corpus_dir, "documents")
    return find_secrets(docs, models.train_secret_classifier(docs))


def toxicity_scores(
    spark: SparkSession, corpus_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's spam, insult and toxicity probabilities, and whether it is flagged as toxic."""
    classifier_chain = models.train_toxicity_model(spark, corpus_dir, max_examples)
    scored_df = score_toxicity(
        load_corpus_table(spark, corpus_dir, "documents"), classifier_chain
    )
    probabilities = [
        col("toxicity")[name].alias(f"p_{name}") for name in classifier_chain.links
    ]
    return scored_df.select(
        "doc_id",
        (col("toxicity.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        *probabilities,
    )


def near_copy_components(
    spark: SparkSession, corpus_dir: str, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, corpus_dir, "documents"), words, threshold
    ).drop("class_id")


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` neighbours by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = quantize(load_corpus_table(spark, corpus_dir, "embeddings"))
    return top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def shuffled_shards(
    spark: SparkSession, corpus_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle. Shard row counts differ by at most one."""
    sharded_df = shuffle_into_shards(
        load_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        shards,
        seed,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    pieces = models.pack_for_training(
        load_corpus_table(spark, corpus_dir, "documents"), tokenizer_dir, capacity
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = load_corpus_table(spark, corpus_dir, "pages")
    extracted_df = extract_main_text(pages, train_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def exact_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each document, return the canonical document and the size of its exact-duplicate group."""
    digest = text_digest(col("text")).alias("text_sha256")
    return find_duplicate_groups(
        load_corpus_table(spark, corpus_dir, "documents"), carry=[digest]
    )


def byte_bpe_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        models.resolve_tokenizer_path(models.BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    docs = load_corpus_table(spark, corpus_dir, "documents")
    encoded_df = docs.coalesce(get_coalesce_partition_count(docs)).select(
        "doc_id", bpe.encode(col("text"), vocabulary).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(
    spark: SparkSession, corpus_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's number of words removed as repeats of earlier passages, and a hash of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        load_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        window,
    )
    remaining_text = trim(collapse_whitespace(col("text")))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )
