"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return the
columns of `documents`. Null and empty texts are non-toxic, count as duplicates of each other, and are packed as a
single end-of-text token. Exact deduplication collapses rows that share an id into one document, and rows with a null
id are never treated as duplicates. Texts are never truncated, extra columns pass through to the packing stage, and
empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///packed
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tallyhouse.llm import models
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.stages import resume_stages, run_stages
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.datasets import discover_dataset


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, models.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and update `n_chars` where the text changed. No rows are dropped."""
    masked_df = docs.select(
        struct("*").alias("row"),
        redact_secrets(models.train_secret_classifier(docs)).alias("text"),
    )
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, returning one row per chunk with its token ids."""
    return models.pack_for_training(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage and read by the next."""
    return run_stages(discover_dataset(spark, sf_dir, "documents"), STAGES, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work_dir` so an interrupted run resumes after its last completed stage."""
    docs, labels = (
        discover_dataset(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return resume_stages(docs, STAGES, sf_dir, work_dir, also_read=[labels])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's result, so that a stopped run can be taken up again",
    )
    options = parser.parse_args()
    session = build_session()
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if options.work_dir:
        pieces = resume(session, options.corpus_dir, options.work_dir)
    else:
        pieces = run(session, options.corpus_dir)
    pieces.write.parquet(options.output_dir)
