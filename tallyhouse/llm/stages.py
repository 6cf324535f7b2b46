"""Run corpus pipeline stages sequentially, with each stage reading the previous stage's Parquet output."""

import logging
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tallyhouse.llm.corpus import settle, repartition_if_small, materialize_to
from tallyhouse.runtime import folders
from tallyhouse.runtime.scratch import ScratchGroup

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


def run_stages(
    docs_df: DataFrame, stages: Sequence[Stage], corpus_dir: str
) -> DataFrame:
    """Run the stages in order and return the final output, materialized in the shared scratch directory.

    Once a stage's output is materialized, its temporary files and the previous stage's output are deleted. The
    directory therefore holds at most two versions of the corpus, regardless of the number of stages.
    """
    previous_scratch = ScratchGroup()
    for _, stage in stages:
        with ScratchGroup() as stage_scratch:
            output_df = stage(
                docs_df.sparkSession,
                repartition_if_small(docs_df, "doc_id"),
                corpus_dir,
            )
        with ScratchGroup() as output_scratch:
            docs_df = settle(output_df)
        stage_scratch.release()
        previous_scratch.release()
        previous_scratch = output_scratch
    return docs_df


def resume_stages(
    docs_df: DataFrame,
    stages: Sequence[Stage],
    corpus_dir: str,
    work_dir: str,
    also_read: Sequence[DataFrame] = (),
) -> DataFrame:
    """Like `run_stages`, but checkpoint each stage's output in `work_dir` and skip stages that already completed.

    A checkpoint is keyed by the stage names up to that point and by checksums of `docs_df` and the additional inputs
    in `also_read`, so changed input never reuses stale results. Code changes require a new `work_dir`. Checkpoints
    are never overwritten or deleted: each attempt writes to its own directory.
    """
    spark = docs_df.sparkSession
    lineage = [_checksum(df) for df in (docs_df, *also_read)]
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage.append(name)
        stage_dir = f"{work_dir.rstrip('/')}/{stage_number}-{name}-{sha256(repr(lineage).encode()).hexdigest()[:16]}"
        attempt_paths = (
            f"{stage_dir}/{attempt}"
            for attempt in folders.list_subfolders(spark, stage_dir)
        )
        output_path = next(
            (
                path
                for path in attempt_paths
                if folders.exists(spark, f"{path}/_SUCCESS")
            ),
            None,
        )
        if not output_path:
            output_path = f"{stage_dir}/{uuid.uuid4().hex}"
            with ScratchGroup() as stage_scratch:
                materialize_to(
                    stage(spark, repartition_if_small(docs_df, "doc_id"), corpus_dir),
                    output_path,
                )
            stage_scratch.release()
        docs_df = spark.read.parquet(output_path)
        _log.info("%s: %d rows in %s", name, docs_df.count(), output_path)
    return docs_df


def _checksum(df: DataFrame) -> str:
    """Return a checksum of the schema and all values that is independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{df.schema.simpleString()} {row_count} {hash_sum}"
