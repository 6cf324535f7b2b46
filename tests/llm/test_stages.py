from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm.corpus import settle
from tallyhouse.llm.stages import resume_stages, run_stages
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows

ROWS = [(0, "a"), (1, "b"), (2, "c"), (3, None), (3, None), (None, "d")]


class StubPipeline:
    """Three stub stages that each drop one ID, materialize the result, and record the call and intermediate files."""

    def __init__(self):
        self.calls = []
        self.files = []
        self.failing = None
        self.all = [(f"drop_{doc_id}", self._dropping(doc_id)) for doc_id in range(3)]

    def _dropping(self, doc_id):
        def stage(spark, docs_df, corpus_dir):
            filtered_df = settle(docs_df.where(f"NOT doc_id <=> {doc_id}"))
            self.calls.append(doc_id)
            self.files += [
                Path(urlparse(file).path) for file in filtered_df.inputFiles()
            ]
            return (
                filtered_df.where("raise_error('stopped') IS NULL")
                if doc_id == self.failing
                else filtered_df
            )

        return stage


def test_run_stages_cleans_up_intermediate_files(spark):
    pipeline = StubPipeline()
    source_df = settle(documents(spark, ROWS))
    intermediate_files = []

    def record_input_files(spark, docs_df, corpus_dir):
        intermediate_files.extend(
            Path(urlparse(file).path) for file in docs_df.inputFiles()
        )
        return docs_df

    assert_same_rows(
        run_stages(source_df, [*pipeline.all, ("note_input", record_input_files)], ""),
        ROWS[3:],
    )
    assert (
        intermediate_files
        and pipeline.files
        and not any(file.exists() for file in intermediate_files + pipeline.files)
    )
    assert_same_rows(source_df, ROWS)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    pipeline = StubPipeline()
    pipeline.failing = 1
    with pytest.raises(PySparkException, match="stopped"):
        resume_stages(
            with_conflicting_columns(documents(spark, ROWS)),
            pipeline.all,
            "",
            str(tmp_path),
        )
    pipeline.failing = None
    reordered_df = with_conflicting_columns(documents(spark, ROWS[::-1], partitions=2))
    assert_same_rows(
        resume_stages(reordered_df, pipeline.all, "", str(tmp_path)).select(
            "doc_id", "text"
        ),
        ROWS[3:],
    )
    assert pipeline.calls == [0, 1, 1, 2]


def test_changed_input_invalidates_checkpoints(spark, tmp_path):
    pipeline = StubPipeline()
    for rows, labels in (
        (ROWS, []),
        ([*ROWS[:-1], (None, "e")], []),
        (ROWS, [(1, "a")]),
        ([], []),
    ):
        result_df = resume_stages(
            documents(spark, rows),
            pipeline.all[:1],
            "",
            str(tmp_path),
            [documents(spark, labels)],
        )
        assert_same_rows(result_df, rows[1:])
    assert pipeline.calls == [0] * 4
