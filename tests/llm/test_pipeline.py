from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import settle
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows_of

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Fake secret for testing. The toxic word "snerk" is also made up.
TOKEN = "3f9a1c07be5d48e2a6c41b90d7f3e85a2c6b01de"


def table(spark, rows):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, len(text or "") or None) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    rng = Random(0)
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]
    texts = [
        (doc_id, generate_text(rng, rng.randint(1, 90)) + " snerk" * toxic)
        for doc_id, _, toxic in labels
    ]
    table(spark, texts).write.parquet(str(directory / "documents.parquet"))
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def test_each_stage_handles_edge_case_rows(spark, corpus_dir):
    base_text = generate_text(Random(1), 200)
    secret_text = f'the token = "{TOKEN}" leaked'
    rows = [
        (1, base_text),
        (1, base_text),
        (2, f"{base_text} snerk"),
        (3, base_text.replace(" ", "\n")),
        (4, f"{base_text} again"),
        (5, secret_text),
    ]
    rows += [
        (6, None),
        (7, ""),
        (None, "no id"),
        (8, generate_text(Random(2), 100_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    input_dtypes = docs_df.dtypes
    ids_by_stage = [
        [1, 1, 3, 4, 5, 6, 7, 8, None],
        [1, 4, 5, 6, 8, None],
        [1, 5, 6, 8, None],
        [1, 5, 6, 8, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        docs_df = settle(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df.select("doc_id"), zip(expected_ids))
    masked = secret_text.replace(TOKEN, "[SECRET]")
    assert_same_rows(
        docs_df.where("doc_id IN (5, 6)").select("text", "n_chars"),
        [(masked, len(masked)), (None, None)],
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert_same_rows(
        pieces_df.where("start = 0").select("doc_id"), zip(ids_by_stage[-1])
    )


def test_run_packs_only_non_toxic_documents(spark, corpus_dir):
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id"),
        [(n,) for n in range(300) if n % 5],
    )


def test_resumable_run_matches_regular_run(spark, corpus_dir, tmp_path):
    expected = rows_of(corpus_pipeline.run(spark, corpus_dir))
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.resume(spark, corpus_dir, str(tmp_path)), expected
        )
    assert len(list(tmp_path.glob("*/*"))) == len(corpus_pipeline.STAGES)


def test_empty_corpus_produces_empty_output(spark, corpus_dir, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(f"{corpus_dir}/labels.parquet")
    assert not rows_of(corpus_pipeline.run(spark, str(tmp_path)))
