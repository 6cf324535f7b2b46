from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import toxicity
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_classifier_chain
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows_of

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    # The abusive words are made up for the test.
    rng, docs, labels = Random(0), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.1
        is_threat = rng.random() < 0.1
        abusive_words = [rng.choice(["blorgish", "blorgy", "snerk"])] * is_insult + [
            "zapyou"
        ] * is_threat
        docs.append(
            (
                doc_id,
                " ".join(
                    [generate_text(rng, rng.randint(0, 300), 300), *abusive_words]
                ),
            )
        )
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        (901, None, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*docs, docs[0], (None, "snerk"), (901, None)])
    )
    return train_classifier_chain(
        docs,
        with_conflicting_columns(
            make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
        ),
        CATEGORIES,
    )


def test_accuracy_on_held_out_documents(spark, sample_root, tmp_path):
    labels = spark.read.parquet(f"{sample_root}/sf0.1/labels.parquet")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_root}/sf0.1/documents.parquet"
    )
    held_out_df = labels.where("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth", "quality = 1 AS is_prose"
    )
    scored_df = toxicity_scores(spark, str(tmp_path)).join(held_out_df, "doc_id")
    is_toxic, is_prose, predicted = np.array(
        rows_of(scored_df.select("truth", "is_prose", "toxic"))
    ).T
    assert (
        predicted[is_toxic & is_prose].mean() > 0.95
        and predicted[~is_toxic].mean() < 0.005
    )
    # Overall recall is lower: some low-quality documents are labelled toxic but no longer contain an abusive word.
    assert predicted[is_toxic].mean() > 0.9


def test_distinguishes_categories(spark, chain):
    docs = documents(
        spark, enumerate(["w1 w2", "w1 “Snerk”!", "w1 zapyou", "w1 blorged zapyou"])
    )
    predictions_df = score_toxicity(docs, chain).select(
        "doc_id", *[col("toxicity")[name] > 0.5 for name in CATEGORIES]
    )
    assert_same_rows(
        predictions_df,
        [
            (0, False, False, False),
            (1, True, False, True),
            (2, False, True, True),
            (3, True, True, True),
        ],
    )
    assert (chain.links["toxic"].dense_weights[-2:] > 1).all()


@pytest.mark.parametrize("spam_words, spam_docs", [(9000, 20), (4000, 260)])
def test_large_spam_vocabulary_does_not_displace_cue_words(
    spark, spam_words, spam_docs
):
    # The spam and the abusive word are made up for the test.
    spam = " ".join(f"{number:04}" for number in range(spam_words))
    texts = [spam] * spam_docs + ["w1 snrk"] * 8 + ["w1 w2"] * 300
    labels = [
        (doc_id, int(text == spam), int("snrk" in text))
        for doc_id, text in enumerate(texts)
    ]
    labels = make_df(spark, "doc_id bigint, spam int, toxic int", labels)
    chain = train_classifier_chain(
        documents(spark, enumerate(texts)), labels, ["spam", "toxic"]
    )
    assert_same_rows(
        drop_toxic(documents(spark, [(1, "w1 snrk"), (2, "w1 w2")]), chain).select(
            "doc_id"
        ),
        [(2,)],
    )
    assert len(chain.cues) == spam_words + 1


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    # Stub model that memorizes its training labels and predicts zero for unseen examples.
    class MemorizingModel:
        def __init__(self, features, target, train_mask, allowed_features):
            self.dense = features.dense
            self.predict = lambda _: target * train_mask

    monkeypatch.setattr(toxicity, "_fit", MemorizingModel)
    docs = documents(spark, [(n, "w") for n in range(30)])
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1, 1, 1) for n in range(30)])
    upstream_predictions = (
        train_classifier_chain(docs, labels, CATEGORIES, max_examples=20)
        .links["toxic"]
        .dense[:, -2:]
    )
    assert upstream_predictions.shape == (20, 2) and not upstream_predictions.any()


def test_handles_edge_case_rows(spark, chain):
    long_text = generate_text(Random(1), 300_000, 300)
    rows = [
        (1, None),
        (2, ""),
        (3, "w1"),
        (3, "w1"),
        (None, "w2"),
        (None, "w2 snerk"),
        (4, long_text),
        (5, f"{long_text} snerk"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        drop_toxic(docs, chain).select("doc_id", "toxicity"),
        [(n, "toxicity") for n in (1, 2, 3, 3, None, 4)],
    )
    assert score_toxicity(docs, chain).columns == docs.columns
    assert not rows_of(drop_toxic(documents(spark, []), chain))


def test_empty_training_set_yields_zero_scores(spark):
    untrained_chain = train_classifier_chain(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, []), CATEGORIES
    )
    assert_same_rows(
        score_toxicity(documents(spark, [(1, "snerk")]), untrained_chain).select(
            "toxicity.*"
        ),
        [(0.0, 0.0, 0.0)],
    )
