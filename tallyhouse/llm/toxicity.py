"""Multi-label toxicity classification with a classifier chain of logistic regression models.

Each model takes the text's cues (selected word and prefix features that indicate a category), three style features,
and the predicted probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so downstream models weight them by how well they generalize to unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import column
from tallyhouse.llm.corpus import select_doc_texts, settle
from tallyhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    map_texts,
    mix64,
)
from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EXAMPLES = 30_000
NUM_FOLDS = 3
TOXICITY_THRESHOLD = 0.5

# Byte lengths of the word prefixes used as features, so that inflected forms share a feature.
_STEM_BYTES = (4, 5, 7)

# Feature selection thresholds: a cue's minimum precision for the category, and its minimum log-likelihood ratio
# against the category's base rate.
_LEAST_PRECISION, _LEAST_EVIDENCE = 0.5, 6.0

_IS_UPPERCASE = bytes(bytes([value]).isupper() for value in range(256))
_IS_SYMBOL = bytes(
    32 < value < 127 and not bytes([value]).isalnum() for value in range(256)
)
_NUM_STYLE_FEATURES = 3
_CHUNK_BYTES = 2 << 20
_STEPS, _STEP_SIZE = 400, 0.4
_CUE_LASSO, _CUE_RIDGE, _RIDGE = 0.1, 0.2, 0.002

# Toxic examples are the minority class, so they are upweighted.
_POSITIVE_WEIGHT = 3


@dataclass(frozen=True)
class Features:
    """Model input: a sparse cue matrix in COO format (`rows`, `cues`, `strengths`) and one `dense` row per text."""

    rows: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray
    dense: np.ndarray

    def with_dense(self, values: np.ndarray) -> "Features":
        return replace(self, dense=np.column_stack([self.dense, values]))


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model for one category in the chain."""

    cue_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def predict(self, texts: Features) -> np.ndarray:
        cue_logits = np.bincount(
            texts.rows,
            self.cue_weights[texts.cues] * texts.strengths,
            minlength=len(texts.dense),
        )
        return 0.5 + 0.5 * np.tanh(
            (cue_logits + texts.dense @ self.dense_weights + self.bias) / 2
        )


@dataclass(frozen=True)
class ClassifierChain:
    """The selected feature hashes (`cues`) and one model per category (`links`), in prediction order."""

    cues: np.ndarray
    links: dict[str, LogisticModel]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        rows, hashes, style = _extract_features(texts)
        cue_indices = (
            pc.index_in(hashes, value_set=pa.array(self.cues)).fill_null(-1).to_numpy()
        )
        pairs, counts = np.unique(
            (rows * len(self.cues) + cue_indices)[cue_indices >= 0], return_counts=True
        )
        rows, cues = np.divmod(pairs, max(len(self.cues), 1))
        features = Features(rows, cues, _sublinear_tf(counts), style)
        for model in self.links.values():
            features = features.with_dense(model.predict(features))
        return pa.StructArray.from_arrays(
            list(features.dense[:, _NUM_STYLE_FEATURES:].T.copy()), list(self.links)
        )


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column] | Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    num_folds: int = NUM_FOLDS,
) -> ClassifierChain:
    """Train a classifier chain on at most `max_examples` labelled documents, sampled by a hash of their id.

    `categories` lists 0/1 columns of `labels` in chain order, or maps names to expressions over those and `text`.
    Examples with a null id or a missing label are skipped. Duplicate labels resolve to 1 if any of them is 1.
    A category with no positive examples, as with an empty table, gets probability 0.

    The number of cues is not capped, so memory and run time grow with the number of (example, cue) pairs.
    """
    if not isinstance(categories, dict):
        categories = {name: column(name) for name in categories}
    examples = _build_training_examples(
        docs, labels, list(categories.values()), max_examples, num_folds
    )
    table = (
        examples.select("doc_id", "fold", "targets", "style")
        .toArrow()
        .sort_by("doc_id")
    )
    fold_ids = table["fold"].to_numpy()
    targets = pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(categories))
    cues, cue_masks = _select_features(examples, fold_ids, targets, num_folds)

    vocab_df = docs.sparkSession.createDataFrame(
        pa.table({"hash": cues, "cue": np.arange(len(cues), dtype=np.int32)})
    )
    matches_df = examples.select("doc_id", inline("features")).join(
        broadcast(vocab_df), "hash"
    )
    grouped_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("cue", "strength"))).alias("own")
    )
    doc_cues = (
        grouped_df.select("doc_id", "own.cue", "own.strength")
        .toArrow()
        .sort_by("doc_id")
    )
    rows = np.searchsorted(table["doc_id"].to_numpy(), doc_cues["doc_id"].to_numpy())
    features = Features(
        np.repeat(rows, pc.list_value_length(doc_cues["cue"]).to_numpy()),
        pc.list_flatten(doc_cues["cue"]).to_numpy(),
        pc.list_flatten(doc_cues["strength"]).to_numpy(),
        pc.list_flatten(table["style"]).to_numpy().reshape(-1, _NUM_STYLE_FEATURES),
    )
    models = {}
    for name, target, masks_by_fold in zip(categories, targets.T, cue_masks):
        models[name] = _fit(
            features, target, fold_ids != num_folds, masks_by_fold[num_folds]
        )
        if len(models) < len(categories):
            oof_predictions = np.zeros(len(target))
            for held_out in range(num_folds):
                model = _fit(
                    features, target, fold_ids != held_out, masks_by_fold[held_out]
                )
                oof_predictions = np.where(
                    fold_ids == held_out, model.predict(features), oof_predictions
                )
            features = features.with_dense(oof_predictions)
    return ClassifierChain(cues, models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add `toxicity`, a struct with the probability of each category.

    Every row is scored independently on its full text, including duplicates and rows with a null id. Null text is
    scored as an empty string, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("toxicity", _predict_probabilities(chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the documents whose probability for `category` is below `threshold`."""
    return docs.where(_predict_probabilities(chain)[category] < threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    schema = ", ".join(f"`{name}` double" for name in chain.links)
    return map_texts(col("text"), lambda: chain.predict, schema, _CHUNK_BYTES)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index and hash of every feature occurrence, and the style features of each text."""
    # Use Arrow's Unicode-aware kernels to replace non-ASCII punctuation with spaces and to lowercase.
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    words = TokenizedTexts(pc.utf8_lower(cleaned), ALPHANUMERIC)
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    hashes = words.hashes()
    rows, features = [word_rows], [hashes]
    for prefix_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > prefix_length)
        rows.append(word_rows[long_words])
        features.append(mix64(words.load(words.starts[long_words], prefix_length)))

    raw = cleaned.cast(pa.large_binary()).to_pylist()
    ratios = [
        [text.translate(table).count(1) / max(len(text), 1) for text in raw]
        for table in (_IS_UPPERCASE, _IS_SYMBOL)
    ]
    repeats = np.bincount(
        word_rows[1:][(hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])],
        minlength=len(texts),
    )
    style = np.column_stack([*ratios, repeats / np.maximum(words.counts, 1)])
    return np.concatenate(rows), np.concatenate(features).view(np.int64), style


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _featurize_texts(texts: pa.Array) -> pa.StructArray:
    rows, hashes, style = _extract_features(texts)
    by_text = np.split(
        hashes[np.argsort(rows, kind="stable")],
        np.cumsum(np.bincount(rows, minlength=len(texts)))[:-1],
    )
    distinct, counts = zip(
        *(np.unique(text_hashes, return_counts=True) for text_hashes in by_text)
    )
    sizes = np.array([len(text_hashes) for text_hashes in distinct])
    fields = [np.concatenate(distinct), _sublinear_tf(np.concatenate(counts))]
    features = to_list_array(
        sizes, pa.StructArray.from_arrays(fields, ["hash", "strength"])
    )
    return pa.StructArray.from_arrays(
        [features, pa.array(style.tolist())], ["features", "style"]
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    targets: list[Column],
    limit: int,
    num_folds: int,
) -> DataFrame:
    texts = select_doc_texts(docs)
    labelled_ids = labels.select("doc_id").distinct().join(texts, "doc_id", "semi")
    sampled_ids = settle(
        labelled_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts, labels = (
        df.join(broadcast(sampled_ids), "doc_id", "semi")
        for df in (texts, labels.drop("text"))
    )
    grouped = texts.join(labels, "doc_id").groupBy("doc_id")
    flags = array(*[F.max((target.cast("int") > 0).cast("int")) for target in targets])
    complete_df = grouped.agg(
        F.min("text").alias("text"), flags.alias("targets")
    ).where(~exists("targets", isnull))
    schema = (
        "features array<struct<hash: bigint, strength: double>>, style array<double>"
    )
    featurized_df = complete_df.withColumn(
        "text", map_texts(col("text"), lambda: _featurize_texts, schema, _CHUNK_BYTES)
    )
    fold = pmod(xxhash64("doc_id", lit("fold")), lit(num_folds))
    return settle(
        featurized_df.select("doc_id", "targets", fold.alias("fold"), "text.*")
    )


def _select_features(
    examples: DataFrame, fold_ids: np.ndarray, targets: np.ndarray, num_folds: int
) -> tuple[np.ndarray, ...]:
    """Return the selected feature hashes and a mask per category and held-out fold (index `num_folds`: no holdout)."""
    categories = range(targets.shape[1])
    predicates = {"all": "true"} | {
        f"yes{category}": f"targets[{category}] = 1" for category in categories
    }
    count_exprs = [
        f"count_if(fold = {n} AND {predicate}) AS {name}_{n}"
        for name, predicate in predicates.items()
        for n in range(num_folds)
    ]
    occurrences = examples.select(
        "fold", "targets", explode("features.hash").alias("hash")
    )
    counts = occurrences.groupBy("hash").agg(*map(expr, count_exprs))

    def log_likelihood_ratio(category: int, held_out: int) -> Column:
        train_folds = [fold for fold in range(num_folds) if fold != held_out]
        train_targets = targets[fold_ids != held_out, category]
        total, positives = (
            f"({' + '.join(f'{name}_{fold}' for fold in train_folds)})"
            for name in ("all", f"yes{category}")
        )
        base_rate = (train_targets.sum() + 0.5) / (len(train_targets) + 1)
        outcomes = (positives, base_rate), (f"({total} - {positives})", 1 - base_rate)
        terms = [
            f"{count} * ln(greatest({count}, 1) / ({total} * {prior}D))"
            for count, prior in outcomes
        ]
        return expr(
            f"if({positives} > {total} * {max(base_rate, _LEAST_PRECISION)}D, {' + '.join(terms)}, 0D)"
        )

    scores = array(
        *[
            log_likelihood_ratio(category, held_out)
            for category in categories
            for held_out in range(num_folds + 1)
        ]
    )
    scored_df = counts.select("hash", scores.alias("evidence")).withColumn(
        "best", array_max("evidence")
    )
    selected = scored_df.where(col("best") >= _LEAST_EVIDENCE).toArrow()
    selected = selected.sort_by([("best", "descending"), ("hash", "ascending")])
    scores_by_model = (
        pc.list_flatten(selected["evidence"])
        .to_numpy()
        .reshape(-1, len(categories), num_folds + 1)
    )
    return (
        selected["hash"].to_numpy(),
        scores_by_model.transpose(1, 2, 0) >= _LEAST_EVIDENCE,
    )


def _fit(
    features: Features, target: np.ndarray, train_mask: np.ndarray, cue_mask: np.ndarray
) -> LogisticModel:
    """Fit a logistic regression with projected Adam on the examples in `train_mask` and the cues in `cue_mask`.

    Cue weights are constrained to be non-negative, and an L1 penalty removes redundant cues. Benign words therefore
    have zero weight: padding cannot mask abuse, and length alone does not raise the score.
    """
    n_cues = len(cue_mask)
    weights = np.zeros(n_cues + features.dense.shape[1] + 1)
    if not target[train_mask].any():
        return LogisticModel(weights[:n_cues], weights[n_cues:-1], -np.inf)
    entry_mask = train_mask[features.rows] & cue_mask[features.cues]
    features = Features(
        features.rows[entry_mask],
        features.cues[entry_mask],
        features.strengths[entry_mask],
        features.dense,
    )
    sample_weights = np.where(target, _POSITIVE_WEIGHT, 1) * train_mask
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(_STEPS):
        errors = (
            LogisticModel(weights[:n_cues], weights[n_cues:-1], weights[-1]).predict(
                features
            )
            - target
        ) * sample_weights
        cue_gradient = np.bincount(
            features.cues, errors[features.rows] * features.strengths, minlength=n_cues
        )
        cue_gradient = cue_gradient + _CUE_LASSO + _CUE_RIDGE * weights[:n_cues]
        gradient = (
            np.concatenate([cue_gradient, errors @ features.dense, [errors.sum()]])
            + _RIDGE * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights[:n_cues] = np.maximum(weights[:n_cues], 0)
    return LogisticModel(weights[:n_cues], weights[n_cues:-1], weights[-1])
