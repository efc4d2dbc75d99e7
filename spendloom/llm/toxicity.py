"""A toxicity classifier trained with weak supervision.

Labeling functions (lexicons and regex patterns) vote on every document. A generative label model
estimates their accuracies and correlations from the votes and produces posterior labels. A linear
classifier is trained on those labels, so it also learns terms that no labeling function covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    owners,
)
from spendloom.llm.label_model import LabelModel, fit_label_model
from spendloom.llm.learning import Weights, minimize_with_adam, sigmoid
from spendloom.llm.runtime import block_udf, sanitized_text
from spendloom.llm.samples import SampleLimits, aggregate_labels, sample_texts
from spendloom.llm.terms import find_terms, mine_terms
from spendloom.llm.voters import LabelingFunctions
from spendloom.operators.common.joins import lookup
from spendloom.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5

# Features shared by all lexicon words: density and variety (the number of distinct words).
_NUM_SHARED_FEATURES = 2
# Very long texts match many words by chance, so the variety feature is capped at this value.
_VARIETY_SATURATION = 4
# Log odds used in place of the bias for texts that match a pattern. Pattern matches are too rare
# to learn from in some corpora; where there is enough data, the pattern weights adjust this prior.
_PATTERN_LOG_ODDS = 1.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity classifier.

    Attributes:
        sample: Size limits for both the labeled sample used to mine lexicons and the sample with
            posterior labels used to train the classifier. Votes are counted over all rows.
        min_evidence, voter_precision, feature_precision: Thresholds for adding a term to a mined
            lexicon or to the classifier's vocabulary; see `mine_terms`.
        max_terms: Maximum number of terms kept by each mining pass.
    """

    sample: SampleLimits = SampleLimits(documents=12_000, text_bytes=48 * 2**20)
    min_evidence: float = 5.0
    voter_precision: float = 0.75
    feature_precision: float = 0.65
    max_terms: int = 5000
    steps: int = 400
    learning_rate: float = 0.2
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it.

    There is one weight per entry in `terms`, which lists the lexicon terms first. Two more weights
    are shared by all lexicon terms, so a lexicon word contributes even if it was unseen in training.
    One is for the density of lexicon words, and the other for the number of distinct ones regardless
    of text length, excluding words with a harmless literal meaning. The per-pattern weights are last.
    """

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _build_sparse_features(self.terms, self.voters, texts)
        return pa.array(
            _predict_probabilities(self.weights, len(self.terms), *features)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    voters: LabelingFunctions = LabelingFunctions(),
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model from the votes on all documents and any available `labels` (1 or 0).

    Labels are optional. They anchor the label model and are used to mine additional lexicons, which
    covers languages that have no predefined lexicon. Rows with a null id or label are treated as
    unlabeled. Empty input produces a model that flags only pattern matches as toxic.
    """
    spark = docs.sparkSession
    gold_labels = None if labels is None else aggregate_labels(labels, key, label)
    if gold_labels is not None:
        labeled_sample = sample_texts(docs, config.sample, key, text, gold_labels)
        voters = voters.with_mined(
            _mine_lexicon(labeled_sample, config.voter_precision, config)
        )
    label_model = _fit_label_model_to_votes(docs, gold_labels, key, text, voters)

    posterior_udf = block_udf(
        spark, partial(_predict_posteriors, voters, label_model), "double"
    )
    sample = sample_texts(docs, config.sample, key, text)
    sample = materialize(sample.withColumn("label", posterior_udf("text")))
    terms = list(
        dict.fromkeys(
            voters.terms + _mine_lexicon(sample, config.feature_precision, config)
        )
    )
    features_udf = block_udf(
        spark,
        partial(_build_feature_lists, terms, voters),
        "columns array<bigint>, values array<double>",
    )
    rows = sample.select(
        "draw", "label", features_udf("text").alias("features")
    ).toArrow()
    examples = _build_training_examples(
        rows.sort_by("draw").flatten(), range(len(voters.terms), len(terms))
    )
    weights = _fit_logistic_regression(
        *examples, len(terms), len(voters.patterns), config
    )
    return ToxicityModel(voters, label_model, terms, weights)


def _mine_lexicon(
    sample: DataFrame, min_precision: float, config: ToxicityTrainingConfig
) -> list[str]:
    return mine_terms(sample, config.min_evidence, min_precision, config.max_terms)


def _fit_label_model_to_votes(
    docs: DataFrame,
    gold_labels: DataFrame | None,
    key: str,
    text: str,
    voters: LabelingFunctions,
) -> LabelModel:
    """Fit the label model on the counts of each vote combination.

    Only these counts are collected to the driver; `MAX_LABELING_FUNCTIONS` bounds their number.
    """
    vote_udf = block_udf(docs.sparkSession, voters.vote, "bigint")
    votes = docs.select(
        F.col(key).alias("id"), vote_udf(sanitized_text(text)).alias("votes")
    )
    if gold_labels is None:
        votes = votes.withColumn("label", F.lit(None).cast("double"))
    else:
        votes = lookup(votes, gold_labels.filter("label IN (0, 1)"), ["id"])
    vote_counts = votes.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    vote_matrix = voters.unpack(vote_counts["votes"].to_numpy())
    counts = vote_counts["count"].to_numpy()
    labels = vote_counts["label"].to_numpy()
    return fit_label_model(vote_matrix, counts, labels, voters.says_toxic)


def _predict_posteriors(
    voters: LabelingFunctions, label_model: LabelModel, texts: pa.Array
) -> pa.Array:
    return pa.array(label_model.posterior(voters.unpack(voters.vote(texts).to_numpy())))


def _build_sparse_features(
    terms: list[str], voters: LabelingFunctions, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in CSR form as (columns, values, offsets).

    A word's match strength is split evenly among the terms it matches.
    """
    matches = find_terms(texts, terms)
    is_match = matches.terms >= 0
    in_lexicon = is_match & (matches.terms < len(voters.terms))
    is_literal = np.append(np.isin(terms, voters.literal_terms), False)[matches.terms]
    is_abusive = (in_lexicon & ~is_literal).any(axis=1)
    shared_mask = np.column_stack([in_lexicon.any(axis=1), is_abusive])
    shared_columns = np.where(
        shared_mask, len(terms) + np.arange(_NUM_SHARED_FEATURES), -1
    )
    columns = np.column_stack([matches.terms, shared_columns])
    n_distinct = np.bincount(matches.text, is_abusive)[matches.text]
    variety = _VARIETY_SATURATION / np.maximum(n_distinct, _VARIETY_SATURATION)
    term_values = (
        matches.strength[:, None] * is_match / is_match.sum(axis=1, keepdims=True)
    )
    values = np.column_stack([term_values, matches.strength, variety])
    match_idx, slot_idx = np.nonzero(columns >= 0)

    pattern_idx, pattern_rows = np.nonzero(voters.pattern_matches(texts))
    rows = np.concatenate([matches.text[match_idx], pattern_rows])
    columns = np.concatenate(
        [columns[match_idx, slot_idx], len(terms) + _NUM_SHARED_FEATURES + pattern_idx]
    )
    values = np.concatenate([values[match_idx, slot_idx], np.ones(len(pattern_idx))])
    order = np.argsort(rows, kind="stable")
    return (
        columns[order],
        values[order],
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _build_feature_lists(
    terms: list[str], voters: LabelingFunctions, texts: pa.Array
) -> pa.Array:
    columns, values, offsets = _build_sparse_features(terms, voters, texts)
    fields = [build_list_array(columns, offsets), build_list_array(values, offsets)]
    return pa.StructArray.from_arrays(fields, ["columns", "values"])


def _has_pattern(n_terms: int, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        np.diff(lengths_to_offsets(columns >= n_terms + _NUM_SHARED_FEATURES)[offsets])
        > 0
    )


def _predict_probabilities(
    weights: Weights,
    n_terms: int,
    columns: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    weighted_sums = np.bincount(
        owners(offsets), weights["terms"][columns] * values, len(offsets) - 1
    )
    intercepts = np.where(
        _has_pattern(n_terms, columns, offsets), _PATTERN_LOG_ODDS, weights["bias"]
    )
    return sigmoid(intercepts + weighted_sums)


def _build_training_examples(
    rows: pa.Table, new_terms: range
) -> tuple[np.ndarray, ...]:
    """Return the sparse features and targets for training.

    Each text containing terms outside the lexicons is added a second time with only those terms.
    Otherwise the lexicon terms would explain every label and the model would not generalize beyond
    them. An empty text is appended as a known negative example.
    """
    columns, offsets = flatten_lists(rows["features.columns"].combine_chunks())
    values, _ = flatten_lists(rows["features.values"].combine_chunks())
    targets = rows["label"].to_numpy()
    is_new = (columns >= new_terms.start) & (columns < new_terms.stop)
    augmented_rows, n_new = np.unique_counts(owners(offsets)[is_new])
    return (
        np.concatenate([columns, columns[is_new]]),
        np.concatenate([values, values[is_new]]),
        lengths_to_offsets(np.concatenate([np.diff(offsets), n_new, [0]])),
        np.concatenate([targets, targets[augmented_rows], [0]]),
    )


def _fit_logistic_regression(
    columns: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    n_terms: int,
    n_patterns: int,
    config: ToxicityTrainingConfig,
) -> Weights:
    """Fit an L2-regularized logistic regression on soft labels."""
    row_idx = owners(offsets)
    n_columns = n_terms + _NUM_SHARED_FEATURES + n_patterns
    uses_bias = ~_has_pattern(n_terms, columns, offsets)

    def compute_gradient(weights: Weights) -> Weights:
        errors = (
            _predict_probabilities(weights, n_terms, columns, values, offsets) - targets
        )
        term_gradient = np.bincount(columns, errors[row_idx] * values, n_columns)
        return {
            "terms": term_gradient + config.penalty * weights["terms"],
            "bias": errors[uses_bias].sum(keepdims=True),
        }

    initial_weights = {"terms": np.zeros(n_columns), "bias": np.zeros(1)}
    return minimize_with_adam(
        initial_weights, compute_gradient, config.steps, config.learning_rate
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add the columns `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

    Texts are scored in full. A null or empty text gets the same score as any text with no known
    terms, and identical texts get identical scores. All rows are kept, and existing columns with
    these names are overwritten. No shuffle is required.
    """
    score = block_udf(docs.sparkSession, model.scores, "double")(sanitized_text(text))
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
