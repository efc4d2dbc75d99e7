import math
from bisect import bisect

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spendloom.llm import attention, passages, queries
from spendloom.llm.passages import PASSAGE_WORDS, extract_passage_features
from spendloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose


def generate_low_quality_text(
    seed: int, passages_before: int, passages_after: int
) -> str:
    """Generate synthetic text with one noisy, all-caps passage between clean passages."""
    noisy_passage = generate_prose(seed, PASSAGE_WORDS).upper().replace(" ", "!!! ")
    prefix = generate_prose(seed + 1, passages_before * PASSAGE_WORDS)
    return f"{prefix} {noisy_passage} {generate_prose(seed + 2, passages_after * PASSAGE_WORDS)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_prose(i, 30 + 9 * i)
                if i % 2
                else generate_low_quality_text(7000 + 3 * i, i % 5, i % 3)
            ),
        )
        for i in range(90)
    ]
    label_rows = [(i, i % 2) for i in range(90)] + [
        (1, 1),
        (None, 0),
        (100, None),
        (101, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    return fit_quality_model(
        documents(spark, [*rows, rows[0], (100, "x"), (101, None)]), labels_df
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, 4, 3, rng)
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        probs = attention.forward(weights | overrides, instances, offsets).probability
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in attention.gradient(weights, instances, offsets, labels).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        loss_diff = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_diff / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [
        "same same",
        "same",
        "",
        generate_prose(1, 2 * PASSAGE_WORDS + 1),
        generate_prose(1, 50),
    ]
    batch_features, offsets = extract_passage_features(pa.array(texts))
    assert np.diff(offsets).tolist() == [1, 1, 0, 3, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features(pa.array([t]))[0] for t in texts]),
    )


def reference_passage_features(text: str) -> list[list[float]]:
    """Compute the features of each passage in a single text directly from its words."""

    def class_frequencies(classes: list[int], n_classes: int) -> list[float]:
        return [classes.count(n) / len(classes) for n in range(n_classes)]

    def classify_byte(byte: int) -> int:
        return [
            *(chr(byte) in members for members in passages._CHAR_CLASSES),
            True,
        ].index(True)

    words = text.encode().split()
    trigrams = [
        tuple(words[n - 2 : n + 1]) if n >= 2 else word for n, word in enumerate(words)
    ]
    n_passages = math.ceil(len(words) / PASSAGE_WORDS)
    rows = []
    for passage_idx in range(n_passages):
        start, end = (
            n * len(words) // n_passages for n in (passage_idx, passage_idx + 1)
        )
        passage_words, positions = words[start:end], range(start, end)
        repeat_flags = [
            [
                words[n] in words[n - 1 : n],
                words[n] in words[start:n],
                trigrams[n] in trigrams[:n],
            ]
            for n in positions
        ]
        rows.append(
            class_frequencies(
                [classify_byte(byte) for byte in b"".join(passage_words)], 8
            )
            + class_frequencies(
                [bisect([3, 4, 6, 9, 13, 20], len(word)) for word in passage_words], 7
            )
            + [*np.mean(repeat_flags, axis=0), len(passage_words) / PASSAGE_WORDS]
            + list(
                np.sqrt(
                    class_frequencies(
                        [xxhash.xxh64_intdigest(w, 42) % 128 for w in passage_words],
                        128,
                    )
                )
            )
        )
    return rows


def reference_quality_score(model, text: str) -> float:
    weights = model.weights
    total_attention = 0
    pooled = 0
    for features in reference_passage_features(text):
        scaled = (features - model.centre) / model.spread
        encoded = np.maximum(scaled @ weights["encoder"] + weights["encoder_bias"], 0)
        gated = np.tanh(encoded @ weights["content"]) / (
            1 + np.exp(-encoded @ weights["gate"])
        )
        attention_weight = math.exp(gated @ weights["attention"])
        total_attention = total_attention + attention_weight
        pooled = pooled + attention_weight * encoded
    logit = (
        pooled / total_attention @ weights["classifier"] + weights["classifier_bias"][0]
    )
    return 1 / (1 + math.exp(-logit))


def test_batch_scores_match_per_text_reference(model):
    texts = [generate_prose(n, 1 + 23 * n, "bb") for n in range(12)] + [
        generate_low_quality_text(n, n, 1) for n in range(4)
    ]
    texts.append("ha ha ha ha 42 #1 " * 40)
    features = [row for text in texts for row in reference_passage_features(text)]
    assert extract_passage_features(pa.array(texts))[0] == pytest.approx(
        np.array(features)
    )
    expected = [reference_quality_score(model, text) for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        expected, abs=1e-8
    )


def test_attention_detects_low_quality_passage_at_end_of_long_text(model):
    texts = pa.array(
        [generate_low_quality_text(500, 19, 0), generate_prose(501, 20 * PASSAGE_WORDS)]
    )
    (bad_score, good_score), attention_weights, _ = model.read(texts)
    assert bad_score < 0.3 and good_score > 0.7
    assert attention_weights[:20].argmax() == 19 and attention_weights[
        :20
    ].sum() == pytest.approx(1)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    actual = score_quality(docs_df, model).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert len({row.score for row in actual if row.doc_id == 50}) == 1
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in actual
    )
    assert score_quality(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_predicts_class_prior_when_a_class_is_missing(spark, marks, expected):
    docs_df = documents(spark, [(i, generate_prose(i)) for i, _ in marks])
    model = fit_quality_model(
        docs_df, spark.createDataFrame(marks, "doc_id long, quality int")
    )
    assert model.scores(pa.array(["some words", ""])).to_pylist() == [expected, 0]


def test_held_out_accuracy(spark, small_data):
    labels_df = queries.read_table(spark, small_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, small_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    hits_df = held_out_df.selectExpr("quality", "int(quality = predicted) AS hit")
    recall_df = hits_df.groupBy("quality").avg("hit")
    assert [row[1] > 0.9 for row in recall_df.collect()] == [True, True]
