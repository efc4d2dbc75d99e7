import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.label_model import fit_label_model
from spendloom.llm.terms import mine_terms
from spendloom.llm.toxicity import fit_toxicity_model, score_toxicity
from spendloom.llm.voters import LabelingFunctions
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose

# The toxic text in these tests is synthetic: known insults, plus invented ones not in any lexicon.
KNOWN_INSULTS = ["idiot", "moron", "loser", "scum", "pathetic", "disgusting"]
INVENTED_INSULTS = ["zorgak", "zorgul", "zorgim", "blorf"]


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return f"{generate_prose(seed)} {' '.join(random.Random(seed).sample(insults, 3))}"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.02, 0.05, 0.1, 0.03, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, bool)
    )
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[vote].mean() for vote in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    two_weak_votes_prob, one_strong_vote_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 0, 0, 0, 0]])
    )
    assert two_weak_votes_prob < 0.1 < one_strong_vote_prob


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_fns = LabelingFunctions().with_mined(["zorg*", "blorf"])
    texts = [
        "Oh, SHUT UP, you are an «idiot»!",
        "zorgak... Blorf",
        "scumble blorfs trashcan",
        "",
    ]
    votes = labeling_fns.unpack(labeling_fns.vote(pa.array(texts)).to_numpy())
    assert [set(np.array(labeling_fns.names)[row]) for row in votes] == [
        {"silences", "mocks_wits", "dense_terms"},
        {"mined_words_1", "mined_stems_1", "several_terms", "dense_terms"},
        {"no_terms"},
        {"no_terms"},
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model without labels, on data where invented insults always co-occur with known ones."""
    rows = [(i, generate_prose(i)) for i in range(200)]
    rows += [
        (
            i,
            f"{generate_toxic_text(i, KNOWN_INSULTS)} {INVENTED_INSULTS[i % 4]} {INVENTED_INSULTS[i % 3]}",
        )
        for i in range(200, 260)
    ]
    return fit_toxicity_model(documents(spark, rows + make_edge_case_rows()))


def test_classifier_learns_terms_not_covered_by_labeling_functions(model):
    texts = [
        generate_prose(900),
        generate_toxic_text(900, INVENTED_INSULTS),
        generate_toxic_text(901, KNOWN_INSULTS),
        generate_toxic_text(902, ["vile", "jerk", "filth"]),
    ]
    clean_score, invented_score, known_score, unseen_score = model.scores(
        pa.array(texts)
    ).to_pylist()
    assert "blorf" in model.terms and "blorf" not in model.voters.terms
    assert (
        clean_score < 0.1
        and invented_score > 2 * clean_score
        and known_score > 0.5
        and unseen_score > 0.5
    )


def test_long_text_is_flagged_for_multiple_insults_but_not_single_term(model):
    long_text = generate_prose(903, 20_000)
    texts = [f"{long_text} idiot moron loser scum", f"{long_text} trash", long_text]
    toxic_score, single_term_score, clean_score = model.scores(
        pa.array(texts)
    ).to_pylist()
    assert toxic_score > 0.5 > single_term_score > clean_score


def test_flags_threats_and_obfuscated_profanity_but_not_literal_usage(model):
    benign_text = (
        f"{generate_prose(904, 4000)} trash, garbage, soil creep and a fish parasite"
    )
    texts = ["I will kill you. You should die.", "This is sh!t, f*ck it.", benign_text]
    assert [score >= 0.5 for score in model.scores(pa.array(texts)).to_pylist()] == [
        1,
        1,
        0,
    ]
    votes = model.voters.unpack(model.voters.vote(pa.array(texts[:1])).to_numpy())
    assert list(np.array(model.voters.names)[votes[0]]) == ["threatens"]


def reference_toxicity_score(model, text):
    """Score a single text of ASCII words using the classifier's documented formula."""
    weights = model.weights["terms"]
    n_terms = len(model.terms)
    words = re.findall("[a-z]+", text.lower())
    pattern_matches = [
        re.search(p, text, re.IGNORECASE) for p in model.voters.patterns.values()
    ]
    logit = 1.0 if any(pattern_matches) else model.weights["bias"][0]
    logit += sum(
        weight
        for weight, match in zip(weights[n_terms + 2 :], pattern_matches)
        if match
    )
    n_distinct_insults = 0
    for word, count in Counter(words).items():
        forms = {word, *(f"{word[:n]}*" for n in range(3, min(len(word), 7) + 1))}
        term_weights = [
            weights[n] for n, term in enumerate(model.terms) if term in forms
        ]
        lexicon_matches = forms & set(model.voters.terms)
        normalized_tf = (1 + math.log(count)) * math.sqrt(100 / (len(words) + 20))
        logit += normalized_tf * (
            np.mean(term_weights or [0]) + weights[n_terms] * bool(lexicon_matches)
        )
        n_distinct_insults += bool(lexicon_matches - set(model.voters.literal_terms))
    return 1 / (
        1 + math.exp(-logit - weights[n_terms + 1] * min(n_distinct_insults, 4))
    )


def test_batch_scores_match_per_text_reference(model):
    rng = random.Random(5)
    phrases = [*KNOWN_INSULTS, *INVENTED_INSULTS, "Idiots!", "trash", "shut up", "f*ck"]
    texts = [
        " ".join([generate_prose(n, 9 * n), *rng.choices(phrases, k=n % 9)])
        for n in range(60)
    ]
    expected = [reference_toxicity_score(model, text) for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_mines_lexicons_from_labels_without_near_duplicate_bias(spark):
    duplicated_text = f"{generate_toxic_text(1, INVENTED_INSULTS)} harmless rarity"
    rows = [(i, generate_prose(i)) for i in range(100)]
    rows += [(i, generate_toxic_text(i, INVENTED_INSULTS)) for i in range(100, 130)]
    rows += [(i, f"{duplicated_text} {i}") for i in range(130, 200)]
    label_rows = [(i, int(i >= 100)) for i in range(200)] + [(None, 1), (5, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    texts = [
        generate_toxic_text(900, INVENTED_INSULTS),
        f"{generate_prose(901)} harmless rarity",
        f"{generate_prose(902, 3000)}{' blorf zorgak' * 30}",
    ]
    scores = model.scores(pa.array(texts)).to_pylist()
    assert [score >= 0.5 for score in scores] == [True, False, True]


def test_mine_terms_rejects_stem_whose_precision_comes_from_one_word(spark):
    rows = [
        (
            f"{generate_toxic_text(i, INVENTED_INSULTS)} worthless{' work' * (i < 2)}",
            1.0,
        )
        for i in range(60)
    ]
    rows += [
        (f"{generate_prose(i)}{' work' * (i < 110)}", 0.0) for i in range(100, 400)
    ]
    sample_df = spark.createDataFrame(rows, "text string, label double")
    terms = mine_terms(sample_df, min_evidence=5, min_precision=0.75, max_terms=100)
    assert set(terms) == {*INVENTED_INSULTS, "worthless", "zor*", "zorg*"}


def test_scores_edge_case_rows(spark, model):
    actual = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in actual)
    assert actual[0].score == actual[1].score


def test_model_fitted_on_empty_table_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(empty_df, model).count() == 0
    assert max(model.scores(pa.array(["", "idiot"])).to_pylist()) < 0.5


def test_held_out_accuracy(spark, small_data):
    labels_df = queries.read_table(spark, small_data, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, small_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.8
