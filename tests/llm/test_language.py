import re

import pyarrow as pa
import pytest

from spendloom.llm import language, queries
from spendloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.corpus import SYLLABLES, make_edge_case_rows, documents, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_prose(i, 80, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    ignored_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (None, generate_prose(5), None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows + ignored_rows))


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rows = [
        (n, generate_prose(n + 99, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (3, 40, 5000)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert sorted(model.dictionaries) == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_prose(1, 1000, 'aa')} {generate_prose(2, 4000, 'bb')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def reference_language_prediction(model, text):
    """Return the predicted language and margin for one text, compressing all of it in each pass."""
    content = f" {' '.join(re.findall(r'[^ .]+', text.lower()))} ".encode()
    chunks = [
        content[offset : offset + 4096] for offset in range(0, len(content), 4096)
    ]
    for param_sets, padding in (
        (language._FAST_COMPRESSION_PARAMS, b""),
        (language._THOROUGH_COMPRESSION_PARAMS, bytes(64)),
    ):
        compressed_sizes = {
            lang: sum(
                len(
                    language._build_compressor(dictionary, **params).compress(
                        chunk + padding
                    )
                )
                for params in param_sets
                for chunk in chunks
            )
            for lang, dictionary in model.dictionaries.items()
        }
        best, second, *_ = sorted(compressed_sizes, key=compressed_sizes.get)
        if (margin := 1 - compressed_sizes[best] / compressed_sizes[second]) >= 0.1:
            break
    return best, margin


def test_batch_with_low_margins_matches_per_text_reference(model):
    texts = [
        f"{generate_prose(n, 40 * n, 'aa')} {generate_prose(n, 500, 'cc')}"
        for n in range(25)
    ]
    predictions = [
        tuple(row.values())[:2] for row in model.identify(pa.array(texts)).to_pylist()
    ]
    assert predictions == [reference_language_prediction(model, text) for text in texts]
    assert min(margin for _, margin in predictions) < 0.1


def test_tie_predicts_first_language_and_is_rejected(spark, model):
    tied_model = LanguageModel(
        dict.fromkeys(["first", "second"], model.dictionaries["aa"])
    )
    row = identify_languages(
        documents(spark, [(1, generate_prose(1))]), tied_model
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("first", 0, True)


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, make_edge_case_rows())
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else row.lang_pred == "und" and row.rejected
        )
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.exceptAll(docs).isEmpty()
    assert filtered_df.count() == sum(not row.rejected for row in predictions)


def test_fills_null_language_in_single_udf_pass(spark, model):
    docs = documents(
        spark,
        [(1, generate_prose(1, 50, "bb")), (2, generate_prose(2, 50, "bb"), "stated")],
    )
    filtered_df = filter_identified_languages(docs, model, fill="lang")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(row.lang for row in filtered_df.collect()) == ["bb", "stated"]


def test_handles_empty_training_and_inference_input(spark, model):
    empty_df = documents(spark, [])
    row = identify_languages(
        documents(spark, [(1, "word")]), fit_language_model(empty_df)
    ).first()
    assert (row.lang_pred, row.rejected) == ("und", True)
    assert identify_languages(empty_df, model).count() == 0


def test_held_out_accuracy(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    held_out_df = (
        queries.languages(spark, small_data).filter("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
