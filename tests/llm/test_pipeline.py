import sentencepiece

import corpus_pipeline
from spendloom.llm import queries
from spendloom.llm.simhash import near_duplicate_groups
from spendloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_edge_case_rows, documents


def test_each_stage_produces_expected_output_with_edge_case_rows(
    spark, tiny_data, tmp_path
):
    sample_rows = (
        queries.read_table(spark, tiny_data, "documents").drop("n_chars").collect()
    )
    edge_case_rows = [
        (doc_id and -doc_id, text) for doc_id, text in make_edge_case_rows()[1:]
    ]
    docs = documents(
        spark, [*sample_rows, sample_rows[5], (-99, None), *edge_case_rows]
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], tiny_data).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, lang_filtered_df, quality_filtered_df, deduped_df, mixed_df, tokenized_df = (
        results
    )

    for input_df, output_df in zip(results, results[1:-1]):
        assert output_df.columns == docs.columns
        assert output_df.drop("lang").subtract(input_df.drop("lang")).isEmpty()
        assert output_df.filter("doc_id >= 0").subtract(input_df).isEmpty()
    assert lang_filtered_df.filter("lang IS NULL").isEmpty()
    assert lang_filtered_df.filter("doc_id IN (-99, -1, -2, -5)").isEmpty()
    assert lang_filtered_df.filter("doc_id >= 0").count() > 0.98 * len(sample_rows)
    labels_df = queries.read_table(spark, tiny_data, "labels")
    retained_labels_df = labels_df.join(quality_filtered_df, "doc_id", "left_semi")
    assert retained_labels_df.filter("quality = 0").count() <= 1
    assert retained_labels_df.count() > 0.95 * labels_df.filter("quality = 1").count()
    assert (
        deduped_df.count()
        == near_duplicate_groups(quality_filtered_df)
        .select("component_id")
        .distinct()
        .count()
    )
    word_counts = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (deduped_df, mixed_df)
    ]
    assert 1.45 < word_counts[1] / word_counts[0] < 1.55
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    decoded_texts = [
        tokenizer.decode(row.ids) for row in tokenized_df.filter("lossless").collect()
    ]
    assert sorted(decoded_texts) == sorted(
        row.text for row in mixed_df.collect() if "▁" not in row.text
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).drop(*CONFLICTING_COLUMN_NAMES).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_language_filter_keeps_documents_with_letters_when_corpus_is_unlabeled(spark):
    docs = documents(spark, [(1, "some words"), (2, "12 + 30"), (3, None)])
    [row] = corpus_pipeline.keep_clear_language(spark, docs, "").collect()
    assert (row.doc_id, row.lang) == (1, None)
