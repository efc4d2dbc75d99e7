"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a folder with `documents.parquet` and `labels.parquet`. Each stage processes the full
output of the previous one, and all but the last preserve their input columns, whatever their
names. Every stage reads texts of any length without truncation, and returns no rows for an empty
table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import language, mixing, quality, simhash
from spendloom.llm.queries import (
    PIECE_MODEL,
    MIX_CONFIG,
    read_table,
    read_training_labels,
)
from spendloom.llm.samples import held_out
from spendloom.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from spendloom.llm.tokenizing import resolve_tokenizer_path
from spendloom.session import build_session
from spendloom.sources.scratch import materialize_as_parquet, temporary_folder


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose language is not identified by a clear margin.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and a null `lang`
    is filled with the detected language. If there is no training data for any language, all
    documents that contain a letter are returned unchanged.
    """
    model = language.fit_language_model(docs.filter(~held_out()))
    if not model.dictionaries:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_identified_languages(docs, model, fill="lang")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects.

    A null text is scored as empty, a null id is unlabelled, and identical texts get the same score.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Duplicate rows collapse to one, null ids sort first, and null and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    A null source counts as its own source, a null text has no words, and duplicate rows are sampled
    independently.
    """
    return mixing.mix_sources(docs, MIX_CONFIG)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they decode back to the exact text.

    All rows are kept, including duplicates. A null or empty text has only the BOS and EOS ids.
    """
    model = SentencePieceModel(resolve_tokenizer_path(PIECE_MODEL))
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.expr("decoded = ifnull(text, '')").alias("lossless"),
    )


STAGES = [
    ("language_id", keep_clear_language),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared folder.

    Intermediate results are deleted; only the final one is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in upstream_stages:
            docs = materialize_as_parquet(
                stage(spark, docs, sf_dir), f"{temp_dir}/{name}"
            )
        return materialize_as_parquet(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
