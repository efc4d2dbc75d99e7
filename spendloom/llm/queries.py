"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label). Labels of held-out
documents (see `held_out`) are excluded from training, so they can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import (
    language,
    mixing,
    quality,
    search,
    simhash,
    token_store,
    toxicity,
)
from spendloom.llm.hard_negatives import mine_hard_negatives
from spendloom.llm.lexical_search import rank_documents
from spendloom.llm.line_dedup import build_line_index, drop_common_lines
from spendloom.llm.runtime import block_udf, prepare_session
from spendloom.llm.samples import held_out
from spendloom.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from spendloom.llm.tokenizing import (
    DocumentEncoder,
    ids_crc32,
    ids_sha256,
    resolve_tokenizer_path,
)
from spendloom.llm.vectors import quantize
from spendloom.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
ANCHOR_ID_STRIDE = 100
MINING_SCALE = 256
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# DuckDB equivalent of `top_inner_products`, using brute-force search.
TOP_INNER_PRODUCTS_SQL = f"""
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.components, c.components)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

# DuckDB equivalent of `benchmark_matches`, using a join on all terms.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS n
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * (
               1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms))
           ))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""

# DuckDB equivalent of `without_common_lines`, comparing line text directly.
WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
       sha256(ifnull(string_agg(line, chr(10) ORDER BY place)
                     FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by quantised inner product, for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = quantize(embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0))
    return search.top_k(
        search.build_index(quantize(embeddings)), queries, NUM_NEIGHBOURS
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded_df, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        block_udf(spark, ids_sha256, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "token-store")
    encoder = DocumentEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, encoder
    )
    checksum_udf = block_udf(spark, ids_crc32, "bigint")
    stored_df = token_store.read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language, its margin over the second best, and a low-margin flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan_df = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), MIX_CONFIG, mixing.word_count()
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by lexical search score."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items)


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives per 100th labelled embedding, each with its five hardest negatives."""
    quantized_df = quantize(embeddings, MINING_SCALE, label="label")
    return mine_hard_negatives(
        quantized_df, quantized_df.filter(F.col("id") % ANCHOR_ID_STRIDE == 0)
    )


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines; return each document's total and dropped line counts and text digest."""
    docs = read_table(spark, data_dir, "documents")
    cleaned_df = drop_common_lines(docs, build_line_index(docs))
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
