import pickle
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from spendloom.llm import queries
from spendloom.llm.token_store import OrcLayout, read_token_store, write_token_store
from spendloom.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=1)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def expected_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


FRAGMENTS = st.sampled_from([*"aΣ'1. \n\x0b\x1c ́İ", "'s", "<|endoftext|>", "THE"])
FRAGMENTS |= st.from_regex("[A-Z<=][\u0300-\u0338]", fullmatch=True)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        expected_ids(library, t) for t in texts
    ]


@pytest.mark.parametrize("beside", [[], ["<|endoftext|>"]])
def test_uppercase_letters_do_not_compose_with_combining_marks(
    encoder, library, beside
):
    texts = ["J\u030cermuk", "T\u0308", "H\u0331olon", "W\u030a", "Y\u030a", *beside]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        expected_ids(library, t) for t in texts
    ]


def test_whitespace_preserving_tokenizer_receives_unsplit_texts():
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["a  b\n\n c ", ""]
    actual = (
        DocumentEncoder(tokenizer_path, end_id=1).encode(pa.array(texts)).to_pylist()
    )
    assert actual == [
        expected_ids(Tokenizer.from_file(tokenizer_path), text) for text in texts
    ]


def test_specials_as_text_is_preserved_after_pickling():
    text_encoder = DocumentEncoder(
        resolve_tokenizer_path(queries.WORD_TOKENIZER), 49407, specials_as_text=True
    )
    [ids] = (
        pickle.loads(pickle.dumps(text_encoder))
        .encode(pa.array(["a <|endoftext|> b"]))
        .to_pylist()
    )
    assert ids.count(49407) == 1


def test_edge_case_rows_round_trip_with_contiguous_offsets(
    spark, tmp_path, encoder, library
):
    rows = make_edge_case_rows()
    write_token_store(documents(spark, rows), str(tmp_path), encoder)
    actual = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert sorted(row.ids for row in actual) == sorted(
        expected_ids(library, t) for _, t in rows
    )
    expected_starts = np.cumsum([0, *(len(row.ids) for row in actual[:-1])])
    assert [row.start for row in actual] == expected_starts.tolist()


def test_empty_input_writes_empty_store(spark, tmp_path, encoder):
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_orc_files_are_sorted_striped_and_support_data_skipping(
    spark, tmp_path, encoder, set_conf
):
    set_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    docs_df = documents(
        spark, [(2 * i, generate_prose(i, 30)) for i in reversed(range(6000))]
    )
    layout = OrcLayout(
        stripe_bytes=2**14, rows_per_index_entry=1000, bloom_false_positives=1e-6
    )
    write_token_store(docs_df, str(tmp_path), encoder, layout)
    files = [orc.ORCFile(file) for file in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert len(files) == 2 and all(file.nstripes > 1 for file in files)
    doc_ids = [i for file in files for i in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert doc_ids == list(range(0, 12_000, 2))

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can prune it.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0
    stored_df = read_token_store(spark, str(tmp_path))
    [last_row] = stored_df.filter("doc_id = 11998").collect()
    assert (
        last_row.start + last_row.n_tokens
        == stored_df.groupBy().sum("n_tokens").first()[0]
    )
    set_conf({"spark.sql.files.maxPartitionBytes": "32k"})
    partition_ids_df = (
        spark.read.orc(str(tmp_path / "tokens"))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > len(files)


def test_stored_tokens_checksums_match_reference_tokenizer(spark, tiny_data, library):
    expected, start = [], 0
    for doc in (
        queries.read_table(spark, tiny_data, "documents").orderBy("doc_id").collect()
    ):
        ids = expected_ids(library, doc.text)
        expected.append(
            (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, tiny_data).collect()))
        == expected
    )


def test_hot_key_duplicates_are_split_across_files(spark, tmp_path, encoder, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(0, 2400, 1, 24).selectExpr(
        "if(id % 4 = 0, id, 7) AS doc_id", "'a' AS text"
    )
    write_token_store(docs_df, str(tmp_path), encoder)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.start for row in stored_rows] == list(range(0, 4800, 2))
    assert [row.doc_id for row in stored_rows] == sorted(
        row.doc_id for row in docs_df.collect()
    )
    assert max(orc.ORCFile(file).nrows for file in tmp_path.glob("tokens/*.orc")) < 800
