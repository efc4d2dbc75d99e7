import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import queries
from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.merges import SEGMENT_LENGTH, MergeTable
from spendloom.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from spendloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def expected_ids(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("aaetht  ▁\n=-.é中𓀀<s>", max_size=60), min_size=1
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    model, library, texts
):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(library, text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(
    rows=st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 35, 198, 172, 259, 272, 28705])
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, rows):
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_encodes_words_across_segment_boundaries(model, library):
    unspaced_text = generate_prose(3, 4000).replace(" ", "")
    texts = [unspaced_text[:n] for n in (*range(4 * SEGMENT_LENGTH), 20_000)]
    texts += [" " * 5000 + "x", "=" * 1001, "中𓀀" * 400]
    assert model.encode(pa.array(texts)).to_pylist() == [
        expected_ids(library, t) for t in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    runs=st.lists(
        st.tuples(st.text("aeth=-.0é中", min_size=1, max_size=5), st.integers(1, 90))
    )
)
def test_segmenting_long_word_preserves_token_ids(model, library, runs):
    word = "".join(pattern * count for pattern, count in runs)
    assert model.encode(pa.array([word])).to_pylist() == [expected_ids(library, word)]


LONG_WORDS = {
    "unspaced prose": generate_prose(4, 30_000, "bb").replace(" ", ""),
    "Chinese": "中文没有空格，也没有大小写。" * 3000,
    "dashes": "x" + "-" * 200_001,
    "spaces": " " * 200_003 + "x",
    "a syllable": "q" + "ana" * 70_000,
    "rulers": "".join(f"{'=' * (300 + n)}x{'-' * n}" for n in range(200)),
}


@pytest.mark.parametrize("kind", LONG_WORDS)
def test_long_word_merge_has_bounded_passes_and_segment_length(
    model, library, monkeypatch, kind
):
    max_lengths = []
    original_merge = MergeTable._merge_in_rounds

    def merge_spy(table, symbols, positions, lengths, result):
        max_lengths.append(lengths.max())
        original_merge(table, symbols, positions, lengths, result)

    monkeypatch.setattr(MergeTable, "_merge_in_rounds", merge_spy)
    word = LONG_WORDS[kind]
    assert model.encode(pa.array([word])).to_pylist() == [expected_ids(library, word)]
    assert max(max_lengths) <= 4 * SEGMENT_LENGTH and len(max_lengths) <= 60


def reference_bpe_merge(word, merges, ranks):
    while candidates := [
        (ranks[merges[p]], idx, p)
        for idx, p in enumerate(pairwise(word))
        if p in merges
    ]:
        _, idx, pair = min(candidates)
        word = [*word[:idx], merges[pair], *word[idx + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(40))
def test_merge_handles_tied_and_unordered_ranks_and_pieces_longer_than_segment(seed):
    rng = random.Random(seed)
    merges = {(rng.randrange(n), rng.randrange(n)): n for n in range(3, 24)}
    merges |= {
        (piece_id, piece_id): merged_id
        for piece_id, merged_id in pairwise([0, *range(24, 31)])
    }
    ranks = np.array([rng.randrange(12) for _ in range(31)])

    def generate_run():
        return rng.choices(range(3), k=rng.randint(1, 3)) * rng.randint(1, 200)

    words = [generate_run() + generate_run() + generate_run() for _ in range(3)]
    offsets = lengths_to_offsets(np.array([len(word) for word in words]))
    actual, offsets = MergeTable(merges, ranks).merge(np.concatenate(words), offsets)
    expected = [reference_bpe_merge(word, merges, ranks) for word in words]
    assert [actual[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_edge_case_rows_round_trip(spark, model, library):
    docs_df = documents(spark, make_edge_case_rows())
    actual = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert row.ids == expected_ids(library, row.text)
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).count() == 0
    empty_ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [row.decoded for row in decode_pieces(empty_ids_df, model).collect()] == [
        "",
        "",
    ]


def test_piece_round_trips_digests_match_sentencepiece(spark, tiny_data, library):
    actual = {
        row[0]: row[1:] for row in queries.piece_round_trips(spark, tiny_data).collect()
    }
    for doc in queries.read_table(spark, tiny_data, "documents").collect():
        ids = expected_ids(library, doc.text)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        assert actual[doc.doc_id] == (
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in payloads),
        )
