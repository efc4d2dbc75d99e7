import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm.arrays import iter_blocks
from spendloom.llm.samples import SampleLimits, held_out, aggregate_labels, sample_texts
from spendloom.llm.words import hash_slices, split_words
from tests.llm.corpus import documents, generate_prose


def test_hash_slices_matches_xxh64_across_lengths():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    starts = np.tile([0, 3, 120], 81)
    ends = starts + np.repeat(np.arange(81), 3)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\x0b\x1c ", max_size=8), min_size=2, max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(texts).slice(1))
    actual = [words[a:b].to_pylist() for a, b in zip(offsets, offsets[1:])]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts[1:]]


def test_iter_blocks_does_not_split_rows():
    blocks = iter_blocks(pa.array(["aa", "b", "", "cccccc", "d"]), 3)
    assert [block.to_pylist() for block in blocks] == [
        ["aa", "b", ""],
        ["cccccc"],
        ["d"],
    ]


def test_holds_out_about_20_percent_of_ids(spark):
    assert 170 < spark.range(1000).filter(held_out("id")).count() < 230


def test_sample_respects_limits_and_drops_near_duplicates(spark):
    base_text = generate_prose(0, 300)
    rows = [(i, f"{base_text} ending{i % 7}") for i in range(40)]
    rows += [(i, generate_prose(i)) for i in range(40, 80)] + [
        (41, generate_prose(41)),
        (90, None),
        (None, generate_prose(9)),
    ]
    docs_df = documents(spark, rows)

    def collect_sample(df, limits, labels=None):
        return sorted(
            row.text
            for row in sample_texts(df, limits, "doc_id", "text", labels).collect()
        )

    full_sample = collect_sample(docs_df, SampleLimits(1000, 10**6))
    assert (
        len(full_sample) == 41
        and sum(text.startswith(base_text) for text in full_sample) == 1
    )
    limited_sample = collect_sample(docs_df, SampleLimits(30, 5000))
    assert 0 < sum(map(len, limited_sample)) <= 5000
    assert limited_sample == collect_sample(
        docs_df.repartition(5), SampleLimits(30, 5000)
    )
    labels_df = spark.createDataFrame(
        [(45, 1), (46, None), (47, 7), (None, 0)], "doc_id long, y int"
    )
    assert collect_sample(
        docs_df, SampleLimits(9, 10**6), aggregate_labels(labels_df, "doc_id", "y")
    ) == [generate_prose(45)]
