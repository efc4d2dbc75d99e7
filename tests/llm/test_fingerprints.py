import pyarrow as pa
import pytest
import xxhash

from spendloom.llm.fingerprints import (
    ChunkingConfig,
    fingerprint_to_hex,
    containment,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_prose,
)

GEAR_TABLE = [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)]


def reference_chunks(text: str, config: ChunkingConfig) -> list[bytes]:
    """Split text into content-defined chunks using a byte-by-byte Gear rolling hash."""
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in text.encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        level = (
            config.normalization
            if len(chunk) >= config.normal
            else -config.normalization
        )
        is_boundary = len(chunk) >= config.minimum and rolling_hash < round(
            2**16 / config.normal * 2**level
        )
        if is_boundary or len(chunk) == config.maximum:
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return [*chunks, bytes(chunk)] if chunk else chunks


def reference_fingerprint_entries(
    text: str | None, config: ChunkingConfig = ChunkingConfig()
) -> set[int]:
    return {
        xxhash.xxh64_intdigest(c, 42) >> 16 << 16 | len(c)
        for c in reference_chunks(text or "", config)
    }


@pytest.mark.parametrize(
    "sizes",
    [ChunkingConfig(), ChunkingConfig(64, 256, 300, 2), ChunkingConfig(16, 16, 16, 0)],
)
def test_batch_chunking_matches_per_text_reference(sizes):
    texts = [generate_prose(i, i * i) for i in range(40)] + [
        text or "" for text in EDGE_CASE_TEXTS[:-1]
    ]
    actual = sizes.fingerprints(pa.array(texts)).to_pylist()
    assert [{entry % 2**64 for entry in row} for row in actual] == [
        reference_fingerprint_entries(t, sizes) for t in texts
    ]
    assert all(row == sorted(set(row)) for row in actual)


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    actual = (
        with_fingerprint(docs)
        .select("text", fingerprint_to_hex("fingerprint"))
        .collect()
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        {int(entry, 16) for entry in hex_entries.split()}
        == reference_fingerprint_entries(text)
        for text, hex_entries in actual
    )
    assert with_fingerprint(docs.limit(0)).count() == 0


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_prose(1, 900)
    other_text = generate_prose(2, 900)
    pairs = [
        (text, text),
        (text, f"{other_text} {text} and more"),
        (f"{text} {other_text}", text),
        (text, other_text),
        (None, ""),
        ("", text),
        (text, None),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "a"), "b", "b")
    identical, contained, half_overlap, disjoint, *empty_scores = (
        row[0] for row in df.select(containment("a", "b")).collect()
    )
    assert (
        identical == 1
        and contained > 0.93
        and 0.45 < half_overlap < 0.55
        and disjoint == 0
        and empty_scores == [1, 0, 0]
    )
    combined_entries = reference_fingerprint_entries(f"{text} {other_text}")
    text_entries = reference_fingerprint_entries(text)
    assert half_overlap == sum(
        e & 0xFFFF for e in combined_entries & text_entries
    ) / sum(e & 0xFFFF for e in combined_entries)


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        ChunkingConfig(minimum=4)
