"""Build posting lists for a set of query terms, locally within each partition.

Each task splits its documents into shards. A shard has one row per term, listing the shard-local
indices of the documents that contain it, plus a document table row under `DOCUMENT_TABLE_TERM` with
the id and length of each document. No text is shuffled, and the size of a posting list is bounded
regardless of how common its term is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    iter_blocks,
    flatten_strings,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)
from spendloom.llm.runtime import BLOCK_SIZE, prepare_session
from spendloom.llm.words import hash_slices, split_words

INDEX_SCHEMA = (
    "shard bigint, term string, n_documents bigint, n_occurrences bigint, "
    "documents binary, counts binary"
)
DOCUMENT_TABLE_TERM = ""
PLACE = np.dtype("<u2")
COUNT = np.dtype("<i4")
ID = np.dtype("<i8")
MAX_SHARD_DOCUMENTS = 2**16

_MAX_SHARD_POSTINGS = 2**22
_FILTER_BITS = 2**24
# Lowercase ASCII letters and preserve digits and non-ASCII bytes. All other bytes are delimiters.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ")
    for b in range(256)
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of terms and the term offsets of each text.

    A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    """
    data, offsets = flatten_strings(texts)
    return split_words(
        build_string_array(data.tobytes().translate(_CASE_FOLD_TABLE), offsets)
    )


def term_lists(texts: pa.Array) -> pa.Array:
    """Return the list of terms in each text."""
    return build_list_array(*split_terms(texts))


@dataclass(frozen=True)
class TermFilter:
    """A fixed-size, single-hash Bloom filter of query terms. False positives are possible."""

    words: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> TermFilter:
        nonzero_words = (
            terms.selectExpr(f"int(pmod(xxhash64(term), {_FILTER_BITS})) AS bit")
            .groupBy(F.expr("bit DIV 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
            .toArrow()
        )
        words = np.zeros(_FILTER_BITS // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def admits(self, terms: pa.Array) -> np.ndarray:
        data, offsets = flatten_strings(terms)
        positions = hash_slices(data, offsets[:-1], offsets[1:]) % _FILTER_BITS
        return (self.words[positions // 64] >> positions % 64 & 1).astype(bool)


def build_postings(
    docs: DataFrame, term_filter: TermFilter, docs_per_shard: int
) -> DataFrame:
    """Build `INDEX_SCHEMA` rows from non-null (id, text) rows.

    Materialize the result before reading it more than once. In a document table row, `n_documents`
    is the number of documents in the shard with at least one term, and `n_occurrences` is their
    total term count.
    """
    if not 1 <= docs_per_shard <= MAX_SHARD_DOCUMENTS:
        raise ValueError(f"A shard holds from 1 to {MAX_SHARD_DOCUMENTS} documents")
    broadcast_filter = prepare_session(docs.sparkSession).sparkContext.broadcast(
        term_filter
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ShardBuilder(TaskContext.get().partitionId() << 32)
        for ids, texts in _iter_text_blocks(batches, docs_per_shard):
            if (
                shard.size + len(ids) > docs_per_shard
                or shard.n_postings > _MAX_SHARD_POSTINGS
            ):
                yield from shard.rows()
                shard = _ShardBuilder(shard.number + 1)
            shard.add(ids, texts, broadcast_filter.value)
        if shard.size:
            yield from shard.rows()

    return docs.mapInArrow(index_partition, INDEX_SCHEMA)


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        ids = batch["id"].to_numpy().copy()
        all_texts = batch["text"].cast(pa.string())
        for start in range(0, len(all_texts), max_rows):
            for texts in iter_blocks(all_texts.slice(start, max_rows), BLOCK_SIZE):
                yield ids[: len(texts)], texts
                ids = ids[len(texts) :]


class _ShardBuilder:
    """Accumulates a shard's postings block by block. Per-block vocabularies are merged on output."""

    def __init__(self, shard_id: int):
        self.number = shard_id
        self.size = self.n_postings = self._n_terms = 0
        self._vocabularies: list[pa.Array] = []
        self._rosters: list[tuple[np.ndarray, np.ndarray]] = []
        self._postings: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, texts: pa.Array, term_filter: TermFilter) -> None:
        terms, term_offsets = split_terms(texts)
        encoded = terms.dictionary_encode()
        lengths = np.diff(term_offsets)
        term_mask = term_filter.admits(encoded.dictionary)
        tokens = encoded.indices.to_numpy()
        hits = np.flatnonzero(term_mask[tokens])
        term_ids = self._n_terms + lengths_to_offsets(term_mask)[tokens[hits]]
        hits_per_text = np.diff(np.searchsorted(hits, term_offsets))
        doc_indices = np.repeat(self.size + np.arange(len(ids)), hits_per_text)
        term_doc_pairs, counts = np.unique_counts(
            term_ids * MAX_SHARD_DOCUMENTS + doc_indices
        )
        self._vocabularies.append(encoded.dictionary.filter(term_mask))
        self._rosters.append((ids.astype(ID), lengths.astype(COUNT)))
        self._postings.append((term_doc_pairs, counts.astype(COUNT)))
        self.size += len(ids)
        self.n_postings += len(term_doc_pairs)
        self._n_terms += len(self._vocabularies[-1])

    def rows(self) -> Iterator[pa.RecordBatch]:
        ids, lengths = map(np.concatenate, zip(*self._rosters))
        yield self._rows(
            pa.array([DOCUMENT_TABLE_TERM]), ids, lengths, np.array([0, self.size])
        )
        if self.n_postings:
            term_doc_pairs, counts = map(np.concatenate, zip(*self._postings))
            vocabulary = pa.concat_arrays(self._vocabularies).dictionary_encode()
            term_ids = vocabulary.indices.to_numpy()[
                term_doc_pairs // MAX_SHARD_DOCUMENTS
            ]
            order = np.argsort(term_ids, kind="stable")
            doc_indices = (term_doc_pairs[order] % MAX_SHARD_DOCUMENTS).astype(PLACE)
            offsets = lengths_to_offsets(np.bincount(term_ids))
            yield self._rows(vocabulary.dictionary, doc_indices, counts[order], offsets)

    def _rows(
        self,
        terms: pa.Array,
        documents: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        def to_binary_array(values: np.ndarray) -> pa.Array:
            return build_string_array(values, offsets * values.itemsize).view(
                pa.binary()
            )

        return pa.record_batch(
            {
                "shard": np.full(len(terms), self.number),
                "term": terms,
                "n_documents": np.diff(lengths_to_offsets(counts > 0)[offsets]),
                "n_occurrences": np.diff(lengths_to_offsets(counts)[offsets]),
                "documents": to_binary_array(documents),
                "counts": to_binary_array(counts),
            }
        )
