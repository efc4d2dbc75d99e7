"""Term matching, and mining of terms that are indicative of one class of texts.

A term is either a lowercase word or a stem such as `idio*`, which matches any word with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import iter_blocks, owners
from spendloom.llm.runtime import BLOCK_SIZE, prepare_session
from spendloom.llm.words import split_normalized_words
from spendloom.sources.scratch import materialize

STEM_LENGTHS = range(3, 8)

# Non-ASCII punctuation to strip from both ends of a word.
_UNICODE_STRIP_CHARS = "“”„‘’«»‹›…–—¡¿ "
# Longer texts contain rare words by chance, so their evidence is normalized to this word count.
_TYPICAL_WORDS = 400
# Cap on the evidence one text contributes to a stem, regardless of how many of its words match.
_MAX_EVIDENCE = 3


class TermMatches(NamedTuple):
    """Occurrence count and matched term indices (or -1) per text and distinct matching word."""

    text: np.ndarray
    count: np.ndarray
    terms: np.ndarray
    n_words: np.ndarray

    @property
    def strength(self) -> np.ndarray:
        """The weight of each match: sublinear term frequency, normalized by text length."""
        return (1 + np.log(self.count)) * np.sqrt(100 / (self.n_words[self.text] + 20))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each token, and the offset of each text."""
    words, text_offsets = split_normalized_words(texts)
    encoded = words.dictionary_encode()
    return (
        pc.utf8_trim(encoded.dictionary, _UNICODE_STRIP_CHARS),
        encoded.indices.to_numpy(),
        text_offsets,
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of the given length, or null if the word is shorter."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def find_terms(texts: pa.Array, terms: Sequence[str]) -> TermMatches:
    """Find all matches of `terms`, which must be distinct, in the full texts."""
    words, tokens, text_offsets = _tokenize(texts)
    term_array = pa.array(terms, pa.string())
    prefixes = pc.utf8_slice_codeunits(
        pa.concat_arrays([words, term_array]), 0, STEM_LENGTHS[0]
    )
    candidate_idx = np.flatnonzero(
        pc.is_in(prefixes[: len(words)], prefixes[len(words) :])
    )
    candidates = words.take(candidate_idx)
    forms = [candidates, *(_stems(candidates, length) for length in STEM_LENGTHS)]
    term_idx = np.column_stack(
        [pc.index_in(form, term_array).fill_null(-1) for form in forms]
    )
    is_match = np.zeros(len(words), bool)
    is_match[candidate_idx] = (term_idx >= 0).any(axis=1)
    positions = np.flatnonzero(is_match[tokens])
    text_idx = np.searchsorted(text_offsets, positions, "right") - 1
    pairs, counts = np.unique_counts(
        text_idx << 32 | np.searchsorted(candidate_idx, tokens[positions])
    )
    return TermMatches(
        pairs >> 32, counts, term_idx[pairs & 0xFFFFFFFF], np.diff(text_offsets)
    )


def mine_terms(
    sample: DataFrame, min_evidence: float, min_precision: float, max_terms: int
) -> list[str]:
    """Return the terms indicative of a high `label` (0 to 1), in descending order of evidence.

    A term's evidence is roughly its label-weighted document frequency. Its precision is that
    evidence divided by its overall document frequency, smoothed with one extra negative text.

    A stem must match at least two distinct words in positive texts; otherwise it is redundant with
    the word itself. Its precision also must not come only from words that already qualify as terms:
    the other words it matches must not occur mostly in negative texts. For example, `wor*` matches
    "work" as well as "worthless".
    """
    prepare_session(sample.sparkSession)
    counts = materialize(
        sample.select("text", "label")
        .mapInArrow(
            _count_terms, "term string, marked double, seen double, in_marked boolean"
        )
        .groupBy("term")
        .agg(
            *_evidence_aggregates(F.lit(True)),
            F.bool_or("in_marked").alias("in_marked"),
        )
    )
    evidence = F.col("marked")
    total = F.col("seen")
    is_stem = F.col("term").endswith("*")
    meets_thresholds = (evidence >= min_evidence) & (
        evidence >= min_precision * (total + 1)
    )
    valid_stems = (
        counts.filter(~is_stem)
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter("length <= length(term)")
        .groupBy(F.expr("left(term, length) || '*' AS term"))
        .agg(
            *_evidence_aggregates(~meets_thresholds),
            F.count_if("in_marked").alias("marked_words"),
        )
        .filter("marked_words > 1 AND 2 * marked >= seen")
    )
    stems = counts.filter(meets_thresholds & is_stem).join(
        valid_stems, "term", "left_semi"
    )
    terms = counts.filter(meets_thresholds & ~is_stem).unionByName(stems)
    return [
        row.term
        for row in terms.orderBy(evidence.desc(), "term").limit(max_terms).collect()
    ]


def _evidence_aggregates(condition: Column) -> list[Column]:
    """Build sums over rows matching `condition`, rounded to mask summation-order differences."""
    return [
        F.round(F.sum(F.when(condition, F.col(name)).otherwise(0)), 6).alias(name)
        for name in ("marked", "seen")
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_blocks(batch["text"].cast(pa.string()), 2 * BLOCK_SIZE):
            yield from _count_in_block(texts, labels[: len(texts)])
            labels = labels[len(texts) :]


def _count_in_block(texts: pa.Array, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    words, tokens, text_offsets = _tokenize(texts)
    pairs = np.unique_counts(owners(text_offsets) << 32 | tokens).values
    text_idx = pairs >> 32
    word_idx = pairs & 0xFFFFFFFF
    length_weights = _TYPICAL_WORDS / np.maximum(np.diff(text_offsets), _TYPICAL_WORDS)
    for form in [words, *(_stems(words, length) for length in STEM_LENGTHS)]:
        encoded = form.dictionary_encode()
        word_to_term = encoded.indices.fill_null(-1).to_numpy()
        term_pairs, n_words = np.unique_counts(
            (text_idx << 32 | word_to_term[word_idx])[word_to_term[word_idx] >= 0]
        )
        if len(term_pairs) == 0:
            continue
        term_text_idx = term_pairs >> 32
        term_idx = term_pairs & 0xFFFFFFFF
        evidence = np.minimum(n_words * length_weights[term_text_idx], _MAX_EVIDENCE)
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "marked": np.bincount(term_idx, evidence * labels[term_text_idx]),
                "seen": np.bincount(term_idx, evidence),
                "in_marked": np.bincount(term_idx, labels[term_text_idx] >= 0.5) > 0,
            }
        )
