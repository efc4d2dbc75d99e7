"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its common words. A text is
assigned to the language whose dictionary compresses it to the fewest bytes.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.runtime import block_udf, prepare_session, sanitized_text
from spendloom.llm.words import split_normalized_words, join_with_spaces
from spendloom.operators.common.rows import computed_once
from spendloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Compress in chunks, since a long text would mostly match itself instead of the dictionary.
_PIECE_BYTES = 4096
# At negative levels, each unmatched byte costs a full byte, which widens the margins.
_FAST_COMPRESSION_PARAMS = [{"level": -1, "min_match": 5, "hash_log": 15}]
_THOROUGH_COMPRESSION_PARAMS = [
    {"level": -1, "min_match": 4, "hash_log": 17},
    {"level": 8, "min_match": 4, "search_log": 8},
    {"level": 8, "min_match": 6, "search_log": 8},
]
_CONFIDENT_MARGIN = 0.1
# Without compressible padding, a short text is stored uncompressed regardless of its matches.
_PADDING = bytes(64)


@dataclass
class LanguageModel:
    """Per-language dictionaries, and the margin over the runner-up that a prediction requires."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.01

    @cached_property
    def _quick(self) -> list[list[zstandard.ZstdCompressor]]:
        return [
            [_build_compressor(d, **params) for params in _FAST_COMPRESSION_PARAMS]
            for d in self.dictionaries.values()
        ]

    @cached_property
    def _thorough(self) -> list[list[zstandard.ZstdCompressor]]:
        return [
            [_build_compressor(d, **params) for params in _THOROUGH_COMPRESSION_PARAMS]
            for d in self.dictionaries.values()
        ]

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries, self.min_margin)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `rejected` for each text."""
        words, word_offsets = split_normalized_words(texts)
        data, word_starts = join_with_spaces(words)
        content = b" " + data.tobytes()
        text_offsets = word_starts[word_offsets].tolist()
        languages = [*self.dictionaries, UNDETERMINED]
        predictions = np.full(len(texts), len(languages) - 1)
        margins = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.dictionaries)
        for row in np.flatnonzero(is_classifiable).tolist():
            text = content[text_offsets[row] : text_offsets[row + 1] + 1]
            predictions[row], margins[row] = _find_best_language(self._quick, text, b"")
            if margins[row] < _CONFIDENT_MARGIN:
                predictions[row], margins[row] = _find_best_language(
                    self._thorough, text, _PADDING
                )
        return pa.StructArray.from_arrays(
            [
                pa.array(languages).take(predictions),
                margins,
                ~is_classifiable | (margins < self.min_margin),
            ],
            ["lang_pred", "score", "rejected"],
        )


def _build_compressor(
    content: bytes, level: int, **overrides: int
) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_PIECE_BYTES, dict_size=len(content), **overrides
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _find_best_language(
    compressors_by_language: list[list[zstandard.ZstdCompressor]],
    text: bytes,
    padding: bytes,
) -> tuple[int, float]:
    """Return the index of the best-compressing language and its relative margin over the next."""
    chunks = [
        text[start : start + _PIECE_BYTES] + padding
        for start in range(0, len(text), _PIECE_BYTES)
    ]
    sizes = [
        sum(
            [
                len(compressor.compress(chunk))
                for compressor in compressors
                for chunk in chunks
            ]
        )
        for compressors in compressors_by_language
    ]
    best, runner_up = sorted([*sizes, float("inf")])[:2]
    return sizes.index(best), 1 - best / runner_up


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    documents_per_language: int = 500,
    excerpt_chars: int = 4096,
    dictionary_bytes: int = 2**15,
    min_margin: float = 0.01,
) -> LanguageModel:
    """Build a dictionary for every language that has at least one text containing a letter.

    Each dictionary uses a hash-based sample of up to `documents_per_language` distinct excerpts,
    each at most `excerpt_chars` long and taken from anywhere in a text. Rows with a null text or
    language are ignored, and duplicates count once. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    prepare_session(docs.sparkSession)
    labelled = docs.select(
        F.col(lang_col).alias("lang"), sanitized_text(text_col).alias("text")
    )
    labelled = labelled.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    # Sample the minimum hash in each of a fixed number of buckets. Tasks can aggregate this
    # locally and merge the results, so common languages do not cause skew.
    bucket = F.pmod(F.xxhash64("draw"), F.lit(documents_per_language))
    sample_keys = labelled.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    sample_keys = materialize(sample_keys.select("lang", "draw"))
    if sample_keys.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} holds more than {MAX_LANGUAGES} languages")
    start = 1 + F.pmod("draw", F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
    rows = (
        labelled.join(F.broadcast(sample_keys), ["lang", "draw"])
        .select(
            "lang",
            "draw",
            F.substring("text", start.cast("int"), excerpt_chars).alias("text"),
        )
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            lambda excerpts: _build_dictionary(excerpts, dictionary_bytes),
            "lang string, documents bigint, content binary",
        )
        .collect()
    )
    rows.sort(key=lambda row: (-row.documents, row.lang))
    return LanguageModel({row.lang: bytes(row.content) for row in rows}, min_margin)


def _build_dictionary(excerpts: pa.Table, size: int) -> pa.Table:
    """Build a dictionary from the words with the highest document frequency.

    The most frequent words go last, where matches are cheapest to encode.
    """
    texts = excerpts.sort_by("draw")["text"].combine_chunks().cast(pa.string())
    words, word_offsets = split_normalized_words(texts)
    doc_freqs: Counter[str] = Counter()
    for start, end in zip(word_offsets, word_offsets[1:]):
        doc_freqs.update(dict.fromkeys(words[start:end].to_pylist(), 1))
    content = " ".join(word for word, _ in reversed(doc_freqs.most_common()))
    content = f"{content} ".encode()[-size:].rjust(size)
    return pa.table(
        {"lang": excerpts["lang"][:1], "documents": [len(texts)], "content": [content]}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its margin as `score` (0 to 1), and a `rejected` flag for low margins.

    Texts are compressed in full, lowercased and without digits or punctuation. Low-margin texts
    are rescored with slower settings before being rejected. Ties are broken by larger sample size,
    then by language name. Null texts and texts without letters are labelled `und`, score 0 and are
    rejected, as are all texts if the model has no languages. All rows are kept, including
    duplicates, and existing columns with these names are replaced. No shuffle is required.
    """
    schema = "lang_pred string, score double, rejected boolean"
    prediction = block_udf(docs.sparkSession, model.identify, schema)(
        sanitized_text(text_col)
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    fill: str | None = None,
) -> DataFrame:
    """Keep rows with an accepted language prediction, using it to fill nulls in column `fill`."""
    nested_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    row = F.col("row")
    filled_row = (
        row.withField(fill, F.coalesce(row[fill], "lang_pred")) if fill else row
    )
    accepted_df = computed_once(
        identify_languages(nested_df, model).drop("text")
    ).filter("NOT rejected")
    return accepted_df.select(filled_row.alias("row")).select("row.*")
