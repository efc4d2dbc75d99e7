"""Synthetic test documents in artificial languages built from random syllables."""

from __future__ import annotations

import random

import duckdb

SYLLABLES = {
    "aa": "ka lo mi tu ren sho va".split(),
    "bb": "brü sch wen dorf ig ätz hei".split(),
    "cc": "ña que illo ción es bu dad".split(),
}

# Inputs every operator must handle, including null, empty and whitespace-only strings, unusual
# Unicode, a very long word and a very long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two Words",
    "12 + 30 = 42",
    "  leading and   trailing  ",
    "ÉCOLE Straße ΟΔΟΣ İstanbul 中文没有空格 🙂👍🏽 é ▁mark glued \x00 nul",
    "ab" * 3000,
    "many short words in a very long text " * 20_000,
]

# Extra input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """id label draw score predicted lang_pred rejected fingerprint ids decoded size copies
    identity row origin chance digest shard block components words col count root target""".split()


def generate_prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return f"{word}." if rng.random() < 0.1 else word

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return docs.coalesce(3).selectExpr(
        "*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        (50, generate_prose(1)),
        (50, generate_prose(1)),
        (51, generate_prose(2)),
        (51, generate_prose(3)),
        (None, generate_prose(4)),
    ]


def assert_equals_sql(actual_df, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame is non-empty and has the same columns and rows as a DuckDB query."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert (
            sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall()) != []
        )
