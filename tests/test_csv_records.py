"""Test reading CSV extracts with multiline values across multiple input splits.

All input files are synthetic, and most are deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from spendloom.sources.csv_files import MALFORMED, read_extract
from spendloom.sources.schemas import EXTRACT_COLUMNS
from tests.builders import values
from tests.metrics import measured

HEADER = "a;b;c;d\n"
FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|(?!")[^;\n]*)'


@pytest.fixture
def load(spark, tmp_path, set_conf):
    """Provide a function that writes CSV files and reads them as one extract in small splits.

    The function returns the valid rows and the malformed records.
    """

    def write_and_read(*contents: str, block_bytes: int = 64):
        set_conf({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
        (tmp_path / "uom.csv").mkdir()
        for index, content in enumerate(contents):
            (tmp_path / "uom.csv" / f"file {index}.csv").write_bytes(content.encode())
        df = read_extract(spark, str(tmp_path), "uom")
        rows = values(df, *EXTRACT_COLUMNS["uom"], MALFORMED)
        valid_rows = [
            tuple(value or "" for value in row[:4]) for row in rows if row[4] is None
        ]
        return sorted(valid_rows), sorted(row[4] for row in rows if row[4] is not None)

    return write_and_read


def reference_parse_csv(content: str) -> tuple[list[tuple], list[str]]:
    """Parse CSV text sequentially and return the valid rows and the malformed records.

    Backtracks to a single line when an opening quote does not lead to a plausible record.
    """

    def parse_fields(text: str) -> tuple:
        raw_fields = re.findall(f"({FIELD_PATTERN});", f"{text};")
        return tuple(
            x[1:-1].replace('""', '"') if x.startswith('"') else x for x in raw_fields
        )

    def has_unclosed_quote(text: str) -> bool:
        return bool(re.fullmatch(f'(?:{FIELD_PATTERN};)*"(?:[^"]|"")*+', text))

    def is_well_formed(text: str) -> bool:
        return bool(re.fullmatch(f"(?:{FIELD_PATTERN};)*{FIELD_PATTERN}", text))

    lines = content.split("\n")[1:]
    rows = []
    malformed = []
    while lines:
        line_count = 1
        while has_unclosed_quote("\n".join(lines[:line_count])) and line_count < len(
            lines
        ):
            line_count += 1
        text = "\n".join(lines[:line_count])
        if not is_well_formed(text) or (
            len(parse_fields(text)) != 4 and lines[0].count(";") >= 3
        ):
            text, line_count = lines[0], 1
        del lines[:line_count]
        if is_well_formed(text) and len(parse_fields(text)) == 4:
            rows.append(parse_fields(text))
        elif text:
            malformed.append(text)
    return sorted(rows), sorted(malformed)


def to_csv_text(rows: list[tuple], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_values_spanning_splits_is_read_in_parallel(
    spark, set_conf, load, line_end
):
    rng = random.Random(1)
    fragments = ["\n", "\n", '"', ";", "x", "X;Y;Z;9\n", "\n\n"]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 3))) for _ in range(4))
        for _ in range(200)
    ]
    rows += [("\n", "\n", "\n", "\n")] * 60 + [("long", "X;Y;Z;9\n" * 300, "", "1")]
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with measured(spark) as metrics:
        result = load(to_csv_text([tuple("abcd"), *rows], line_end), block_bytes=500)
    assert result == (sorted(rows), []) and metrics.fewest_tasks >= 8


@pytest.mark.parametrize("seed", [1, 2])
def test_fuzzed_input_matches_sequential_parser(load, seed):
    rng = random.Random(seed)
    fragments = [
        '"',
        '"',
        ";",
        ";",
        ";",
        "\n",
        "\n",
        "x",
        '""',
        ';"',
        '";',
        "\nA;B;C;1\n",
    ]
    content = HEADER + "".join(rng.choices(fragments, k=6000))
    rows, malformed = reference_parse_csv(content)
    assert load(content, block_bytes=700) == (rows, malformed)
    assert any("\n" in "".join(row) for row in rows) and any(
        "\n" in text for text in malformed
    )


def test_unclosed_quote_invalidates_only_its_own_record(load):
    valid_rows = [
        ("A", "one\nX;Y;Z;9\ntwo", "PCS", "1"),
        ("C", "\nstarts with a break", "M", "2"),
    ]
    unclosed = 'B;"unclosed;PCS;1'
    inch_mark_row = ("D", "pipe", '5"', "3")
    mixed_records = [
        unclosed,
        to_csv_text(valid_rows[:1]),
        unclosed,
        to_csv_text(valid_rows[1:]),
        unclosed,
        ";".join(inch_mark_row),
        unclosed,
    ]
    result = load(
        HEADER + to_csv_text(valid_rows),
        HEADER + "\n".join(mixed_records),
        f"{HEADER}E;e;KG;4",
    )
    assert result == (
        sorted([*valid_rows, *valid_rows, inch_mark_row, ("E", "e", "KG", "4")]),
        [unclosed] * 4,
    )


def test_multiline_record_with_extra_fields_yields_no_spurious_rows(load):
    extra_field_record = 'A;"one\nX;Y;Z;9\ntwo";extra;PCS;1'
    assert load(f"\n{HEADER}{extra_field_record}\nB;b;M;2\n") == (
        [("B", "b", "M", "2")],
        [extra_field_record],
    )


def test_malformed_header_is_reported(load):
    assert load("a;b;c;d\rA;a;M;1\r") == ([], ["a;b;c;d\rA;a;M;1"])
