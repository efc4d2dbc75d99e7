"""Reader that parses Excel workbooks into one row per cell."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "sheet STRING, row_no INT, column_no INT, text STRING"

_WORKSHEET_PATTERN = re.compile(r"xl/worksheets/([^/]+)\.xml")
_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"


def read_cells(spark: SparkSession, directory: str) -> DataFrame:
    """Read the non-empty cells of every `.xlsx` file under a directory, with 1-based indexes.

    `sheet` combines the file path and the worksheet's XML part name. An unreadable file yields a
    single null cell, so that it is reported downstream instead of failing the load.
    """
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInPandas(
        _parse_workbook_batches, CELL_SCHEMA
    )


def _parse_workbook_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in batch.itertuples(index=False):
            try:
                cells = list(_read_workbook_cells(path, content))
            except (
                zipfile.BadZipFile,
                ElementTree.ParseError,
                LookupError,
                ValueError,
            ):
                cells = []
            yield pd.DataFrame(cells or [(path, 1, 1, None)])


def _read_workbook_cells(
    path: str, content: bytes
) -> Iterator[tuple[str, int, int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        part_names = workbook.namelist()
        shared_strings = (
            ElementTree.XML(workbook.read(_SHARED_STRINGS_PATH))
            if _SHARED_STRINGS_PATH in part_names
            else []
        )
        for sheet_match in filter(None, map(_WORKSHEET_PATTERN.fullmatch, part_names)):
            for cell in ElementTree.XML(workbook.read(sheet_match[0])).iterfind(
                ".//{*}c"
            ):
                value = cell.findtext("{*}v")
                text_element = (
                    shared_strings[int(value)]
                    if value and cell.get("t") == "s"
                    else cell
                )
                text_runs = [run.text or "" for run in text_element.iterfind(".//{*}t")]
                if text := "".join(text_runs) if text_runs else value:
                    yield f"{path}#{sheet_match[1]}", *_parse_cell_address(
                        cell.attrib["r"]
                    ), text


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Parse an A1-style address such as AB12 into 1-based row and column numbers."""
    letters = address.rstrip("0123456789")
    column = 0
    for letter in letters:
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(address[len(letters) :]), column
