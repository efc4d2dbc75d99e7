"""Parsing of paginated sourcing portal responses, where each page is a JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.payloads import parse_json_array
from spendloom.operators.common.rows import computed_once

RUN_KEY = ["portal", "run_id"]
PAGE_KEY = ["run_id", "pass_no", "page_no", "fetched_at"]


def parse_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Deduplicate an endpoint's pages and parse `records`, which is null for a malformed page.

    Parsing runs after the deduplication shuffle, so each page is parsed once and the work is
    evenly distributed regardless of the input file layout.
    """
    deduplicated = pages.filter(f"endpoint = '{endpoint}'").distinct()
    return computed_once(
        deduplicated.withColumn("records", parse_json_array("payload"))
    )


def broken_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages whose payload is missing, truncated or an error message.

    No records are recovered from these pages.
    """
    return parsed_pages.filter("records IS NULL").drop("records")


def explode_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per `record`, with its position in the page as `place`."""
    return parsed_pages.selectExpr(
        "portal", *PAGE_KEY, "posexplode(records) AS (place, record)"
    )
