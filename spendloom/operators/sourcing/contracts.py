"""Supplier contract parsing and contract price compliance checks for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import parsing
from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import OPEN_END_DATE, Period
from spendloom.functions.decimals import rouble_value, round_decimal
from spendloom.functions.payloads import extract_field
from spendloom.operators.common.joins import lookup, join_effective_version
from spendloom.operators.common.rows import DedupRule, keep_first
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.operators.sourcing.pages import PAGE_KEY, explode_page_records
from spendloom.sources.scratch import materialize

PRICE_ENTRY_KEY = ["contract_id", "entry_no"]

# Portals can deliver stale versions late, so `updated_at` takes precedence over `fetched_at`.
CONTRACT_DEDUP_RULE = DedupRule(
    ["contract_id"],
    ["updated_at", "fetched_at", "run_id", "pass_no", "page_no", "place"],
)

_PRICES_SCHEMA = "ARRAY<STRUCT<itemId: STRING, description: STRING, uom: STRING, price: DECIMAL(18, 4)>>"
_HAS_REQUIRED_FIELDS = "contract_id IS NOT NULL AND updated_at IS NOT NULL"


def _extract_keyed_records(parsed_pages: DataFrame) -> DataFrame:
    return explode_page_records(parsed_pages).withColumns(
        {
            "contract_id": extract_field("record", "id"),
            "updated_at": extract_field(
                "record", "updatedAt", parsing.FRACTIONAL_INSTANT
            ),
        }
    )


def broken_records(parsed_pages: DataFrame) -> DataFrame:
    """Return records that lack an ID or a parseable update timestamp, serialized as JSON."""
    return (
        _extract_keyed_records(parsed_pages)
        .filter(f"NOT ({_HAS_REQUIRED_FIELDS})")
        .selectExpr("portal", *PAGE_KEY, "place", "to_json(record) AS record")
    )


def extract_contract_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract every fetched contract version with its `prices` and `CONTRACT_DEDUP_RULE` columns."""
    valid_to = F.when(
        extract_field("record", "validTo").isNull(), OPEN_END_DATE
    ).otherwise(extract_field("record", "validTo", parsing.DATE))
    records = _extract_keyed_records(parsed_pages).filter(_HAS_REQUIRED_FIELDS)
    return records.select(
        "contract_id",
        *CONTRACT_DEDUP_RULE.order,
        *aliased_columns(
            supplier_id=extract_field("record", "supplierId"),
            currency=extract_field("record", "currency"),
            valid_from=extract_field("record", "validFrom", parsing.DATE),
            valid_to=valid_to,
            prices=extract_field("record", "prices", _PRICES_SCHEMA),
        ),
    )


def explode_price_entries(contracts: DataFrame) -> DataFrame:
    """Explode contracts into one row per price entry, numbered from 1 within each contract."""
    return contracts.selectExpr(
        "*", "posexplode(prices) AS (entry_index, entry)"
    ).selectExpr(
        "contract_id",
        "entry_index + 1 AS entry_no",
        "supplier_id",
        "currency",
        "valid_from",
        "valid_to",
        "entry.itemId AS item_id",
        "entry.description",
        "entry.uom AS uom_code",
        "entry.price",
    )


def check_contract_prices(
    lines: DataFrame, price_entries: DataFrame, master_map: DataFrame, calendar: Period
) -> DataFrame:
    """Compare each active line with the contract price effective on its order date, if any.

    Contracts match on the master supplier, so any of its supplier IDs qualifies. If several
    match, the latest start date takes precedence, then the lowest price. Entries with the same
    validity period are deduplicated to the lowest price before the join.
    """
    join_keys = [MASTER_ID_COL, "item_id", "uom_code", "currency"]
    validity_cols = ["valid_from", "valid_to"]
    order_cols = ["price", *PRICE_ENTRY_KEY]
    contract_prices = materialize(
        lookup(price_entries.filter("price > 0"), master_map, ["supplier_id"], "inner")
        .select(*join_keys, *validity_cols, *order_cols)
        .transform(keep_first, [*join_keys, *validity_cols], order_cols)
    )
    matched_lines = materialize(
        lookup(
            lines.filter(IS_ACTIVE),
            contract_prices.select(*join_keys).distinct(),
            join_keys,
            "inner",
        ).select(*LINE_KEY, *join_keys, "order_date", "qty", "price", "fx_rate_to_rub")
    )
    preferred_entry_expr = (
        "min(struct(-unix_date(valid_from), price, contract_id, entry_no))"
    )
    return (
        join_effective_version(
            matched_lines,
            contract_prices,
            join_keys,
            "order_date",
            calendar,
            agreed=preferred_entry_expr,
        )
        .filter("agreed IS NOT NULL")
        .select(
            *LINE_KEY,
            MASTER_ID_COL,
            "item_id",
            "agreed.contract_id",
            "price",
            *aliased_columns(
                contract_price="agreed.price",
                is_above_contract="price > agreed.price",
                excess_rub=round_decimal(
                    rouble_value(price="price - agreed.price"), 20, 2
                ),
            ),
        )
    )
