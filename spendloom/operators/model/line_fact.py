"""The order-line fact table.

It is built in two steps. `build_priced_lines` selects the eligible lines and computes their
amounts, which is all most reports need. `build_line_fact` adds the item and supplier-history
columns. Order-level attributes are resolved on the headers, before the large join to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.decimals import rouble_value, round_decimal, rounded_ratio
from spendloom.operators.common.compare import diff_by_key
from spendloom.operators.common.joins import lookup, join_effective_version
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.rates import with_fx_rate
from spendloom.operators.model.suppliers import MASTER_ID_COL

LINE_FACT_COLUMNS = """
    order_id line_no supplier_id master_supplier_id supplier_sk supplier_valid_from item_id
    order_dttm_msk order_date order_type delivery_city currency fx_rate_to_rub uom_code qty
    qty_base price plan_price amount_rub plan_amount_rub price_per_base_rub
    planned_delivery_date status updated_at version_cnt
    dq_item_unknown dq_uom_incompatible dq_fx_suspect dq_supplier_scd_gap
""".split()
LINE_DQ_FLAGS = [name for name in LINE_FACT_COLUMNS if name.startswith("dq_")]

# Source values for the "urgent" and "emergency" order types. All other types count as planned.
ORDER_TYPE_URGENT = "Срочная"
ORDER_TYPE_EMERGENCY = "Аварийная"


def with_order_date(headers: DataFrame) -> DataFrame:
    """Add `order_date`, the date of the order in Moscow time."""
    return headers.withColumn("order_date", F.expr("CAST(order_dttm_msk AS DATE)"))


def join_order_fx_rates(
    headers: DataFrame, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `order_date` and that date's `fx_rate_to_rub` to the order headers."""
    return with_fx_rate(
        with_order_date(headers), rates, "order_date", "fx_rate_to_rub", how
    )


def conform_orders(
    headers: DataFrame,
    master_mapping: DataFrame,
    rates: DataFrame,
    suspect_currencies: Sequence[str],
) -> DataFrame:
    """Add the FX rate and master supplier to every header, leaving nulls where unmatched."""
    orders = join_order_fx_rates(headers, rates, "left")
    return lookup(
        orders, master_mapping.select("supplier_id", MASTER_ID_COL), ["supplier_id"]
    ).withColumn("dq_fx_suspect", F.col("currency").isin(*suspect_currencies))


def with_supplier_history(
    headers: DataFrame,
    supplier_records: DataFrame,
    master_mapping: DataFrame,
    supplier_dim: DataFrame,
) -> DataFrame:
    """Add the master supplier version effective on the order date, and `dq_supplier_scd_gap`.

    The flag is set when no source record for the order's own `supplier_id`, valid or not, covers
    that date. Both come from a single point-in-time join on `supplier_id`, against the union of
    the supplier's own records and its master's versions.
    """
    validity_cols = ["supplier_id", "valid_from", "valid_to"]
    versions = master_mapping.select("supplier_id", MASTER_ID_COL).join(
        supplier_dim, MASTER_ID_COL
    )
    return join_effective_version(
        with_order_date(headers),
        union_by_name(
            [
                supplier_records.select(*validity_cols),
                versions.select(*validity_cols, "supplier_sk"),
            ]
        ),
        ["supplier_id"],
        "order_date",
        own_cards="count_if(supplier_sk IS NULL)",
        supplier_sk="max_by(supplier_sk, valid_from) FILTER (WHERE supplier_sk IS NOT NULL)",
        supplier_valid_from="max(valid_from) FILTER (WHERE supplier_sk IS NOT NULL)",
    ).selectExpr(
        "* EXCEPT (own_cards)", "ifnull(own_cards, 0) = 0 AS dq_supplier_scd_gap"
    )


def join_order_headers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each line to every header of its order, numbering the headers in `header_no`."""
    header_no = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    headers = orders.filter("order_id IS NOT NULL").withColumn("header_no", header_no)
    return lines.join(headers, "order_id", "left")


def build_priced_lines(
    lines: DataFrame,
    orders: DataFrame | None,
    units: DataFrame,
    unusable_items: DataFrame,
) -> DataFrame:
    """Join lines to their order, base unit and conversion factor, and compute `amount_rub`.

    Lines that cannot be priced are dropped; `unpriced_lines` reports the reason. Pass None for
    `orders` if the lines come from `join_order_headers`.
    """
    has_master_and_rate = f"{MASTER_ID_COL} IS NOT NULL AND fx_rate_to_rub IS NOT NULL"
    with_units = lines.join(
        units.select("uom_code", "base_uom", "factor_to_base"), "uom_code"
    )
    if orders is None:
        with_rates = with_units.filter(has_master_and_rate)
    else:
        with_rates = with_units.join(orders.filter(has_master_and_rate), "order_id")
    eligible_lines = lookup(with_rates, unusable_items, ["item_id"], "left_anti")
    return eligible_lines.withColumn("amount_rub", round_decimal(rouble_value(), 20, 2))


def unpriced_lines(
    lines: DataFrame,
    orders: DataFrame | None,
    units: DataFrame,
    unusable_items: DataFrame,
) -> DataFrame:
    """Return the keys of lines that `build_priced_lines` drops, with the first matching `reason`."""
    reason_expr = f"""CASE WHEN header_no IS NULL THEN 'no_header'
                      WHEN {MASTER_ID_COL} IS NULL THEN 'unknown_supplier'
                      WHEN is_unusable THEN 'unusable_item'
                      WHEN base_uom IS NULL THEN 'unknown_unit'
                      WHEN fx_rate_to_rub IS NULL THEN 'no_rate' END"""
    joined = lines.join(units.select("uom_code", "base_uom"), "uom_code", "left")
    if orders is not None:
        joined = joined.join(
            orders.withColumn("header_no", F.lit(1)), "order_id", "left"
        )
    return (
        lookup(
            joined, unusable_items.withColumn("is_unusable", F.lit(True)), ["item_id"]
        )
        .select(*LINE_KEY, *aliased_columns(reason=reason_expr))
        .filter("reason IS NOT NULL")
    )


def with_item_flags(priced_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Flag lines whose item is not in the catalogue or whose base unit differs from the item's."""
    item_base_units = catalogue.selectExpr("item_id", "base_uom AS card_base_uom")
    return priced_lines.join(item_base_units, "item_id", "left").withColumns(
        {
            "dq_item_unknown": F.expr("card_base_uom IS NULL"),
            "dq_uom_incompatible": F.expr("NOT card_base_uom <=> base_uom"),
        }
    )


def build_line_fact(priced_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the line fact from priced lines that already include their order's supplier history.

    Base quantity and base price are null where the line's unit is incompatible with the catalogue
    unit: pieces, for example, cannot be converted to kilograms.
    """
    is_convertible = F.expr("NOT dq_uom_incompatible")
    base_price = rounded_ratio("price * fx_rate_to_rub", "factor_to_base", 18, 6)
    return (
        with_item_flags(priced_lines, catalogue)
        .withColumns(
            {
                "qty_base": F.when(
                    is_convertible, round_decimal("qty * factor_to_base", 18, 4)
                ),
                "price_per_base_rub": F.when(is_convertible, base_price),
                "plan_amount_rub": round_decimal(
                    rouble_value(price="plan_price"), 20, 2
                ),
            }
        )
        .selectExpr(*LINE_FACT_COLUMNS)
    )


def restated_lines(
    old_fact: DataFrame, new_fact: DataFrame, old_items: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Return the lines 'added', 'removed' or 'changed' between two versions of the fact.

    Each row has the old and new master supplier, supplier version start, amount and category.
    """
    compare_cols = [
        name for name in new_fact.columns if name not in (*LINE_KEY, "supplier_sk")
    ]
    restated = diff_by_key(old_fact, new_fact, LINE_KEY, compare_cols)
    for side, items in {"old": old_items, "new": new_items}.items():
        categories = items.selectExpr("item_id", f"category AS {side}_category")
        with_item_id = restated.withColumn("item_id", F.col(f"{side}.item_id"))
        restated = with_item_id.join(categories, "item_id", "left")
    report_cols = [MASTER_ID_COL, "supplier_valid_from", "amount_rub"]
    return restated.selectExpr(
        *LINE_KEY,
        "decode(difference, 'only_new', 'added', 'only_old', 'removed', 'changed') AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in report_cols
            for side in ("old", "new")
        ),
        "old_category",
        "new_category",
    )
