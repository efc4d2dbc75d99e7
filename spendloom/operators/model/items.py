"""The item dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.operators.common.joins import broadcast_if_small

# Placeholder category and name template for ordered items that are "not in the catalogue".
STUB_CATEGORY = "(нет в справочнике)"
STUB_NAME = "Позиция %s (нет в справочнике)"

_IS_VALID_ITEM = (
    "item_name IS NOT NULL AND category IS NOT NULL AND base_uom IS NOT NULL"
)


def _with_base_unit(item_records: DataFrame, units: DataFrame) -> DataFrame:
    return (
        item_records.filter("item_id IS NOT NULL")
        .join(units.select("uom_code", "base_uom"), "uom_code", "left")
        .select(*item_records.columns, "base_uom")
    )


def catalogue(item_records: DataFrame, units: DataFrame) -> DataFrame:
    """Return item records that have a name, a category and a known unit, with `base_uom` added."""
    return _with_base_unit(item_records, units).filter(_IS_VALID_ITEM)


def unusable_items(item_records: DataFrame, units: DataFrame) -> DataFrame:
    """Return the IDs of incomplete item records. These get no stub and must be fixed at source."""
    return (
        _with_base_unit(item_records, units)
        .filter(f"NOT ({_IS_VALID_ITEM})")
        .select("item_id")
    )


def build_item_dimension(
    item_records: DataFrame, units: DataFrame, ordered_items: DataFrame
) -> DataFrame:
    """Return the catalogue plus a stub row for each ordered `item_id` that has no item record."""
    stubs = (
        ordered_items.select("item_id")
        .filter("item_id IS NOT NULL")
        .distinct()
        .join(item_records, "item_id", "left_anti")
        .select(
            "item_id",
            *aliased_columns(
                item_name=F.format_string(STUB_NAME, "item_id"),
                category=F.lit(STUB_CATEGORY),
                is_in_catalog="false",
            ),
        )
    )
    catalogue_items = catalogue(item_records, units).withColumn(
        "is_in_catalog", F.lit(True)
    )
    return catalogue_items.unionByName(stubs, allowMissingColumns=True)


def with_item_category(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add `category` only. Omitting item names lets a much larger catalogue be broadcast."""
    categories = items.select("item_id", "category")
    joined = df.join(broadcast_if_small(categories, categories), "item_id", "left")
    return joined.withColumn("category", F.coalesce("category", F.lit(STUB_CATEGORY)))


def with_item_labels(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_name` and `category` from the catalogue, falling back to stub labels.

    Stub labels are derived from the ID alone, so reports avoid a second scan of the order lines.
    """
    labels = items.select("item_id", "item_name", "category")
    return df.join(labels, "item_id", "left").withColumns(
        {
            "item_name": F.coalesce("item_name", F.format_string(STUB_NAME, "item_id")),
            "category": F.coalesce("category", F.lit(STUB_CATEGORY)),
        }
    )
