"""Supplier master data and its SCD Type 2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import OPEN_END_DATE
from spendloom.operators.common.components import connected_components
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.rows import computed_once, keep_last
from spendloom.operators.model.staging import nullify_empty_strings
from spendloom.sources.scratch import materialize

MASTER_ID_COL = "master_supplier_id"
SUPPLIER_CARD_KEY = ["supplier_id", "valid_from"]
IS_KNOWN_CLASS = "reliability_class IN ('A', 'B', 'C')"

_HAS_REQUIRED_FIELDS = (
    f"supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND {IS_KNOWN_CLASS}"
)
_TRACKED_ATTRIBUTES = "struct(supplier_name, region, reliability_class)"


def filter_valid_cards(cards: DataFrame) -> DataFrame:
    """Keep typed supplier cards with an ID, a name, a known class and `valid_from <= valid_to`."""
    return cards.filter(f"{_HAS_REQUIRED_FIELDS} AND valid_from <= valid_to")


def build_master_map(cards: DataFrame) -> DataFrame:
    """Map each supplier ID to the oldest one with the same tax ID, breaking ties by lowest ID.

    The tax ID comes from the supplier's latest card. A supplier without one is its own master.
    """
    suppliers = computed_once(
        filter_valid_cards(cards)
        .groupBy("supplier_id")
        .agg(*aliased_columns(inn="max_by(inn, valid_from)", since="min(valid_from)"))
    )
    oldest_by_inn = suppliers.groupBy("inn").agg(
        *aliased_columns(oldest="min(struct(since, supplier_id)).supplier_id")
    )
    return lookup(suppliers, oldest_by_inn, ["inn"]).selectExpr(
        "supplier_id",
        f"coalesce(oldest, supplier_id) AS {MASTER_ID_COL}",
        "inn",
        "coalesce(oldest != supplier_id, false) AS is_duplicate",
        "if(oldest != supplier_id, 'inn', 'self') AS match_rule",
    )


def build_supplier_dimension(cards: DataFrame, master_map: DataFrame) -> DataFrame:
    """Build the versioned dimension of master suppliers.

    The surrogate key is a hash, so it is stable across rebuilds.
    """
    return (
        filter_valid_cards(cards)
        .join(master_map.filter("NOT is_duplicate"), "supplier_id", "left_semi")
        .selectExpr(
            "xxhash64(supplier_id, valid_from) AS supplier_sk",
            f"supplier_id AS {MASTER_ID_COL}",
            "* EXCEPT (supplier_id)",
        )
    )


def get_suppliers_as_of(dimension: DataFrame, as_of: date) -> DataFrame:
    """Return each master supplier's name and class on a date. If versions overlap, use the latest."""
    return _get_latest_attributes(
        dimension.filter(f"DATE '{as_of}' BETWEEN valid_from AND valid_to")
    )


def get_current_suppliers(dimension: DataFrame) -> DataFrame:
    """Return the name and class of each master supplier that has a current version."""
    return _get_latest_attributes(dimension.filter("is_current"))


def _get_latest_attributes(versions: DataFrame) -> DataFrame:
    attributes = versions.select(
        MASTER_ID_COL, "supplier_name", "reliability_class", "valid_from"
    )
    return keep_last(attributes, [MASTER_ID_COL], ["valid_from"]).drop("valid_from")


def split_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate supplier snapshots and split them into valid and invalid rows.

    A row is invalid if it lacks a supplier ID, a name or a known class.
    """
    deduplicated = nullify_empty_strings(snapshots).distinct()
    return deduplicated.filter(_HAS_REQUIRED_FIELDS), deduplicated.filter(
        f"({_HAS_REQUIRED_FIELDS}) IS NOT TRUE"
    )


def compute_scd2_changes(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the SCD2 versions opened or closed by valid snapshot rows, ready to upsert.

    A new version opens when the name, region or class differs from the previous snapshot or the
    latest stored version. Any number of nightly snapshots is merged in one pass, in date order.
    Rows dated on or before the start of the latest stored version are ignored, so reprocessing
    a snapshot is idempotent. Each window partition holds at most one row per night.
    """
    latest_stored = keep_last(history, ["supplier_id"], ["valid_from"]).withColumn(
        "stored", F.lit(True)
    )
    incoming = snapshots.withColumnRenamed("snapshot_date", "valid_from").select(
        "*",
        *aliased_columns(
            valid_to=F.lit(OPEN_END_DATE), is_current="true", stored="false"
        ),
    )
    supplier_window = Window.partitionBy("supplier_id")
    version_window = supplier_window.orderBy("valid_from")
    return (
        latest_stored.unionByName(incoming)
        .withColumn(
            "stored_from",
            F.max(F.expr("if(stored, valid_from, NULL)")).over(supplier_window),
        )
        .filter("stored OR stored_from IS NULL OR valid_from > stored_from")
        .withColumn("before", F.lag(F.expr(_TRACKED_ATTRIBUTES)).over(version_window))
        .filter(f"NOT before <=> {_TRACKED_ATTRIBUTES}")
        .withColumn("next_from", F.lead("valid_from").over(version_window))
        .filter("NOT stored OR next_from IS NOT NULL")
        .withColumns(
            {
                "valid_to": F.expr("least(valid_to, date_sub(next_from, 1))"),
                "is_current": F.expr("next_from IS NULL"),
            }
        )
        .select(*history.columns)
    )


def find_identity_clusters(tax_ids: DataFrame, master_map: DataFrame) -> DataFrame:
    """Cluster supplier IDs that are transitively connected by shared tax IDs.

    `tax_ids` pairs each `supplier_id` with every `inn` it has ever had. A cluster with a
    `master_count` above 1 spans several master suppliers and should be reviewed. Each supplier
    gets an edge only to the lowest supplier ID with the same tax ID, which avoids an all-pairs join.
    """
    supplier_tax_ids = materialize(
        tax_ids.select("supplier_id", "inn")
        .filter("supplier_id IS NOT NULL")
        .distinct()
    )
    min_id_by_inn = (
        supplier_tax_ids.filter("inn IS NOT NULL")
        .groupBy("inn")
        .agg(*aliased_columns(hub="min(supplier_id)"))
    )
    components = connected_components(
        lookup(supplier_tax_ids, min_id_by_inn, ["inn"], "inner").select(
            "supplier_id", "hub"
        )
    )
    members = materialize(
        supplier_tax_ids.join(
            components.withColumnRenamed("node", "supplier_id"), "supplier_id", "left"
        )
        .join(master_map.select("supplier_id", MASTER_ID_COL), "supplier_id", "left")
        .withColumn("cluster_id", F.coalesce("root", "supplier_id"))
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        *aliased_columns(
            cluster_size="count(DISTINCT supplier_id)",
            inn_count="count(DISTINCT inn)",
            master_count=f"count(DISTINCT {MASTER_ID_COL})",
        )
    )
    assignments = members.select("supplier_id", "cluster_id").distinct()
    return lookup(assignments, cluster_stats, ["cluster_id"]).select(
        "supplier_id", *cluster_stats.columns
    )
