"""Write, validate and read the star schema."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from spendloom.functions.columns import all_not_null, aliased_columns, total
from spendloom.functions.dates import Period
from spendloom.functions.decimals import round_decimal
from spendloom.operators.common.joins import broadcast_if_small, estimate_size_bytes
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.delivery.otif import (
    OTIF_FLAGS,
    OtifRule,
    select_due_lines,
    compute_line_otif,
)
from spendloom.operators.model.line_fact import LINE_DQ_FLAGS
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.master_review import corrected_map
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.operators.quality.constraints import ConstraintError, integrity
from spendloom.plans.model import Model
from spendloom.session import run_concurrently, get_shuffle_partitions
from spendloom.settings import DEFAULT_SETTINGS, Settings
from spendloom.sources.layout import build_monthly_layout
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease, Release, Warehouse

SUPPLIER_DECISIONS_TABLE = "supplier_decisions"
# Facts use one bucket per shuffle partition, capped at one per this many bytes of the line extract.
MIN_BUCKET_BYTES = 128 * 2**20


@dataclass(frozen=True)
class TableSpec:
    """A table's primary key, control total expression and foreign keys by parent table."""

    key: list[str]
    control: str
    parents: Mapping[str, list[str]] = field(default_factory=dict)


DIMENSIONS = {
    "dim_uom": TableSpec(["uom_code"], "factor_to_base"),
    "map_supplier_master": TableSpec(["supplier_id"], "int(is_duplicate)"),
    "dim_supplier": TableSpec(
        ["supplier_sk"], "int(is_current)", {"map_supplier_master": [MASTER_ID_COL]}
    ),
    "dim_item": TableSpec(["item_id"], "int(is_in_catalog)", {"dim_uom": ["uom_code"]}),
    "fx_rate_daily": TableSpec(["currency", "rate_date"], "rate_to_rub"),
}
FACTS = {
    "fct_po_line": TableSpec(
        LINE_KEY,
        "amount_rub",
        {
            "map_supplier_master": ["supplier_id"],
            "dim_supplier": ["supplier_sk"],
            "dim_item": ["item_id"],
            "dim_uom": ["uom_code"],
        },
    ),
    "fct_receipt": TableSpec(["receipt_id"], "qty_received", {"fct_po_line": LINE_KEY}),
    "mart_otif_line": TableSpec(LINE_KEY, "qty_ordered", {"fct_po_line": LINE_KEY}),
}
MODEL_TABLES = DIMENSIONS | FACTS


def build_release_metadata(as_of: date, rule: OtifRule) -> dict[str, str | int]:
    """Return the metadata for a release's `position`: the mart's as-of date and OTIF rule."""
    return {"as_of": str(as_of), **asdict(rule)}


def get_release_otif_rule(release: Release) -> OtifRule:
    """Read the OTIF rule from the release metadata, using defaults for missing fields."""
    defaults = asdict(OtifRule())
    return OtifRule(
        **{name: release.position.get(name, defaults[name]) for name in defaults}
    )


def materialize_fact_inputs(model: Model) -> Model:
    """Return the model with the three fact inputs materialized for reuse downstream."""
    model = model.materialized("counted_lines", "receipts", "orders_with_history")
    return model.using(
        latest_lines=model.counted_lines, orders=model.orders_with_history
    )


def materialize_fact_inputs_with_rejects(
    model: Model, dimensions_draft: DraftRelease | None = None
) -> Model:
    """Like `materialize_fact_inputs`, but also collect line and receipt rejects in the same pass.

    A full build passes `dimensions_draft`. The dimensions are then written first, so the orders
    do not recompute them, and receipt validation is deferred to `write_facts`, which does it
    while linking the receipts to the stored lines.
    """

    def materialize_lines(base_model: Model) -> Model:
        base_model = base_model.materialized("orders_with_history")
        base_model = base_model.using(orders=base_model.orders_with_history)
        return base_model.using(
            order_lookup=base_model.order_lookup
        ).with_screened_lines()

    if dimensions_draft is not None:
        return materialize_lines(write_dimensions(dimensions_draft, model))
    materialize_receipts = partial(model.materialized, "screened_receipts")
    lines_model, receipts_model = run_concurrently(
        model.spark, partial(materialize_lines, model), materialize_receipts
    )
    return lines_model.using(screened_receipts=receipts_model.screened_receipts)


def apply_supplier_decisions(draft: DraftRelease, model: Model) -> Model:
    """Return the model with any stored supplier decisions applied to its master mapping."""
    if SUPPLIER_DECISIONS_TABLE not in draft:
        return model
    master_map, invalid_decisions = corrected_map(
        model.map_supplier_master, draft[SUPPLIER_DECISIONS_TABLE]
    )
    draft.replace("invalid_supplier_decisions", invalid_decisions)
    return model.using(map_supplier_master=materialize(master_map))


def build_line_total_aggs() -> list[Column]:
    """Return the line fact aggregates that are stored in the release metadata."""
    return aliased_columns(
        lines="count(*)",
        flagged_lines=f"count_if({' OR '.join(LINE_DQ_FLAGS)})",
        turnover_rub=total("amount_rub", where=IS_ACTIVE).cast("string"),
    )


def write_dimensions(draft: DraftRelease, model: Model) -> Model:
    """Write the five dimension and mapping tables, and return a model backed by them."""
    for name in ("dim_uom", "dim_item", "fx_rate_daily", "map_supplier_master"):
        draft.replace(name, getattr(model, name))
    model = model.using(map_supplier_master=draft["map_supplier_master"])
    draft.replace("dim_supplier", model.dim_supplier)
    items = draft["dim_item"]
    return model.using(
        catalogue=broadcast_if_small(items.filter("is_in_catalog"), items),
        fx_rate_daily=draft["fx_rate_daily"],
        dim_supplier=draft["dim_supplier"],
    )


def write_mart(draft: DraftRelease, mart: DataFrame, num_buckets: int = 0) -> None:
    """Write the OTIF mart, partitioned by planned month and optionally bucketed like the facts."""
    layout = build_monthly_layout(
        "planned_delivery_date", LINE_KEY, num_buckets, unique=True
    )
    draft.replace("mart_otif_line", mart, layout)


def write_facts(draft: DraftRelease, model: Model, as_of: date) -> Model:
    """Write both facts and the mart, partitioned by month, and return a model backed by them.

    All three are bucketed identically, so lines join to receipts without a shuffle. Bucketing on
    the full line key avoids skew from large orders. The metrics from `build_line_total_aggs` are
    observed during the write and added to the release metadata.
    """
    max_buckets = math.ceil(
        estimate_size_bytes(model.raw["po_lines"]) / MIN_BUCKET_BYTES
    )
    num_buckets = max(1, min(get_shuffle_partitions(model.spark), max_buckets))
    observation = Observation()
    layout = build_monthly_layout("order_date", LINE_KEY, num_buckets)
    draft.replace(
        "fct_po_line",
        model.fct_po_line,
        layout,
        [observation, *build_line_total_aggs()],
    )
    model = model.using(lines=draft["fct_po_line"]).with_linked_receipts()
    layout = build_monthly_layout("received_date_msk", LINE_KEY, num_buckets)
    draft.replace("fct_receipt", model.fct_receipt, layout)
    write_mart(
        draft, model.using(receipts=draft["fct_receipt"]).judged(as_of), num_buckets
    )
    draft.position |= observation.get
    return model


def check_integrity(
    release: Mapping[str, DataFrame],
    tables: Mapping[str, TableSpec],
    whole: bool = True,
) -> list[Row]:
    """Count the `duplicates` and `orphans` in the given tables, returning one row per table.

    Set `whole` for complete fact tables, whose line keys are compared bucket by bucket. Subsets
    are checked in a single scan.
    """
    primary_keys = {name: spec.key for name, spec in tables.items()}
    foreign_keys = {name: spec.parents for name, spec in tables.items()}
    return integrity(
        release, primary_keys, foreign_keys, LINE_KEY if whole else ()
    ).collect()


def require_integrity(
    release: Mapping[str, DataFrame],
    tables: Mapping[str, TableSpec],
    whole: bool = True,
) -> None:
    """Raise `ConstraintError` if there are duplicates or orphans."""
    results = check_integrity(release, tables, whole)
    if violations := [row for row in results if row.duplicates or row.orphans]:
        raise ConstraintError(f"The model is inconsistent: {violations}")


def write_star_schema_draft(draft: DraftRelease, model: Model) -> Model:
    """Write the eight tables and the rejected rows, and return the model that produced them."""
    model = materialize_fact_inputs_with_rejects(
        apply_supplier_decisions(draft, model), draft
    )
    model = write_facts(draft, model, model.settings.as_of)
    draft.replace("fact_rejects", model.keyed_rejects)
    draft.position |= build_release_metadata(
        model.settings.as_of, model.settings.otif_rule
    )
    return model


def publish_star_schema(draft: DraftRelease) -> Release:
    """Publish the draft, or raise `ConstraintError` on a primary or foreign key violation."""
    require_integrity(draft, MODEL_TABLES)
    return draft.publish()


def build_star_schema(warehouse: Warehouse, model: Model) -> Release:
    """Rebuild the eight tables and the rejected rows, and publish if integrity checks pass."""
    with warehouse.draft() as draft:
        write_star_schema_draft(draft, model)
        return publish_star_schema(draft)


def build_otif_mart(warehouse: Warehouse, model: Model, as_of: date) -> Release:
    """Publish only the mart, after checking it has exactly the due lines and no null OTIF flags."""
    due_lines = materialize(select_due_lines(model.lines, as_of))
    with warehouse.draft() as draft:
        write_mart(
            draft,
            compute_line_otif(
                due_lines, model.receipts, as_of, model.settings.otif_rule
            ),
        )
        mart_keys = draft["mart_otif_line"].select(
            *LINE_KEY, *aliased_columns(is_judged=all_not_null(OTIF_FLAGS))
        )
        # Requiring exactly one row per key on each side checks row count, uniqueness and
        # referential integrity in one pass.
        mismatch_count = (
            union_by_name([mart_keys, due_lines.select(*LINE_KEY)])
            .groupBy(*LINE_KEY)
            .agg(
                *aliased_columns(
                    fits="count(*) = 2 AND count(is_judged) = 1 AND bool_and(is_judged)"
                )
            )
            .filter("NOT fits")
            .count()
        )
        if mismatch_count:
            raise ConstraintError(
                f"mart_otif_line and the line fact differ on {mismatch_count} keys"
            )
        return draft.publish(**build_release_metadata(as_of, model.settings.otif_rule))


def compute_control_totals(release: Release) -> DataFrame:
    """Return the row count and control total of each model table."""
    return union_by_name(
        release[name].agg(
            *aliased_columns(
                table_name=f"'{name}'",
                row_count="count(*)",
                control_sum=round_decimal(total(spec.control), 38, 6),
            )
        )
        for name, spec in MODEL_TABLES.items()
    )


class StoredModel(Model):
    """A model that reads its tables from a release instead of recomputing them.

    It uses the release's as-of date and OTIF rule. `raw` is only needed for source data checks.
    The job that built the release can pass additional tables as `precomputed`.
    """

    def __init__(
        self,
        release: Release,
        settings: Settings = DEFAULT_SETTINGS,
        raw: Mapping[str, DataFrame] | None = None,
        **precomputed: DataFrame,
    ):
        if "as_of" not in release.position:
            raise LookupError(f"No model has been published in {release.folder.path}")
        as_of = date.fromisoformat(release.position["as_of"])
        super().__init__(
            raw or {},
            replace(settings, as_of=as_of, otif_rule=get_release_otif_rule(release)),
        )
        self._release = release
        self._give({name: release[name] for name in MODEL_TABLES} | precomputed)
        self._give(
            {
                "catalogue": self.dim_item.filter("is_in_catalog"),
                "lines": self._with_units(self.fct_po_line),
                "receipts": self.fct_receipt,
            }
        )

    @property
    def spark(self) -> SparkSession:
        return self._release.folder.spark

    def ordered_in(self, period: Period) -> Model:
        """Prune the line fact to the monthly partitions that overlap the period."""
        return self.using(
            lines=self._with_units(self._release.read("fct_po_line", period))
        )

    def planned_in(self, period: Period) -> Model:
        """Prune the mart to the monthly partitions that overlap the period."""
        return self.using(mart_otif_line=self._release.read("mart_otif_line", period))

    def _with_units(self, line_fact: DataFrame) -> DataFrame:
        return line_fact.join(self.dim_uom.drop("uom_name"), "uom_code")
