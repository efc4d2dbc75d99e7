"""The star schema as a graph of lazy DataFrames over the raw tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import Period
from spendloom.operators.common.joins import (
    KeySet,
    broadcast_if_small,
    has_hot_key,
    lookup,
)
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.delivery.otif import compute_line_otif
from spendloom.operators.model import (
    items,
    line_fact,
    lines,
    rates,
    receipts,
    staging,
    suppliers,
)
from spendloom.operators.model.lines import LINE_KEY, filter_by_line_keys
from spendloom.session import run_concurrently
from spendloom.settings import DEFAULT_SETTINGS, Settings
from spendloom.sources.parquet import ParquetInputs
from spendloom.sources.scratch import materialize


class Model:
    """The star schema tables, each planned on first access and computed only by a Spark action.

    A report over `lines` therefore reads only the columns and runs only the joins it needs. `using`
    overrides any table with a stored copy, which all downstream tables then read from.
    """

    def __init__(
        self, raw_tables: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
    ):
        self.raw = raw_tables
        self.settings = settings
        self._staged: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self.raw["po_lines"].sparkSession

    def staged(self, name: str) -> DataFrame:
        """Return a raw table with its columns parsed to their target types."""
        if name not in self._staged:
            self._staged[name] = staging.parse_columns(self.raw[name])
        return self._staged[name]

    def using(self, **tables: DataFrame) -> Model:
        """Return a copy of this model with the given tables overriding the derived ones.

        Overrides are left unfiltered when the model is later filtered by time or by line key.
        """
        unknown_names = [name for name in tables if not hasattr(Model, name)]
        if unknown_names:
            raise ValueError(f"The model has no tables {unknown_names}")
        return self._over()._give(tables)

    def materialized(self, *names: str) -> Model:
        """Return a model with the named tables materialized concurrently, for repeated reads."""

        def materialize_table(name: str) -> DataFrame:
            return (
                self._given[name]
                if name in self._given
                else materialize(getattr(self, name))
            )

        tables = run_concurrently(
            self.spark, *(partial(materialize_table, name) for name in names)
        )
        return self.using(**dict(zip(names, tables)))

    def with_screened_lines(self) -> Model:
        """Return a model with validated lines materialized once for the line fact and the rejects.

        Order headers are joined in the task that sorts the line versions, unless `order_id` is skewed.
        """
        validated_df, overrides = self.screened_lines, {}
        if self._has_huge_order:
            validated_df = materialize(validated_df)
        else:
            orders_df = self.using(orders=self.orders_with_history).order_lookup
            joined_df = materialize(
                line_fact.join_order_headers(validated_df, orders_df)
            )
            validated_df = joined_df.filter("ifnull(header_no, 1) = 1").select(
                *validated_df.columns
            )
            valid_df = joined_df.filter("is_valid").drop("is_valid")
            pricing_inputs = valid_df, None, self.dim_uom, self.unusable_items
            overrides["fct_po_line"] = self._completed(
                line_fact.build_priced_lines(*pricing_inputs)
            )
            overrides["unpriced_lines"] = line_fact.unpriced_lines(*pricing_inputs)
        return self.using(
            latest_lines=validated_df.filter("is_valid").drop("is_valid"),
            invalid_lines=validated_df.filter("NOT is_valid").select(*LINE_KEY),
            **overrides,
        )

    def with_linked_receipts(self) -> Model:
        """Return a model with the join of receipts to `lines` materialized once for reuse.

        If the receipts are already overridden, the model is returned unchanged.
        """
        if self._given.keys() & {"receipts", "screened_receipts"}:
            return self
        is_skewed = has_hot_key(self.raw["receipts"], LINE_KEY)
        joined_df = materialize(
            receipts.join_receipts_to_lines(
                self.staged("receipts"), self.lines, is_skewed
            )
        )
        fact_df, rejected_df, unmatched_df = receipts.split_receipts(joined_df)
        return self.using(
            screened_receipts=joined_df.select(*self.screened_receipts.columns),
            fct_receipt=fact_df,
            rejected_receipts=rejected_df,
            parked_receipts=unmatched_df,
        )

    def reopened(self) -> Model:
        """Return a new model over the same inputs, with no overrides or cached plans."""
        return Model(self.raw, self.settings)

    def seen_at(self, cutoff: datetime) -> Model:
        """Return a model limited to line rows updated up to `cutoff`, in business time."""
        filtered_lines_df = staging.filter_updated_between(
            self.raw["po_lines"], datetime.min, cutoff
        )
        return self._over(po_lines=filtered_lines_df)

    def ordered_in(self, period: Period) -> Model:
        """Return a model containing at least the lines ordered in `period`.

        Other orders are filtered out before parsing and sorting. An order is kept or dropped with
        all its line versions, so a superseded version can never be picked as the latest.
        """
        headers_df = self.raw["po_headers"].filter(
            staging.raw_period_predicate("order_dttm_msk", period)
        )
        order_ids_df = broadcast_if_small(headers_df, headers_df.select("order_id"))
        raw_lines_df = self.raw["po_lines"].join(order_ids_df, "order_id", "left_semi")
        return self._over(po_headers=headers_df, po_lines=raw_lines_df)

    def planned_in(self, period: Period) -> Model:
        """Return a model containing at least the lines planned for delivery in `period`.

        As in `ordered_in`, whole orders are kept or dropped.
        """
        planned_df = self.raw["po_lines"].filter(
            staging.raw_period_predicate("planned_delivery_date", period)
        )
        order_ids_df = planned_df.select("order_id")
        distinct_ids_df = broadcast_if_small(order_ids_df.distinct(), order_ids_df)
        return self._over(
            **{
                name: lookup(self.raw[name], distinct_ids_df, ["order_id"], "left_semi")
                for name in ("po_headers", "po_lines", "receipts")
            }
        )

    def only_lines(self, line_keys: KeySet) -> Model:
        """Return a model limited to the given lines, with their headers, versions and receipts."""

        def filter_table(raw_df: DataFrame) -> DataFrame:
            return filter_by_line_keys(
                raw_df, line_keys, staging.parse_column("line_no")
            )

        return self._over(
            po_headers=KeySet(line_keys.rows, ["order_id"]).keep(
                self.raw["po_headers"]
            ),
            po_lines=filter_table(self.raw["po_lines"]),
            receipts=filter_table(self.raw["receipts"]),
        )

    def _over(self, **raw_overrides: DataFrame) -> Model:
        model = Model(
            ChainMap(raw_overrides, self.raw) if raw_overrides else self.raw,
            self.settings,
        )
        model._staged = {
            name: df for name, df in self._staged.items() if name not in raw_overrides
        }
        return model._give(self._given)

    def _give(self, tables: Mapping[str, DataFrame]) -> Model:
        self._given |= tables
        vars(self).update(tables)
        return self

    @cached_property
    def dim_uom(self) -> DataFrame:
        """Units of measure with their base unit and conversion factor."""
        return self.staged("uom")

    @cached_property
    def map_supplier_master(self) -> DataFrame:
        """The mapping from supplier code to master supplier."""
        return suppliers.build_master_map(self.staged("supplier_cards"))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        """The supplier dimension, with the version history of each master supplier."""
        return suppliers.build_supplier_dimension(
            self.staged("supplier_cards"), self.map_supplier_master
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        """Items with a usable item card."""
        item_cards_df = self.staged("item_cards")
        return broadcast_if_small(
            items.catalogue(item_cards_df, self.dim_uom), item_cards_df
        )

    @cached_property
    def unusable_items(self) -> DataFrame:
        """Items with an incomplete item card."""
        item_cards_df = self.staged("item_cards")
        return broadcast_if_small(
            items.unusable_items(item_cards_df, self.dim_uom), item_cards_df
        )

    @cached_property
    def dim_item(self) -> DataFrame:
        """The item dimension: the catalogue plus placeholder rows for ordered items without a card."""
        item_cards_df = self.staged("item_cards")
        lines_df = self.staged("po_lines")
        return items.build_item_dimension(item_cards_df, self.dim_uom, lines_df)

    @cached_property
    def fx_rate_daily(self) -> DataFrame:
        """The exchange rate for every currency and calendar day."""
        return rates.build_daily_rates(self.staged("fx_rates"), self.settings.calendar)

    def _conformed(self, headers_df: DataFrame) -> DataFrame:
        master_map_df = broadcast_if_small(
            self.map_supplier_master, self.raw["supplier_cards"]
        )
        return line_fact.conform_orders(
            headers_df,
            master_map_df,
            self.fx_rate_daily,
            self.settings.suspect_currencies,
        )

    @cached_property
    def orders(self) -> DataFrame:
        """All order headers, enriched with their master supplier and exchange rate."""
        return self._conformed(self.staged("po_headers"))

    @cached_property
    def order_lookup(self) -> DataFrame:
        """`orders` as a lookup table for joins with lines, broadcast if small enough."""
        return broadcast_if_small(self.orders, self.raw["po_headers"])

    @cached_property
    def orders_with_history(self) -> DataFrame:
        """`orders` with the supplier version in effect on the order date."""
        headers_df = self.staged("po_headers")
        supplier_cards_df = self.staged("supplier_cards")
        return self._conformed(
            line_fact.with_supplier_history(
                headers_df,
                supplier_cards_df,
                self.map_supplier_master,
                self.dim_supplier,
            )
        )

    @cached_property
    def valid_line_rows(self) -> DataFrame:
        """All valid versions of all lines, including duplicates."""
        return lines.filter_valid_rows(self.staged("po_lines"))

    @cached_property
    def latest_lines(self) -> DataFrame:
        """The latest valid version of each line."""
        return lines.get_latest_versions(self.valid_line_rows)

    @cached_property
    def invalid_lines(self) -> DataFrame:
        """The keys of lines that have an invalid row. May contain duplicates."""
        return lines.filter_invalid_rows(self.staged("po_lines")).select(*LINE_KEY)

    @cached_property
    def _has_huge_order(self) -> bool:
        return has_hot_key(self.raw["po_lines"], ["order_id"])

    @cached_property
    def counted_lines(self) -> DataFrame:
        """A variant of `latest_lines` for jobs that use `version_cnt` or join all lines to orders."""
        if "latest_lines" in self._given:
            return self.latest_lines
        return lines.get_latest_versions_with_count(
            self.valid_line_rows, self._has_huge_order
        )

    @cached_property
    def line_values(self) -> DataFrame:
        """A variant of `latest_lines` for jobs that need only the monetary value of each line."""
        if "latest_lines" in self._given:
            return self.latest_lines
        return lines.get_latest_values(self.valid_line_rows, self._has_huge_order)

    @cached_property
    def screened_lines(self) -> DataFrame:
        """`latest_lines` and `invalid_lines` in one table, for jobs that need both."""
        return lines.validate_and_deduplicate_lines(
            self.staged("po_lines"), self._has_huge_order
        )

    def priced(self, versions_df: DataFrame) -> DataFrame:
        """Join the given line versions to their orders and compute their amounts in roubles."""
        return line_fact.build_priced_lines(
            versions_df, self.order_lookup, self.dim_uom, self.unusable_items
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The line fact rows, without the columns that require additional joins."""
        return self.priced(self.latest_lines)

    @cached_property
    def fct_po_line(self) -> DataFrame:
        """The complete order line fact table."""
        priced_df = self.using(orders=self.orders_with_history).priced(
            self.counted_lines
        )
        return self._completed(priced_df)

    def _completed(self, priced_df: DataFrame) -> DataFrame:
        # Pruning names and categories lets a catalogue several times as large still be broadcast.
        base_units_df = self.catalogue[["item_id", "base_uom"]]
        item_ids_df = self.raw["item_cards"][["item_id"]]
        return line_fact.build_line_fact(
            priced_df, broadcast_if_small(base_units_df, item_ids_df)
        )

    @cached_property
    def screened_receipts(self) -> DataFrame:
        """All source receipts, flagged as valid or invalid."""
        return receipts.screened_receipts(self.staged("receipts"))

    @cached_property
    def receipts(self) -> DataFrame:
        """All valid receipts, including those with no matching line."""
        return receipts.filter_valid_receipts(self.screened_receipts)

    @cached_property
    def fct_receipt(self) -> DataFrame:
        """The receipt fact table."""
        return receipts.build_receipt_fact(self.receipts, self.lines)

    @cached_property
    def parked_receipts(self) -> DataFrame:
        """Valid receipts with no matching line."""
        return lookup(self.receipts, self.lines, LINE_KEY, "left_anti")

    def judged(self, as_of: date) -> DataFrame:
        """Compute the OTIF mart as of the given date, using the configured OTIF rule."""
        return compute_line_otif(
            self.lines, self.receipts, as_of, self.settings.otif_rule
        )

    @cached_property
    def mart_otif_line(self) -> DataFrame:
        """The OTIF result of every due line."""
        return self.judged(self.settings.as_of)

    @cached_property
    def rejected_receipts(self) -> DataFrame:
        """Source receipts excluded from the receipt fact, with the rejection reason."""
        return receipts.rejected_receipts(self.screened_receipts, self.lines)

    @cached_property
    def unpriced_lines(self) -> DataFrame:
        """Valid lines excluded from the line fact, with the rejection reason."""
        return line_fact.unpriced_lines(
            self.latest_lines, self.order_lookup, self.dim_uom, self.unusable_items
        )

    @cached_property
    def fact_rejects(self) -> DataFrame:
        """Lines and receipts excluded from the fact tables, with the rejection reason."""
        reject_dfs = [
            self.rejected_receipts,
            self.invalid_lines.selectExpr(*LINE_KEY, "'invalid_line_row' AS reason"),
            self.unpriced_lines,
        ]
        return union_by_name(reject_dfs).distinct()

    @cached_property
    def keyed_rejects(self) -> DataFrame:
        """`fact_rejects` with a surrogate `reject_id` for storage, as its natural keys may be null."""
        return self.fact_rejects.withColumn(
            "reject_id", F.md5(F.to_json(F.struct("*")))
        )


def open_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Model:
    """Create a model over a directory of Parquet input tables."""
    return Model(ParquetInputs(spark, data_dir), settings)
