"""Standard reports, computed from a model backed by either lazy or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.columns import aliased_columns, total
from spendloom.functions.dates import month_of
from spendloom.functions.decimals import money_total, round_decimal
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.rows import union_by_name
from spendloom.operators.delivery import definitions, ranking
from spendloom.operators.delivery.otif import compute_line_otif
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.receipts import with_receipt_totals
from spendloom.operators.model.suppliers import (
    MASTER_ID_COL,
    get_current_suppliers,
    get_suppliers_as_of,
)
from spendloom.operators.spend import prices, reconciliation, turnover
from spendloom.plans.model import Model


def supplier_rates(model: Model) -> DataFrame:
    """Compute OTIF rates over the delivery period for suppliers eligible for rating."""
    period = model.settings.delivery_period
    otif_df = model.planned_in(period).mart_otif_line
    return ranking.supplier_rates(
        otif_df, model.dim_supplier, period, model.settings.min_deliveries
    )


def supplier_value_rates(model: Model) -> DataFrame:
    """Compute `supplier_rates` together with the value-weighted rates."""
    settings = model.settings
    period = model.settings.delivery_period
    model = model.planned_in(period)
    otif_df = compute_line_otif(
        model.lines,
        model.receipts,
        settings.as_of,
        settings.otif_rule,
        carry=["amount_rub"],
    )
    return ranking.supplier_value_rates(
        otif_df, model.dim_supplier, period, settings.min_deliveries
    )


def otif_report(model: Model) -> DataFrame:
    """Rank suppliers by on-time, in-full (OTIF) delivery performance."""
    return ranking.ranking_report(supplier_rates(model), model.settings.delivery_period)


def peer_prices(model: Model, across_packs: bool = False) -> DataFrame:
    """Compare each supplier's prices in the price period with the median of the other suppliers."""
    period = model.settings.price_period
    lines_df = model.ordered_in(period).lines
    return prices.peer_prices(lines_df, period, across_packs, model.settings.min_peers)


def price_anomalies(
    model: Model, across_packs: bool = False, overpayments_only: bool = False
) -> DataFrame:
    """Find prices that deviate from the peer median beyond the anomaly threshold."""
    return prices.price_anomalies(
        peer_prices(model, across_packs),
        model.catalogue,
        get_suppliers_as_of(model.dim_supplier, model.settings.price_period.last),
        model.settings.anomaly_threshold,
        model.settings.top_anomalies,
        overpayments_only,
    )


def ordered_turnover(model: Model) -> DataFrame:
    """Compute ordered turnover per category and supplier over the spend period."""
    period = model.settings.spend_period
    return turnover.ordered_turnover(
        model.ordered_in(period).lines, model.catalogue, period
    )


def build_spend_concentration_report(model: Model) -> DataFrame:
    """Report how many suppliers account for the core share (e.g. 80%) of each category's spend."""
    suppliers_df = get_current_suppliers(model.dim_supplier)
    return turnover.concentration(
        ordered_turnover(model), suppliers_df, model.settings.core_pct
    )


def build_plan_price_variance_report(model: Model) -> DataFrame:
    """Report where actual prices exceeded planned prices over the spend period."""
    period = model.settings.spend_period
    return turnover.plan_variance(
        model.ordered_in(period).lines, model.catalogue, period
    )


def turnover_mart(model: Model) -> DataFrame:
    """Build the monthly mart of ordered, received and cancelled turnover."""
    return turnover.turnover_mart(model.lines, model.receipts, model.catalogue)


def build_supplier_monthly_report(model: Model) -> DataFrame:
    """Aggregate lines, receipts and OTIF results by master supplier and planned delivery month.

    Each row also includes the supplier's rank within its class.
    """
    lines_df = with_receipt_totals(
        model.lines.select(*LINE_KEY, MASTER_ID_COL, "planned_delivery_date"),
        model.receipts,
        arrivals="sum(receipts)",
        received="sum(qty_received)",
    )
    monthly_df = (
        union_by_name(
            [
                lines_df,
                model.mart_otif_line.select(
                    MASTER_ID_COL, "planned_delivery_date", "is_otif"
                ),
            ]
        )
        .groupBy(MASTER_ID_COL, month_of("planned_delivery_date"))
        .agg(
            *aliased_columns(
                line_count="count(order_id)",
                receipt_count=total("arrivals"),
                qty_received=round_decimal(total("received"), 28, 4),
                due_lines="count(is_otif)",
                otif_lines="count_if(is_otif)",
            )
        )
    )
    ranks_df = ranking.supplier_ranking(supplier_rates(model)).select(
        MASTER_ID_COL, "rank_in_class"
    )
    return lookup(monthly_df, ranks_df, [MASTER_ID_COL])


def build_master_review_report(model: Model, auto_mapping_df: DataFrame) -> DataFrame:
    """Compare each supplier code's master matched by tax ID with its master in the model.

    The turnover and rank are those of the master in the model.
    """
    turnover_df = model.lines.groupBy(MASTER_ID_COL).agg(
        *aliased_columns(ordered_rub=money_total("amount_rub", IS_ACTIVE))
    )
    ranks_df = ranking.supplier_ranking(supplier_rates(model)).select(
        MASTER_ID_COL, "rank_in_class"
    )
    mappings_df = auto_mapping_df.selectExpr(
        "supplier_id", f"{MASTER_ID_COL} AS auto_master_id"
    ).join(
        model.map_supplier_master.select("supplier_id", MASTER_ID_COL, "match_rule"),
        "supplier_id",
    )
    enriched_df = lookup(
        lookup(mappings_df, turnover_df, [MASTER_ID_COL]), ranks_df, [MASTER_ID_COL]
    )
    return enriched_df.select(
        *mappings_df.columns, "ordered_rub", "rank_in_class"
    ).fillna(0, "ordered_rub")


def turnover_bridge(model: Model) -> DataFrame:
    """Reconcile the turnover reported by purchasing with that reported by finance."""
    return reconciliation.turnover_bridge(
        model.raw["po_lines"],
        model.order_lookup,
        model.lines,
        model.receipts,
        model.catalogue,
        model.fx_rate_daily,
        model.settings.financial_year,
    )


def build_otif_definitions_report(model: Model) -> DataFrame:
    """Compare delivery metrics under the different definitions that departments use."""
    period = model.settings.delivery_period
    model = model.planned_in(period)
    return definitions.ladder(model.lines, model.receipts, period, model.settings.as_of)
