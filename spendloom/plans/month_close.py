"""Month-end close of the OTIF mart and reporting of post-close corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import end_of_day, local_date
from spendloom.operators.common.compare import diff_by_key
from spendloom.operators.delivery.otif import compute_line_otif
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.receipts import get_effective_receipts
from spendloom.plans.model import Model
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse
from spendloom.streaming.events import get_latest_receipt_state

_RESULT_COLUMNS = [
    "planned_delivery_date",
    "qty_ordered",
    "qty_accepted_on_time",
    "is_otif",
]


def _build_mart(model: Model, events_df: DataFrame, as_of: date) -> DataFrame:
    receipts_df = get_effective_receipts(
        model.receipts, materialize(get_latest_receipt_state(events_df))
    )
    return compute_line_otif(model.lines, receipts_df, as_of, model.settings.otif_rule)


def close_month(
    warehouse: Warehouse, model: Model, events_df: DataFrame, last_day: date
) -> DataFrame:
    """Return a snapshot of the OTIF mart as of the end of `last_day`.

    The snapshot is stored once and never rebuilt. `events_df` holds the deduplicated events in the
    new format.
    """
    table_name = f"otif_closed_{last_day:%Y_%m}"
    current_release = warehouse.current()
    if table_name in current_release:
        return current_release[table_name]
    arrived_df = events_df.filter(local_date("arrived_at") <= last_day)
    return warehouse.store(
        table_name,
        _build_mart(model.seen_at(end_of_day(last_day)), arrived_df, last_day),
    )


def find_corrections_after_close(
    snapshot_df: DataFrame, model: Model, events_df: DataFrame, last_day: date
) -> DataFrame:
    """Return lines 'added', 'removed' or 'changed' since the close, with closed and current results."""
    return diff_by_key(
        snapshot_df, _build_mart(model, events_df, last_day), LINE_KEY, _RESULT_COLUMNS
    ).selectExpr(
        *LINE_KEY,
        "decode(difference, 'only_new', 'added', 'only_old', 'removed', 'changed') AS change",
        *(
            f"{side}.{col_name} AS {prefix}_{col_name}"
            for col_name in _RESULT_COLUMNS
            for side, prefix in (("old", "closed"), ("new", "current"))
        ),
    )
