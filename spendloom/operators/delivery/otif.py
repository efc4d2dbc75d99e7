"""The line-level OTIF mart that all delivery reports are built on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.columns import Expression
from spendloom.operators.model.lines import IS_ACTIVE, LINE_KEY
from spendloom.operators.model.receipts import (
    IS_ACCEPTED,
    IS_NOT_REJECTED,
    with_receipt_totals,
)
from spendloom.operators.model.suppliers import MASTER_ID_COL

LINE_INPUT_COLUMNS = [
    *LINE_KEY,
    MASTER_ID_COL,
    "planned_delivery_date",
    "qty",
    "status",
]
OTIF_FLAGS = ["is_delivered", "is_on_time", "is_in_full", "is_otif"]


@dataclass(frozen=True)
class OtifRule:
    """Criteria for on-time, in-full delivery. Both settings vary by department.

    Attributes:
        tolerance_days: Days after the planned date that still count as on time.
        count_partial: Whether a partially rejected receipt counts in full. The export does not
            include the accepted quantity, so such receipts are excluded by default.
    """

    tolerance_days: int = 0
    count_partial: bool = False

    @property
    def deadline(self) -> str:
        """SQL expression for the last date that counts as on time."""
        return f"date_add(planned_delivery_date, {self.tolerance_days})"

    def accepted_qty(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the accepted quantity of a line."""
        acceptance_filter = IS_NOT_REJECTED if self.count_partial else IS_ACCEPTED
        return f"coalesce(sum(qty_received) FILTER (WHERE {acceptance_filter} AND {condition}), 0)"

    def timely_qty(self, date_col: str = "received_date_msk") -> str:
        """Return a SQL aggregate for the accepted quantity received by the deadline."""
        return self.accepted_qty(f"{date_col} <= {self.deadline}")


STRICT_OTIF_RULE = OtifRule()


def filter_receipts_as_of(receipts: DataFrame, as_of: date) -> DataFrame:
    """Return the receipts dated on or before `as_of`."""
    return receipts.filter(f"received_date_msk <= DATE '{as_of}'")


def select_due_lines(
    lines: DataFrame, as_of: date, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the active lines due on or before `as_of`, with the mart's input columns."""
    due_lines = lines.filter(f"{IS_ACTIVE} AND planned_delivery_date <= DATE '{as_of}'")
    return due_lines.selectExpr(*LINE_INPUT_COLUMNS, *carry)


def compute_line_otif(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: date,
    rule: OtifRule = STRICT_OTIF_RULE,
    carry: Sequence[str] = (),
    **receipt_aggs: Expression,
) -> DataFrame:
    """Compute OTIF flags for every active line due by `as_of`.

    A line without receipts fails every check instead of being excluded from averages. Early and
    excess deliveries are not penalised, so `is_otif` is not `is_on_time AND is_in_full`: a late
    surplus fails only `is_on_time`. Line columns in `carry` and any extra `receipt_aggs` are
    appended, which avoids joining the mart back to the fact tables.
    """
    return with_receipt_totals(
        select_due_lines(lines, as_of, carry).drop("status"),
        filter_receipts_as_of(receipts, as_of),
        timely=rule.timely_qty(),
        accepted=rule.accepted_qty(),
        received="coalesce(sum(qty_received), 0)",
        first_receipt_date="min(received_date_msk)",
        last_receipt_date="max(received_date_msk)",
        **receipt_aggs,
    ).selectExpr(
        *LINE_KEY,
        MASTER_ID_COL,
        "planned_delivery_date",
        "qty AS qty_ordered",
        "try_cast(timely AS DECIMAL(18, 4)) AS qty_accepted_on_time",
        "try_cast(received AS DECIMAL(18, 4)) AS qty_received_total",
        "first_receipt_date",
        "last_receipt_date",
        "received > 0 AS is_delivered",
        f"coalesce(last_receipt_date <= {rule.deadline}, false) AS is_on_time",
        "accepted >= qty AS is_in_full",
        "timely >= qty AS is_otif",
        f"DATE '{as_of}' AS as_of_date",
        *carry,
        *receipt_aggs,
    )
