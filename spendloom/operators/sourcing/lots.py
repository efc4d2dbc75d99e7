"""Tender lots, fetched one tender at a time, and checks that orders went to the lot winners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.dates import local_date
from spendloom.functions.payloads import extract_field, parse_json_array
from spendloom.operators.common.joins import lookup
from spendloom.operators.common.ordered import with_running_totals
from spendloom.operators.common.rows import DedupRule, computed_once
from spendloom.operators.model.lines import IS_ACTIVE
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.sources.scratch import materialize

LOT_KEY = ["tender_id", "lot_id"]
LOT_COLUMNS = [*LOT_KEY, "item_id", "qty", "winner_inn", "order_id", "run_id"]
ATTEMPT_KEY = ["run_id", "tender_id", "attempt_no"]
ATTEMPT_ORDER = ["fetched_at", "run_id", "attempt_no"]

# Take each lot from the latest response containing it, so lots omitted later are retained.
LOT_DEDUP_RULE = DedupRule(LOT_KEY, [*ATTEMPT_ORDER, "place"])
# Within a tender's latest run, prefer a successful attempt and fall back to the last error.
FETCH_DEDUP_RULE = DedupRule(
    ["tender_id"], ["run_id", "succeeded", "fetched_at", "attempt_no"]
)

MAX_REQUESTS_PER_MINUTE = 100
MAX_FAILED_SHARE = 0.01
RECHECK_AFTER_DAYS = 30
OPEN_STATUSES = ("collecting", "evaluating")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse `lots`, which is null unless HTTP 200 with a valid array."""
    lots = F.when(F.expr("http_status = 200"), parse_json_array("payload"))
    return computed_once(responses.distinct().withColumn("lots", lots))


def explode_lots(parsed_responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per lot, with the `LOT_DEDUP_RULE` columns."""
    return (
        parsed_responses.selectExpr(
            "tender_id", *ATTEMPT_ORDER, "posexplode(lots) AS (place, lot)"
        )
        .select(
            "tender_id",
            *aliased_columns(
                lot_id=extract_field("lot", "lotId"),
                item_id=extract_field("lot", "itemId"),
                qty=extract_field("lot", "qty", "DECIMAL(18, 4)"),
                winner_inn=extract_field("lot", "winnerInn"),
                order_id=extract_field("lot", "orderId"),
            ),
            *LOT_DEDUP_RULE.order,
        )
        .filter("lot_id IS NOT NULL")
    )


def get_attempt_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Return a `succeeded` flag for each fetch attempt, with an `error` message for failures."""
    error_expr = """CASE WHEN http_status != 200 THEN concat('HTTP ', http_status)
                    WHEN lots IS NULL THEN 'payload is not a JSON array' END"""
    return parsed_responses.select(
        "tender_id",
        *ATTEMPT_ORDER,
        *aliased_columns(succeeded="lots IS NOT NULL", error=error_expr),
    )


def build_fetch_queue(
    tenders: DataFrame, parsed_responses: DataFrame, plan_date: date
) -> DataFrame:
    """Schedule the next lot fetch for each current tender, with its `reason`.

    A tender is due immediately if it was never fetched successfully ('new'), has changed since
    the last fetch ('changed') or is still open ('active'). All others are rechecked
    `RECHECK_AFTER_DAYS` days after their last successful fetch.
    """
    attempt_expr = f"struct({', '.join(ATTEMPT_ORDER)}) AS attempt"
    attempts = materialize(
        parsed_responses.selectExpr(
            "tender_id", attempt_expr, "http_status", "lots IS NOT NULL AS succeeded"
        )
    )
    latest_successes = (
        attempts.filter("succeeded")
        .groupBy("tender_id")
        .agg(*aliased_columns(success="max(attempt)", loaded_run="max(attempt.run_id)"))
    )
    failures_since_success = (
        lookup(attempts, latest_successes, ["tender_id"])
        .filter("success IS NULL OR attempt > success")
        .groupBy("tender_id")
        .agg(
            *aliased_columns(
                failures="count(*)", last_error_status="max_by(http_status, attempt)"
            )
        )
    )
    reason_expr = f"""CASE WHEN success IS NULL THEN 'new'
                      WHEN loaded_run < valid_from_run THEN 'changed'
                      WHEN status IN {OPEN_STATUSES} THEN 'active' ELSE 'recheck' END"""
    recheck_date = F.date_add(local_date("loaded_at"), RECHECK_AFTER_DAYS)
    return (
        tenders.filter("is_current AND NOT is_deleted")
        .join(latest_successes, "tender_id", "left")
        .join(failures_since_success, "tender_id", "left")
        .selectExpr(
            "portal",
            "tender_id",
            "status",
            "success.fetched_at AS loaded_at",
            "ifnull(failures, 0) AS failed_attempts",
            "last_error_status",
            f"{reason_expr} AS reason",
        )
        .withColumn(
            "due_on",
            F.greatest(
                F.when(F.expr("reason = 'recheck'"), recheck_date), F.lit(plan_date)
            ),
        )
    )


def _compute_peak_request_rate(responses: DataFrame) -> DataFrame:
    """Compute each run's peak request count over a sliding 60-second window.

    Each request emits +1 at its fetch time and -1 a minute later. The peak is the maximum
    running total of these deltas.
    """
    deltas_expr = (
        "stack(2, fetched_at, 1, fetched_at + INTERVAL 60 SECONDS, -1) AS (at, effect)"
    )
    net_deltas = (
        responses.selectExpr("run_id", deltas_expr)
        .groupBy("run_id", "at")
        .agg(*aliased_columns(step="sum(effect)"))
    )
    return (
        with_running_totals(net_deltas, ["run_id"], ["at"], load="step")
        .groupBy("run_id")
        .agg(*aliased_columns(peak_per_minute="max(load)"))
    )


def compute_run_metrics(parsed_responses: DataFrame) -> DataFrame:
    """Summarize failures, throttling, expired tokens and peak request rate per download run."""
    count_exprs = {
        "requests": "count(*)",
        "throttled": "count_if(http_status = 429)",
        "unauthorized": "count_if(http_status = 401)",
    }
    tender_metrics = parsed_responses.groupBy("run_id", "tender_id").agg(
        *aliased_columns(
            **count_exprs,
            failed="count(lots) = 0",
            since="min(fetched_at)",
            until="max(fetched_at)",
        )
    )
    run_metrics = tender_metrics.groupBy("run_id").agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in count_exprs},
            tenders="count(*)",
            failed_tenders="count_if(failed)",
            is_partial=f"count_if(failed) > {MAX_FAILED_SHARE} * count(*)",
            started_at="min(since)",
            ended_at="max(until)",
        )
    )
    return run_metrics.join(
        _compute_peak_request_rate(parsed_responses), "run_id"
    ).withColumn("over_limit", F.expr(f"peak_per_minute > {MAX_REQUESTS_PER_MINUTE}"))


def check_awards(lots: DataFrame, lines: DataFrame, master_map: DataFrame) -> DataFrame:
    """Check that each awarded lot was ordered from its winner, by the master supplier's tax ID."""
    join_keys = ["order_id", "item_id"]
    tax_ids = master_map.filter("NOT is_duplicate").selectExpr(
        MASTER_ID_COL, "inn AS used_inn"
    )
    purchases = (
        lines.filter(IS_ACTIVE)
        .groupBy(*join_keys, MASTER_ID_COL)
        .agg(*aliased_columns(lines="count(*)", amount="sum(amount_rub)"))
    )
    outcome_expr = """CASE WHEN order_id IS NULL THEN 'not_ordered'
                      WHEN lines IS NULL THEN 'no_active_line'
                      WHEN used_inn IS NULL THEN 'unknown_inn'
                      WHEN used_inn = winner_inn THEN 'winner_used'
                      ELSE 'other_supplier' END"""
    return (
        lookup(lots.filter("winner_inn IS NOT NULL"), purchases, join_keys)
        .transform(lookup, tax_ids, [MASTER_ID_COL])
        .select(
            *LOT_KEY,
            *join_keys,
            "winner_inn",
            MASTER_ID_COL,
            "used_inn",
            *aliased_columns(
                line_count="coalesce(lines, 0)", amount_rub="coalesce(amount, 0)"
            ),
            *aliased_columns(outcome=outcome_expr),
        )
    )
