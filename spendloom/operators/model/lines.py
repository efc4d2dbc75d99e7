"""Order line versioning. The extract contains duplicate rows and every version of each line."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, all_not_null, aliased_columns
from spendloom.functions.dates import next_order_load, timestamp_ntz_literal
from spendloom.operators.common.joins import KeySet
from spendloom.operators.common.ordered import with_adjacent_values
from spendloom.operators.common.rows import computed_once, keep_last, union_by_name
from spendloom.sources.schemas import EXTRACT_COLUMNS

LINE_KEY = ["order_id", "line_no"]
LINE_COLUMNS = EXTRACT_COLUMNS["po_lines"]
IS_ACTIVE = "status = 'active'"
LINE_DOMAIN_CHECK = "qty > 0 AND status IN ('active', 'cancelled')"

# Versions are ordered by `updated_at`. The other columns are deterministic tie-breakers.
VERSION_ORDER = "updated_at status qty price plan_price planned_delivery_date item_id uom_code".split()
_VERSION_STRUCT = f"struct({', '.join(VERSION_ORDER)})"
_VERSION_COUNT = "CAST(count(*) AS INT)"
_EDITABLE_COLUMNS = [
    name for name in LINE_COLUMNS if name not in (*LINE_KEY, "updated_at")
]
_NULL_LINE_NO = -1


def build_line_key_set(dfs: Iterable[DataFrame]) -> KeySet:
    """Build the set of line keys found in `dfs`. Null line numbers in an order share one key."""
    keys = union_by_name(df.select(*LINE_KEY) for df in dfs)
    return KeySet(keys.fillna({"line_no": _NULL_LINE_NO}), LINE_KEY)


def filter_by_line_keys(
    df: DataFrame, keys: KeySet, line_no: Column | str = "line_no"
) -> DataFrame:
    """Keep rows that match `keys`, plus rows with no order ID, which no key can match.

    `keys` comes from `build_line_key_set`.
    """
    normalized = df.withColumns(
        {
            "_written": df["line_no"],
            "line_no": F.coalesce(line_no, F.lit(_NULL_LINE_NO)),
        }
    )
    matched = (
        keys.keep(normalized).withColumn("line_no", F.col("_written")).drop("_written")
    )
    return matched.union(df.filter("order_id IS NULL OR order_id = ''"))


def is_valid_row() -> Column:
    """Return the predicate that `filter_valid_rows` applies to typed rows."""
    has_required_fields = all_not_null(
        name for name in LINE_COLUMNS if name != "plan_price"
    )
    return has_required_fields & F.expr(LINE_DOMAIN_CHECK)


def filter_valid_rows(lines: DataFrame) -> DataFrame:
    """Keep typed rows with a positive quantity, a known status and no nulls except `plan_price`."""
    return computed_once(lines).filter(is_valid_row())


def filter_invalid_rows(lines: DataFrame) -> DataFrame:
    """Return the typed rows that `filter_valid_rows` drops."""
    return computed_once(lines).filter(~is_valid_row())


def get_latest_versions(valid_lines: DataFrame, **aggregates: Expression) -> DataFrame:
    """Return the latest version of each line, regardless of status, with its `version_cnt`.

    Filter the result, never the input: dropping a newer version would make an older one the latest.
    If the count is unused, Catalyst removes the `distinct`, leaving a single shuffle.
    """
    return keep_last(
        valid_lines.distinct(),
        LINE_KEY,
        VERSION_ORDER,
        version_cnt=_VERSION_COUNT,
        **aggregates,
    )


def get_latest_versions_with_count(
    valid_lines: DataFrame, handle_skew: bool, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Like `get_latest_versions`, but use one shuffle and one sort for jobs that need the count.

    The dense rank of a line's last row is its version count. Rows are partitioned by `order_id`,
    so the header join can reuse the partitioning. Set `handle_skew` to aggregate instead if an
    order is too large for one task.
    """
    if handle_skew:
        return keep_last(
            valid_lines.distinct(), key, VERSION_ORDER, version_cnt=_VERSION_COUNT
        )
    other_cols = [
        name for name in valid_lines.columns if name not in (*key, *VERSION_ORDER)
    ]
    version_window = Window.partitionBy(*key).orderBy(*VERSION_ORDER, *other_cols)
    window_cols = {
        "version_cnt": F.dense_rank().over(version_window),
        "_next": F.lead(F.lit(True)).over(version_window),
    }
    return (
        valid_lines.repartition("order_id")
        .withColumns(window_cols)
        .filter("_next IS NULL")
        .drop("_next")
    )


def get_latest_values(valid_lines: DataFrame, handle_skew: bool) -> DataFrame:
    """Return the status, quantity and price of each line's latest version.

    Partitioning is the same as in `get_latest_versions_with_count`. Versions that tie on the sort
    columns through `price` have the same amount, so no other columns are shuffled.
    """
    sort_cols = VERSION_ORDER[: VERSION_ORDER.index("price") + 1]
    projected = valid_lines.select(*LINE_KEY, *sort_cols)
    if handle_skew:
        return keep_last(projected, LINE_KEY, sort_cols)
    has_next = F.lead(F.lit(True)).over(
        Window.partitionBy(*LINE_KEY).orderBy(*sort_cols)
    )
    flagged = projected.repartition("order_id").withColumn("_next", has_next)
    return flagged.filter("_next IS NULL").drop("_next")


def validate_and_deduplicate_lines(
    lines: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Return the latest valid and latest invalid version of each typed line, with version counts.

    `is_valid` distinguishes the two, so one pass produces both the fact rows and the rejects.
    """
    validated = computed_once(lines).withColumn("is_valid", is_valid_row())
    return get_latest_versions_with_count(
        validated, handle_skew, [*LINE_KEY, "is_valid"]
    )


def get_latest_with_first_qty(valid_lines: DataFrame) -> DataFrame:
    """Return the latest version of each line with `first_qty`, the originally ordered quantity."""
    return get_latest_versions(valid_lines, first_qty=f"min({_VERSION_STRUCT}).qty")


def get_lines_as_of(valid_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return the lines as of a business time, setting `edited_later` if a newer version exists."""
    return (
        valid_lines.distinct()
        .withColumn("known", F.col("updated_at") <= timestamp_ntz_literal(as_of))
        .transform(
            keep_last,
            LINE_KEY,
            ["known", *VERSION_ORDER],
            version_cnt="CAST(count_if(known) AS INT)",
            edited_later="NOT bool_and(known)",
        )
        .filter("known")
        .drop("known")
    )


def get_month_end_versions(valid_lines: DataFrame) -> DataFrame:
    """Return versions in effect now (`is_now`) or at the end of their planned month (`is_then`).

    A rescheduled line can have an `is_then` version in several months. Only the last version of
    each edit month can qualify, so the window has one row per month.
    """
    with_edit_month = valid_lines.selectExpr(
        "*", "trunc(CAST(updated_at AS DATE), 'MONTH') AS edited_in"
    )
    next_edit_month = (
        "lead(edited_in) OVER (PARTITION BY order_id, line_no ORDER BY edited_in)"
    )
    effective_at_month_end = """edited_in <= planned_delivery_date
                  AND (replaced_in IS NULL OR replaced_in > planned_delivery_date)"""
    return (
        keep_last(with_edit_month, [*LINE_KEY, "edited_in"], VERSION_ORDER)
        .withColumn("replaced_in", F.expr(next_edit_month))
        .selectExpr(
            *valid_lines.columns,
            f"{effective_at_month_end} AS is_then",
            "replaced_in IS NULL AS is_now",
        )
        .filter("is_then OR is_now")
    )


def build_version_history(valid_lines: DataFrame) -> DataFrame:
    """Return every version with its number, the time it was superseded and its changed fields."""
    versions = valid_lines.distinct().selectExpr(
        *LINE_KEY, f"{_VERSION_STRUCT} AS version"
    )
    changed_fields = ", ".join(
        f"if(version.{c} <=> previous.{c}, NULL, '{c}')" for c in _EDITABLE_COLUMNS
    )
    return with_adjacent_values(versions, LINE_KEY, "version").selectExpr(
        *(name if name in LINE_KEY else f"version.{name}" for name in LINE_COLUMNS),
        "position AS version_no",
        "next.updated_at AS superseded_at",
        f"if(position > 1, concat_ws(',', {changed_fields}), NULL) AS changed_fields",
    )


def get_first_load_times(valid_lines: DataFrame) -> DataFrame:
    """Return `loaded_at` per line: the business time of the first nightly load to include it."""
    return valid_lines.groupBy(*LINE_KEY).agg(
        *aliased_columns(loaded_at=next_order_load("min(updated_at)"))
    )
