"""Key-based comparison of two versions of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendloom.functions.columns import aliased_columns


@dataclass(frozen=True)
class Tolerance:
    """Allowed numeric difference: `absolute + relative * abs(old)`."""

    absolute: float = 0
    relative: float = 0

    def holds(self, old: str, new: str) -> str:
        """Return a null-safe SQL predicate for two values being equal within the tolerance."""
        max_diff = f"{self.absolute}BD + {self.relative}BD * abs({old})"
        return f"coalesce(abs({new} - {old}) <= {max_diff}, {old} <=> {new})"


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compared: Sequence[str] | None = None,
    tolerances: Mapping[str, Tolerance] | None = None,
) -> DataFrame:
    """Return one row per differing key, with the compared values in `old` and `new` structs.

    `difference` is 'only_old', 'only_new' or 'changed'. Keys must be unique and non-null. All
    non-key columns are compared by default, and must match exactly unless they have a tolerance.
    """
    compared = compared or [name for name in new_df.columns if name not in key]
    tolerances = tolerances or {}
    match_condition = " AND ".join(
        (
            tolerances[name].holds(f"old.{name}", f"new.{name}")
            if name in tolerances
            else f"old.{name} <=> new.{name}"
        )
        for name in compared
    )
    difference = f"""CASE WHEN new IS NULL THEN 'only_old' WHEN old IS NULL THEN 'only_new'
                          WHEN NOT ({match_condition}) THEN 'changed' END"""
    values_struct = f"struct({', '.join(compared)})"
    return (
        old_df.selectExpr(*key, f"{values_struct} AS old")
        .join(new_df.selectExpr(*key, f"{values_struct} AS new"), list(key), "full")
        .select(*key, *aliased_columns(difference=difference), "old", "new")
        .filter("difference IS NOT NULL")
    )
