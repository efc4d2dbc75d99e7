"""Idempotent strategies for merging new rows into the tables of a draft release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.common.compare import diff_by_key
from spendloom.operators.common.joins import KeySet, unseen
from spendloom.operators.common.rows import DedupRule
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease


@dataclass(frozen=True)
class MergeResult:
    """The affected rows `before` and `after` a merge, and the `scope` of recomputed keys, if any."""

    before: DataFrame
    after: DataFrame
    scope: KeySet | None = None

    def touched(self, key_cols: Sequence[str]) -> KeySet:
        """Return the values of `key_cols` that gained or lost a row and need recomputing."""
        return KeySet(
            self.before.select(*key_cols).union(self.after.select(*key_cols)), key_cols
        )


def read_or_empty(draft: DraftRelease, table_name: str, like: DataFrame) -> DataFrame:
    """Read a table, or on its first load return an empty DataFrame with the schema of `like`."""
    return draft[table_name] if table_name in draft else like.filter(F.lit(False))


def append_new_rows(
    draft: DraftRelease,
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str] | None = None,
) -> None:
    """Append the distinct rows whose key (all columns by default) is not already in the table."""
    df = df.distinct()
    draft.append(
        table_name,
        (
            unseen(df, draft[table_name], key_cols or df.columns)
            if table_name in draft
            else df
        ),
    )


def upsert_by_precedence(
    draft: DraftRelease, table_name: str, df: DataFrame, rule: DedupRule
) -> MergeResult:
    """Upsert incoming rows that have a new key or take precedence over the stored row.

    The result holds the upserted rows and the rows they replaced. The comparison reads only the
    table's key and ordering columns; full rows are read only for those being replaced.
    """
    after = materialize(rule.winners(df))
    before = after.filter(F.lit(False))
    if table_name in draft:
        stored = draft[table_name]
        stored_ranks = KeySet(after, rule.key).keep(
            stored.selectExpr(*rule.key, f"{rule.rank} AS rival")
        )
        should_upsert = f"rival IS NULL OR {rule.beats('rival')}"
        upserts = materialize(
            after.join(stored_ranks, rule.key, "left").filter(should_upsert)
        )
        before = KeySet(upserts.filter("rival IS NOT NULL"), rule.key).keep(stored)
        after = upserts.selectExpr(*after.columns)
    draft.upsert(table_name, after, rule.key)
    return MergeResult(before, after)


def replace_affected_rows(
    draft: DraftRelease,
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    affected_keys: KeySet,
) -> MergeResult:
    """Replace all stored rows matching `affected_keys` with the recomputed rows in `df`."""
    before = (
        affected_keys.keep(draft[table_name])
        if table_name in draft
        else df.filter(F.lit(False))
    )
    draft.upsert(table_name, df, key_cols, scope=before)
    return MergeResult(before, df, affected_keys)


def sync_table(
    draft: DraftRelease,
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    scope: KeySet | None = None,
) -> DataFrame:
    """Synchronize a stored table with `df`, optionally restricted to the keys in `scope`.

    Only the differences are written. Returns the keys that changed.
    """
    stored = scope.keep(draft[table_name]) if scope else draft[table_name]
    changes = materialize(diff_by_key(stored, df, key_cols))
    if not changes.isEmpty():
        draft.upsert(
            table_name,
            changes.filter("new IS NOT NULL").select(*key_cols, "new.*"),
            key_cols,
            changes,
        )
    return changes.select(*key_cols)
