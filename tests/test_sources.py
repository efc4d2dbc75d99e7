"""Tests for CSV extracts, warehouse storage and the shared scratch directory."""

from __future__ import annotations

import csv
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spendloom.functions.dates import Period
from spendloom.sources import csv_files, scratch
from spendloom.sources import warehouse as storage
from spendloom.sources.layout import Layout, build_monthly_layout
from spendloom.sources.schemas import EXTRACT_COLUMNS
from tests.builders import make_df, make_item, line, table, values

# Synthetic names that cover CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    " a ",
    '"',
    '""',
    'say "hi"; go',
    "back\\",
    '\\"',
    "# note",
    "007",
    "ёж 🦔",
    "null",
    "\t",
]
MULTILINE_STRINGS = [
    "two\nlines",
    "dos\r\nlines",
    "old\rmac",
    "\n",
    'end"\n"',
    "x" * 50_000,
]
NAME_SETS = {
    "one line each": EDGE_CASE_STRINGS
    + ["".join(chars) for chars in product('a ";\\#\0', repeat=3)],
    "carriage return": ["old\rmac"],
    "line breaks": MULTILINE_STRINGS
    + ["".join(chars) for chars in product('a ";\\\r\n\0', repeat=3)],
}


@pytest.mark.parametrize("name", ['a "b"; c', "two\nlines", "dos\r\nlines"])
def test_windows_csv_columns_are_read_by_position(spark, tmp_path, name):
    with open(tmp_path / "uom.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, delimiter=";").writerows(
            [list("ABCD"), ["PCS", name, "", "12,5"]]
        )
    extract_df = csv_files.read_extract(spark, str(tmp_path), "uom")
    assert values(extract_df, *EXTRACT_COLUMNS["uom"]) == [("PCS", name, None, "12,5")]


def test_csv_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, set_conf
):
    (tmp_path / "uom.csv").write_text("a;b;c;d\n" + 'PCS;"x;y";PCS;1\n' * 1000)
    set_conf({"spark.sql.files.maxPartitionBytes": "4096"})
    extract_df = csv_files.read_extract(spark, str(tmp_path), "uom")
    assert extract_df.rdd.getNumPartitions() > 1
    assert values(extract_df, "uom_name") == ["x;y"] * 1000


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(InterruptedError), scratch.temporary_folder(
        spark, "test"
    ) as folder:
        materialized_df = scratch.materialize(
            scratch.materialize_as_parquet(spark.range(3), folder)
        )
        raise InterruptedError
    assert (
        materialized_df.count() == 3 and not Path(folder.removeprefix("file:")).exists()
    )


def make_key_value_df(spark, *rows):
    return make_df(spark, "k INT, v STRING", list(rows))


def test_draft_is_published_atomically(spark, warehouse):
    warehouse.store("a", make_key_value_df(spark, (1, "old")))
    previous_release = warehouse.current()
    with warehouse.draft() as draft:
        draft.replace("a", make_key_value_df(spark, (1, "new")))
        draft.replace("b", draft["a"])
        assert values(warehouse.current()["a"], "v") == ["old"]
        assert "b" not in warehouse.current()
        draft.publish(night="first")
    assert values(warehouse.current()["b"], "v") == ["new"]
    assert warehouse.current().position == {"night": "first"}
    assert values(previous_release["a"], "v") == ["old"]


def test_failed_write_publishes_nothing(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.draft() as draft:
        draft.replace("good", spark.range(1))
        draft.replace("bad", spark.range(1).selectExpr("1 DIV id AS v"))
        draft.publish()
    assert warehouse.current().number == 0


def test_publish_fails_after_concurrent_commit(spark, warehouse):
    with warehouse.draft() as stale_draft:
        warehouse.store("a", spark.range(1))
        with pytest.raises(FileExistsError):
            stale_draft.publish()


@pytest.mark.parametrize("share", [0, 1e9], ids=["rewrite", "merge increments"])
def test_compaction_preserves_upserts_and_appends(spark, warehouse, monkeypatch, share):
    monkeypatch.setattr(storage, "MAX_INCREMENTS", 2)
    monkeypatch.setattr(storage, "REWRITE_AT_SHARE", share)
    batches = [
        ({1: "a", 2: "a", 3: "a"}, []),
        ({2: "b"}, [1, 2]),
        ({1: "c"}, []),
        ({}, [3]),
    ]
    batches += [({2: "e", 4: "e"}, [1]), ({3: "f"}, [])]
    expected = {}
    for batch_id, (updates, scope_keys) in enumerate(batches):
        with warehouse.draft() as draft:
            scope_df = make_key_value_df(spark, *((key, None) for key in scope_keys))
            draft.upsert(
                "t", make_key_value_df(spark, *updates.items()), ["k"], scope_df
            )
            draft.append("log", make_key_value_df(spark, (batch_id, "x")), Layout("v"))
            release = draft.publish()
        expected = {
            key: v for key, v in expected.items() if key not in scope_keys
        } | updates
        assert values(release["t"], "k", "v") == sorted(expected.items())
    assert values(release["log"], "k") == list(range(len(batches)))


def test_unused_folders_excludes_retained_releases_and_open_drafts(spark, warehouse):
    warehouse.store("steady", spark.range(1))
    for _ in range(3):
        warehouse.store("rebuilt", spark.range(1))
    with warehouse.draft() as open_draft:
        open_draft.replace("rebuilt", spark.range(1))
        open_draft.read("rebuilt")
        unused_paths = [
            Path(folder) for folder in warehouse.unused_folders(keep_releases=2)
        ]
    assert [(folder.parent.name, folder.name[:6]) for folder in unused_paths] == [
        ("rebuilt", "000002")
    ]


def test_reading_a_period_prunes_monthly_partitions(spark, warehouse):
    rows = [(month, date(2026, month, 15)) for month in (1, 2, 3)]
    warehouse.store(
        "t", make_df(spark, "k INT, day DATE", rows), build_monthly_layout("day")
    )
    for file in Path(warehouse.folder.path).glob(
        "tables/t/*/part=2026-01-01/*.parquet"
    ):
        file.write_bytes(b"corrupted on purpose")
    pruned_df = warehouse.current().read(
        "t", Period(date(2026, 2, 20), date(2026, 3, 31))
    )
    assert (pruned_df.columns, values(pruned_df, "k")) == (["k", "day"], [2, 3])
