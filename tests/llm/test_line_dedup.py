import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.line_dedup import (
    LineDedupConfig,
    build_line_index,
    drop_common_lines,
)
from spendloom.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    assert_equals_sql,
    make_edge_case_rows,
    documents,
    generate_prose,
)

NOTICE = "This made-up notice is exactly 40 é long"


def brute_force_line_dedup(rows, config):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    def coalesce_id(doc_id):
        return -(2**63) if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[key].append(coalesce_id(doc_id))
    retained_doc_by_line = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= config.min_chars and len(doc_ids) >= config.min_documents
    }
    deduped_rows = []
    for doc_id, text in rows:
        lines, current_id = (text or "").split("\n"), coalesce_id(doc_id)
        retained_lines = [
            line
            for line in lines
            if retained_doc_by_line.get(normalize_line(line), current_id) == current_id
        ]
        deduped_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(deduped_rows, key=repr)


@pytest.fixture(params=["index goes to the documents", "probes go to the shards"])
def rule(request):
    broadcast_threshold = (
        LineDedupConfig().max_broadcast_bytes
        if request.param.startswith("index")
        else -1
    )
    return LineDedupConfig(
        shard_keys=16, max_broadcast_bytes=broadcast_threshold, lane_probes=100
    )


def run_line_dedup(spark, rows, config):
    conflicting_cols = [
        f"'other' AS {name}" for name in ("n_lines", "others", "lines", "dropped")
    ]
    docs = documents(spark, rows).selectExpr("*", *conflicting_cols)
    deduped_df = drop_common_lines(docs, build_line_index(docs, config))
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    deduped_rows = deduped_df.collect()
    assert all(row.id == row.lines == row.others == "other" for row in deduped_rows)
    return sorted(
        ((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in deduped_rows), key=repr
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys + 99, 2), dtype=np.uint64
    )
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.of(keys[:n_keys])
    assert sorted(perfect_hash.slots(keys[:n_keys])) == list(range(n_keys))
    assert all(-1 <= slot < n_keys for slot in perfect_hash.slots(keys[n_keys:]))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * n_keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


def test_matches_brute_force_with_many_shards_and_hot_key(spark, rule):
    rng = random.Random(1)
    line_pool = [generate_prose(n, rng.randint(3, 12)) for n in range(400)]
    whitespace_templates = ["{}", " \t{}", "{}\r", "\v{}\f", " {}"]

    def generate_text(doc_id):
        lines = rng.choices(line_pool, k=rng.randint(0, 9)) + [NOTICE] * (
            doc_id % 3 == 0
        )
        return "\n".join(
            rng.choice(whitespace_templates).format(rng.choice([x, x.upper()]))
            for x in lines
        )

    rows = [
        (doc_id, generate_text(doc_id)) for doc_id in rng.sample(range(-300, 300), 600)
    ]
    expected = brute_force_line_dedup(rows, rule)
    assert run_line_dedup(spark, rows, rule) == expected
    assert 500 < sum(row[3] for row in expected) < sum(row[2] for row in expected) - 500


def test_thresholds_count_code_points_and_documents(spark, rule):
    short_line = NOTICE[1:]
    rare_line = NOTICE.replace("é", "É")
    rows = [
        (n, f"{NOTICE}\n{short_line}\n{NOTICE}" + f"\n{rare_line}" * 3 * (n > 0))
        for n in range(5)
    ]
    actual = run_line_dedup(spark, rows, rule)
    assert [row[3] for row in actual] == [2, 2, 2, 2, 0]
    assert (actual[0][1], actual[4][1]) == (short_line, rows[4][1])


def test_handles_edge_case_rows_and_empty_input(spark, rule):
    rows = [
        *make_edge_case_rows(),
        (None, generate_prose(1)),
        (7, "\n\n"),
        (8, f"{generate_prose(1)}\n" * 5000),
    ]
    rule = replace(rule, min_documents=2)
    assert run_line_dedup(spark, rows, rule) == brute_force_line_dedup(rows, rule)
    assert run_line_dedup(spark, [], rule) == []


def test_query_matches_reference_sql_without_shuffling_text(spark, small_data):
    actual_df = queries.without_common_lines(spark, small_data)
    assert_equals_sql(actual_df, queries.WITHOUT_COMMON_LINES_SQL, small_data)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert not actual_df.filter("n_dropped > 0").isEmpty()
