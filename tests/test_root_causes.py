"""Test grouping of unresolved dead letters by root cause."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.support import assert_rows_equal, collect_dicts, read_rows, write_tables
from tidegate.plans.root_causes import dlq_root_cause_groups

# Synthetic truncated payload.
TRUNCATED_JSON = '{"order_id'


def make_dead_letter(
    source, offset_minutes, message, payload=None, error_type="LoadError"
):
    failed_at = datetime(2025, 3, 9) + timedelta(minutes=offset_minutes)
    details = {"error_type": error_type, "error_message": message, "payload": payload}
    return {"source_name": source, "failed_at": failed_at, "attempts": 1, **details}


def test_groups_match_seeded_root_causes(spark, tmp_path):
    entries_by_cause = {
        "outage": [
            make_dead_letter(
                "a", i / 10, "reset", error_type=["LoadError", "LockError"][i % 2]
            )
            for i in range(6)
        ],
        "recurring": [
            make_dead_letter(
                "ab"[i % 2],
                60 * i,
                f"row {i} is held by 'w{i}'",
                TRUNCATED_JSON if i == 1 else None,
            )
            for i in range(1, 5)
        ],
        "bad_data": [
            make_dead_letter("ab"[i], 0.1, "xy"[i], TRUNCATED_JSON, "DecodingError")
            for i in range(2)
        ],
        "unexplained": [
            make_dead_letter("b", 500, "never seen before"),
            make_dead_letter("b", 600, None),
        ],
    }
    expected_causes = [
        cause for cause, members in entries_by_cause.items() for _ in members
    ]
    entries = [
        {"dlq_id": i, **row} for i, row in enumerate(sum(entries_by_cause.values(), []))
    ]
    resolved_entry = {**entries[0], "dlq_id": 99, "resolved_at": datetime(2025, 4, 1)}
    input_dir = write_tables(
        tmp_path, dead_letters=[*entries, entries[0], resolved_entry]
    )

    groups = defaultdict(list)
    for row in collect_dicts(dlq_root_cause_groups(spark, input_dir)):
        assert row["cause_kind"] == expected_causes[row["dlq_id"]]
        groups[row["group_id"], row["only_source"]].append(row["group_size"])
    assert groups == {
        (0, "a"): [6] * 6,
        (6, None): [4] * 4,
        (10, None): [2] * 2,
        (12, "b"): [2] * 2,
    }


def test_each_unresolved_entry_is_in_one_group_and_keeps_its_error_type(
    spark, data_dir
):
    grouped_rows = collect_dicts(dlq_root_cause_groups(spark, data_dir))
    unresolved_entries = [
        row for row in read_rows(data_dir, "dead_letters") if row["resolved_at"] is None
    ]
    id_type_pairs = [
        [(row["dlq_id"], row["error_type"]) for row in rows]
        for rows in (grouped_rows, unresolved_entries)
    ]
    assert_rows_equal(id_type_pairs[0], set(id_type_pairs[1]))
    group_sizes = Counter(row["group_id"] for row in grouped_rows)
    assert all(
        row["group_size"] == group_sizes[row["group_id"]] for row in grouped_rows
    )
