"""Tests that estimates and predictions stay within their error bounds."""

import bisect
import math
from collections import Counter
from statistics import fmean

from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_rows,
    run_sql,
    sample_tables,
    write_tables,
)
from tidegate.operators.rates import estimate_additive_rates
from tidegate.plans import estimates, predictions
from tidegate.plans.estimates_sql import EXACT_DISTINCT_ORDERS, EXACT_LAGS
from tidegate.plans.predictions_sql import RECOVERY_RATES_BY_TYPE


def test_approx_distinct_order_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        tuple(row.values())[:3]: row["orders"]
        for row in run_sql(EXACT_DISTINCT_ORDERS, data_dir).to_pylist()
    }
    result = collect_dicts(estimates.approx_distinct_keys(spark, data_dir))
    assert len(result) == len(exact_counts)
    for row in result:
        exact_count = exact_counts[tuple(row.values())[:3]]
        assert abs(row["approx_orders"] - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    lags_by_source = {
        row["source_name"]: sorted(row["lags"])
        for row in run_sql(EXACT_LAGS, data_dir).to_pylist()
    }
    result = collect_dicts(estimates.approx_arrival_lag(spark, data_dir))
    assert len(result) == len(lags_by_source)
    for row in result:
        lags = lags_by_source[row["source_name"]]
        assert (row["deliveries"], row["max_lag"]) == (len(lags), lags[-1])
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = range(
                bisect.bisect_left(lags, row[column]) + 1,
                bisect.bisect_right(lags, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {"stuck": 20_000, "warm": 250, "tepid": 90, None: 5000} | dict.fromkeys(
        map(str, range(80_000)), 1
    )
    values = [value for value, count in counts.items() for _ in range(count)]
    feed = [{"order_id": value, "customer_ref": value and "guest"} for value in values]
    result = estimates.approx_hot_keys(
        spark, write_tables(tmp_path, order_feed=feed)
    ).collect()
    exact_counts = {
        ("order_id", "stuck"): 20_000,
        ("order_id", "warm"): 250,
        ("customer_ref", "guest"): len(feed) - 5000,
    }
    assert {tuple(row[:2]) for row in result} == exact_counts.keys()
    assert all(
        abs(row.approx_rows - exact_counts[row[:2]]) <= 0.001 * len(feed)
        for row in result
    )


def test_persisted_key_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    stored_ids = {row["order_id"] for row in read_rows(data_dir, "order_store")}
    staged_counts = Counter(
        row["order_id"] for row in read_rows(data_dir, "load_batches")
    )
    result_df = estimates.approx_new_key_screen(spark, data_dir, tmp_path)
    assert_rows_equal(result_df.drop("maybe_stored"), staged_counts.items())
    maybe_stored_ids = {
        row["order_id"] for row in collect_dicts(result_df) if row["maybe_stored"]
    }
    assert stored_ids & staged_counts.keys() <= maybe_stored_ids
    assert (
        len(maybe_stored_ids - stored_ids)
        <= 0.02 * len(staged_counts.keys() - stored_ids) + 5
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * len(stored_ids) + 65536
    )


def compute_holdout_errors(spark, data_dir):
    """Return the squared errors of the model and the baseline on later, held-out failures.

    The baseline predicts each error type's historical recovery rate.
    """
    baseline = run_sql(RECOVERY_RATES_BY_TYPE, data_dir)
    predicted = predictions.replay_success_model(spark, data_dir).toArrow()
    assert_rows_equal(
        *[table.drop_columns("chance").to_pylist() for table in (predicted, baseline)]
    )
    assert all(0 <= probability <= 1 for probability in predicted["chance"].to_pylist())
    return [
        [
            (row["chance"] - row["recovered"]) ** 2
            for row in table.drop_null().to_pylist()
        ]
        for table in (predicted, baseline)
    ]


def test_recovery_model_error_is_within_tolerance_of_baseline_with_little_history(
    spark, data_dir
):
    model_errors, baseline_errors = compute_holdout_errors(spark, data_dir)
    assert fmean(model_errors) <= fmean(baseline_errors) + 0.01 + 0.3 / math.sqrt(
        len(model_errors)
    )


def test_recovery_model_outperforms_baseline_with_more_history(spark):
    model_errors, baseline_errors = compute_holdout_errors(
        spark, sample_tables("sf0.1")
    )
    assert fmean(model_errors) < fmean(baseline_errors)


def test_additive_rates_ignore_unseen_categories_and_default_to_half_without_labels(
    frame,
):
    rows = [
        ("a", "x", True),
        ("a", "x", True),
        ("b", None, False),
        ("a", "new", None),
        ("new", "new", None),
    ]
    examples_df = frame("kind STRING, place STRING, won BOOLEAN", *rows)
    features = {"kind": 1, "place": 1}
    assert_rows_equal(
        estimate_additive_rates(examples_df, "won", features),
        [
            ("a", "x", 26 / 27),
            ("b", None, 1 / 6),
            ("a", "new", 8 / 9),
            ("new", "new", 2 / 3),
        ],
    )
    assert_rows_equal(
        estimate_additive_rates(
            examples_df.filter("won IS NULL"), "won", features
        ).select("chance"),
        [(0.5,)] * 2,
    )
