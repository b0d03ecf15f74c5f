"""Test reading files and deliveries, and resuming from checkpoints. The corrupt files are synthetic."""

import gzip
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from tests.support import assert_rows_equal, get_physical_plan, settings
from tidegate import (
    ExtractorRegistry,
    dead_letter,
    extract,
    incremental_extract,
    list_files,
    next_checkpoint,
    validate,
)
from tidegate.envelope import error_type
from tidegate.errors import UnknownExtractorError
from tidegate.operators import incremental
from tidegate.operators.retries import entries_to_records
from tidegate.plans.orders import CSV_FILES, ORDER_FEED
from tidegate.sources.deliveries import read_parquet_deliveries
from tidegate.sources.landed import read_csv


def test_csv_lines_are_decoded_and_parsed_independently(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,v\r\n1,caf\xc3\xa9\r\n\r\n2,"caf\xe9"\n3\n4,\x81\n'
    )
    records = extract(spark, "csv", str(tmp_path), "drop", ["id", "v"])
    assert_rows_equal(
        records.select("id", "v", error_type()),
        [
            ("1", "café", None),
            ("2", "café", None),
            *[(None, None, "DecodingError")] * 2,
        ],
    )
    assert_rows_equal(
        dead_letter(records).selectExpr(
            "source_name", "source_ref LIKE '%/a.csv'", "payload", "payload_bytes"
        ),
        [("drop", True, "3", None), ("drop", True, None, b"4,\x81")],
    )


def test_csv_dead_letters_can_be_replayed_and_malformed_lines_fail_permanently(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b"x,a\n3\n\x81\n")
    entries = dead_letter(
        validate(extract(spark, "csv", str(tmp_path), "drop", ["id", "v"]), "id INT")
    )
    assert_rows_equal(
        entries_to_records(entries, ["id", "v"]).select("id", "v", error_type()),
        [("x", "a", None), *[(None, None, "DecodingError")] * 2],
    )


def test_reads_compressed_jsonl_and_text(spark, tmp_path):
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(b'{"id":1}\n{}\n{"id":\n'))
    records = extract(spark, "jsonl", str(tmp_path), "drop", "id STRING")
    assert_rows_equal(
        records.select("id", error_type()),
        [("1", None), (None, None), (None, "DecodingError")],
    )
    assert_rows_equal(
        extract(spark, "text", str(tmp_path), "drop").select("text"),
        zip(['{"id":1}', "{}", '{"id":']),
    )


@pytest.mark.parametrize("fmt", ["jsonl", "parquet"])
def test_missing_path_yields_one_transient_failure(spark, tmp_path, fmt):
    path = str(tmp_path / "absent")
    entries = dead_letter(extract(spark, fmt, path, "drop", ["id"]))
    assert_rows_equal(
        entries.select("source_ref", "error_type", "payload"),
        [(path, "ExtractionError", None)],
    )


def test_other_formats_delegate_to_spark_data_sources(spark, tmp_path):
    class CounterReader(DataSourceReader):
        def read(self, partition):
            yield from [(1,), (2,)]

    class Counter(DataSource):
        def schema(self):
            return "n INT"

        def reader(self, schema):
            return CounterReader()

    spark.dataSource.register(Counter)
    assert_rows_equal(
        extract(spark, "Counter", None, "own").select("n", "_source"),
        [(1, "own"), (2, "own")],
    )
    pq.write_table(pa.table({"n": [7, 8]}), tmp_path / "a.parquet")
    assert_rows_equal(
        extract(spark, "parquet", str(tmp_path), "own").select("n", "_line"),
        [(7, 1), (8, 2)],
    )
    with pytest.raises(UnknownExtractorError, match="parqet"):
        extract(spark, "parqet", str(tmp_path), "own")


def test_whole_file_csv_reader_supports_utf16_and_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('v,id\n"two\nlines",1\n', "utf-16")
    records = read_csv(list_files(spark, str(tmp_path), "drop"), ["id", "v"])
    assert_rows_equal(
        records.select("_source", "id", "v"), [("drop", "1", "two\nlines")]
    )


def test_delivery_failures_are_isolated(spark, tmp_path):
    def write_delivery(name, **columns):
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "part.parquet")
        return tmp_path / name / "part.parquet"

    write_delivery("old [1] a+b", id=pa.array([1], pa.int32()))
    write_delivery("new", id=[2], gift=[True], extra=["ignored"])
    write_delivery("quiet", id=pa.array([], pa.int64()))
    write_delivery("retyped", id=["three"])
    write_delivery("junk", id=[4]).write_text("not Parquet")
    write_delivery("hollow", id=[5]).write_bytes(b"")
    corrupt_file = write_delivery("damaged", id=list(range(1000)))
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 200 + corrupt_file.read_bytes()[204:])

    folders = [*map(str, tmp_path.iterdir()), str(tmp_path / "absent")]
    records = read_parquet_deliveries(
        spark, folders, "id BIGINT, gift BOOLEAN", "partner"
    )
    assert_rows_equal(
        records.select("_delivery", "id", "gift", error_type()),
        [
            ("old [1] a+b", 1, None, None),
            ("new", 2, True, None),
            ("absent", None, None, "ExtractionError"),
            *[
                (name, None, None, "DecodingError")
                for name in ("retyped", "junk", "hollow", "damaged")
            ],
        ],
    )


def test_registry_rejects_duplicate_names_and_lists_registered_extractors():
    registry = ExtractorRegistry({"orders": ORDER_FEED})
    registry.register("csv", CSV_FILES)
    with pytest.raises(ValueError, match="'csv' already"):
        registry.register("csv", ORDER_FEED)
    with pytest.raises(UnknownExtractorError, match=r"'Orders'.*\['csv', 'orders'\]"):
        registry.resolve("Orders")
    assert registry.resolve("csv") is CSV_FILES


@pytest.mark.parametrize(
    ("saved", "read", "following"),
    [
        (None, [0, 99, 100], "100"),
        ("latest", [0, 99, 100], "100"),
        ("99", [100], "100"),
        ("500", [], "500"),
    ],
)
def test_positions_compare_numerically_and_checkpoint_never_regresses(
    frame, saved, read, following
):
    incremental_df = incremental_extract(
        frame("at BIGINT", (0,), (99,), (100,), (None,)), "at", saved
    )
    assert_rows_equal(
        incremental_df.select("at", error_type()),
        [*[(pos, None) for pos in read], (None, "ValidationError")],
    )
    assert next_checkpoint(incremental_df, "at", saved) == following


def test_lookback_rereads_overlap_and_timestamp_checkpoints_use_utc(frame):
    timestamps = [
        datetime(2025, 3, 9, hour, 30, 0, 5, timezone.utc) for hour in (0, 1, 2)
    ]
    incremental_df = incremental_extract(
        frame("at TIMESTAMP", *zip(timestamps)),
        "at",
        "2025-03-09 02:00:00",
        timedelta(hours=1),
    )
    assert_rows_equal(incremental_df.select("at"), zip(timestamps[1:]))
    assert next_checkpoint(incremental_df, "at") == "2025-03-09 02:30:00.000005"
    assert incremental_extract(
        incremental_df, "at", next_checkpoint(incremental_df, "at")
    ).isEmpty()


def test_checkpoint_filter_is_pushed_down_and_large_table_fallback_matches(
    spark, frame, tmp_path, monkeypatch
):
    spark.range(30).selectExpr("id", "string(id % 3) AS source_name").write.parquet(
        f"{tmp_path}/feed"
    )
    feed_df = spark.read.parquet(f"{tmp_path}/feed")
    checkpoints_df = frame(
        "source_name STRING, saved_value STRING", ("0", "20"), ("1", "soon")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        for checkpoint in ("20", checkpoints_df):
            pushed_filters = get_physical_plan(
                incremental_extract(feed_df, "id", checkpoint)
            ).partition("PushedFilters")[2]
            assert "GreaterThan(id,20)" in pushed_filters
    pushdown_df = incremental_extract(feed_df, "id", checkpoints_df)
    monkeypatch.setattr(incremental, "fetch_if_small", lambda df: None)
    assert pushdown_df.count() == 23
    assert_rows_equal(incremental_extract(feed_df, "id", checkpoints_df), pushdown_df)


def test_filter_is_pushed_down_with_hundreds_of_checkpoints(spark, frame, tmp_path):
    spark.range(5000).selectExpr("id", "string(id % 501) AS source_name").write.parquet(
        f"{tmp_path}/feed"
    )
    checkpoints_df = frame(
        "source_name STRING, saved_value STRING",
        *[(str(i), str(4000 + i)) for i in range(500)],
    )
    incremental_df = incremental_extract(
        spark.read.parquet(f"{tmp_path}/feed"), "id", checkpoints_df
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "99999"}):
        assert (
            "GreaterThan(id,4000)"
            in get_physical_plan(incremental_df).partition("PushedFilters")[2]
        )
    assert_rows_equal(
        incremental_df.select("id"),
        [(pos,) for pos in range(5000) if pos % 501 == 500 or pos > 4000 + pos % 501],
    )


@pytest.mark.parametrize("last", [1_700_000_000_000_000_002, -5])
def test_resumes_from_large_or_negative_integer_checkpoint(frame, last):
    checkpoint = next_checkpoint(frame("at BIGINT", (last,)), "at")
    assert_rows_equal(
        incremental_extract(
            frame("at BIGINT", (last,), (last + 1,)), "at", checkpoint
        ).select("at"),
        [(last + 1,)],
    )


def test_csv_extract_maps_columns_by_file_header_and_rejects_utf16(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"v,more,id\n" + b"7,x,1\n" * 40 + b"v,more,id\n7,1\n"
    )
    (tmp_path / "b.csv").write_bytes(b"2,8\n")
    (tmp_path / "c.csv").write_text("id,v\n3,9", "utf-16")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        records = extract(spark, "csv", str(tmp_path), "drop", ["id", "v"]).select(
            "id", "v", error_type()
        )
        assert_rows_equal(
            records,
            [
                *[("1", "7", None)] * 40,
                ("2", "8", None),
                *[(None, None, "DecodingError")] * 3,
            ],
        )


def test_corrupt_file_and_unreachable_database_yield_failed_records(spark, tmp_path):
    (tmp_path / "a.parquet").write_text("not Parquet")
    pq.write_table(pa.table({"n": [7]}), tmp_path / "b.parquet")
    records = extract(spark, "parquet", str(tmp_path), "drop")
    assert_rows_equal(
        records.select("n", error_type()), [(7, None), (None, "DecodingError")]
    )
    # The password is a dummy test value.
    entries = dead_letter(
        extract(
            spark,
            "jdbc",
            None,
            "db",
            url="jdbc:derby:memory:no;password=made-up",
            dbtable="t",
        )
    )
    assert_rows_equal(
        entries.selectExpr(
            "source_ref", "error_type", "error_message LIKE '%made-up%'"
        ),
        [("t", "ExtractionError", False)],
    )


def test_mismatched_bom_does_not_corrupt_first_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfid,v\n1,caf\xe9\n")
    assert_rows_equal(
        read_csv(list_files(spark, str(tmp_path), "drop"), ["id", "v"]).select(
            "id", "v"
        ),
        [("1", "café")],
    )


def test_json_field_named_like_parser_sentinel_does_not_affect_parsing(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"_seal":"x","id":1}\n{"_seal":[{}],"id":2}')
    records = extract(spark, "jsonl", str(tmp_path), "drop", ["id"])
    assert_rows_equal(records.select("id", error_type()), [("1", None), ("2", None)])
