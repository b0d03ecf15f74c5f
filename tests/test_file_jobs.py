"""Tests that file ingestion jobs match a pure-Python reference and dead-letter exactly the invalid records."""

from collections import Counter

import pytest

from tests import plain
from tests.support import assert_rows_equal, collect_dicts, read_rows, sha256
from tidegate.plans import file_extracts, order_loads, source_runs
from tidegate.plans.outputs import Outputs


def read_landed_files(data_dir, file_format=None):
    return [
        file
        for file in read_rows(data_dir, "landed_files")
        if file_format in (None, file["file_format"])
    ]


def parse_files(files, file_format):
    return [
        (file, *record)
        for file in files
        for record in plain.parse_file_records(file["file_bytes"], file_format)
    ]


def validate_file_records(files, file_format):
    for file, record_no, raw, parse_error in parse_files(files, file_format):
        order, validation_error = plain.judge(raw, itemised=file_format == "jsonl")
        yield {
            **order,
            **file,
            "number": record_no,
            "error": parse_error or validation_error,
        }


def read_dead_letters(spark, output_dir, *columns):
    return Outputs(spark, output_dir).dead_letters.read().select(*columns)


def test_files_are_decoded_or_dead_lettered_with_raw_bytes(spark, data_dir, tmp_path):
    decoded = [
        (file, *plain.decode_file(file["file_bytes"]))
        for file in read_landed_files(data_dir)
    ]
    assert_rows_equal(
        file_extracts.decode_files(spark, data_dir, tmp_path),
        [
            (file["file_id"], encoding, text, None if error else len(text), error)
            for file, encoding, text, error in decoded
        ],
    )
    assert_rows_equal(
        read_dead_letters(spark, tmp_path, "source_ref", "payload_bytes", "error_type"),
        [
            (file["file_path"], file["file_bytes"], error)
            for file, _, _, error in decoded
            if error
        ],
    )


def test_lines_are_decoded_independently(spark, data_dir):
    expected = []
    for file in read_landed_files(data_dir):
        content = file["file_bytes"]
        if content is None or content[:2] in (b"\xff\xfe", b"\xfe\xff"):
            continue
        for line_no, raw_line in enumerate(
            content.removeprefix(b"\xef\xbb\xbf").split(b"\n"), 1
        ):
            if line := raw_line.removesuffix(b"\r"):
                encoding, text = plain.decode(line)
                error_fields = (None, None) if encoding else ("DecodingError", line)
                expected.append(
                    (
                        file["file_id"],
                        line_no,
                        file["file_path"],
                        encoding,
                        text,
                        *error_fields,
                    )
                )
    assert_rows_equal(file_extracts.extract_text_lines(spark, data_dir), expected)


def test_csv_extraction_preserves_payloads_of_malformed_records(
    spark, data_dir, tmp_path
):
    records = parse_files(read_landed_files(data_dir, "csv"), "csv")
    assert_rows_equal(
        file_extracts.extract_csv_records(spark, data_dir, tmp_path),
        [
            (file["file_id"], record_no, *map(raw.get, plain.CSV_FIELDS), error)
            for file, record_no, raw, error in records
        ],
    )
    entries_df = read_dead_letters(
        spark, tmp_path, "source_ref", "line_no", "payload_bytes", "payload"
    )
    assert_rows_equal(
        entries_df.withColumn("payload", entries_df.payload.isNotNull()),
        [
            (
                file["file_path"],
                record_no,
                None if record_no else file["file_bytes"],
                record_no > 0,
            )
            for file, record_no, _, error in records
            if error
        ],
    )


def test_json_lines_are_routed_to_quarantine_or_raw_table(spark, data_dir, tmp_path):
    corrupt_rows, valid_rows = [], []
    for file in read_landed_files(data_dir, "jsonl"):
        _, text, error = plain.decode_file(file["file_bytes"])
        for line_no, line in [(0, None)] if error else plain.numbered_lines(text):
            if error or plain.parse_json_object(line) is None:
                corrupt_rows.append(
                    (
                        file["file_id"],
                        line_no,
                        file["file_path"],
                        line,
                        error or "DecodingError",
                    )
                )
            else:
                valid_rows.append(
                    (
                        file["file_id"],
                        line_no,
                        file["source_name"],
                        file["file_path"],
                        line,
                    )
                )
    assert_rows_equal(
        file_extracts.quarantine_corrupt_json(spark, data_dir, tmp_path), corrupt_rows
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/raw/data").drop("write"), valid_rows
    )


def test_registered_extractor_reads_its_configured_sources(spark, data_dir):
    sources = {
        row["source_name"]
        for row in read_rows(data_dir, "feed_sources")
        if row["extractor"] == "fixed"
    }
    records = parse_files(
        [
            file
            for file in read_landed_files(data_dir)
            if file["source_name"] in sources
        ],
        "fixed",
    )
    fields = ("order_id", "status", "total", "last_seen")
    assert_rows_equal(
        file_extracts.extract_plugin_source(spark, data_dir),
        [
            (file["file_id"], record_no, *map(raw.get, fields), error)
            for file, record_no, raw, error in records
        ],
    )


@pytest.mark.parametrize(
    ("file_format", "job"),
    [("csv", order_loads.ingest_csv_files), ("jsonl", order_loads.ingest_jsonl_files)],
)
def test_loads_latest_orders_and_dead_letters_invalid_records(
    spark, data_dir, tmp_path, file_format, job
):
    records = list(
        validate_file_records(read_landed_files(data_dir, file_format), file_format)
    )
    valid_orders = [record for record in records if not record["error"]]
    valid_orders.sort(
        key=lambda order: (order["last_seen"], order["file_id"], order["number"])
    )
    latest_orders = {
        order["order_id"]: {**order, "record_key": sha256(str(order["order_id"]))}
        for order in valid_orders
    }

    loaded_df = job(spark, data_dir, tmp_path)
    assert_rows_equal(
        loaded_df,
        [tuple(map(order.get, loaded_df.columns)) for order in latest_orders.values()],
    )
    assert_rows_equal(
        read_dead_letters(
            spark, tmp_path, "position", "line_no", "source_ref", "error_type"
        ),
        [
            (row["file_id"], row["number"], row["file_path"], row["error"])
            for row in records
            if row["error"]
        ],
    )


def test_mixed_sources_share_destination_and_dlq(spark, data_dir, tmp_path):
    extractors = {
        row["source_name"]: row["extractor"]
        for row in read_rows(data_dir, "feed_sources")
    }
    checkpoints = {
        row["source_name"]: plain.judge(
            dict.fromkeys(("order_id", "last_seen"), row["saved_value"]), False
        )[0]
        for row in read_rows(data_dir, "saved_checkpoints")
    }

    def filter_pending(rows, extractor, cursor_field, checkpoint_field):
        for row in rows:
            checkpoint = checkpoints.get(row["source_name"], {}).get(checkpoint_field)
            if extractors.get(row["source_name"]) == extractor and (
                checkpoint is None or row[cursor_field] > checkpoint
            ):
                yield row

    feed = {row["record_id"]: row for row in read_rows(data_dir, "order_feed")}.values()
    validated = (
        plain.judge(row, itemised=True)
        for row in filter_pending(feed, "orders", "record_id", "order_id")
    )
    records = [
        {**order, "file_id": order["record_id"], "number": 0, "error": error}
        for order, error in validated
    ]
    for name in ("csv", "jsonl", "fixed"):
        records += validate_file_records(
            filter_pending(
                read_landed_files(data_dir), name, "modified_at", "last_seen"
            ),
            name,
        )

    def sort_key(order):
        tiebreaker = (
            (order["source_name"], order["file_id"], order["number"])
            if "number" in order
            else ()
        )
        return order["last_seen"], tiebreaker

    customer_refs = {
        order["order_id"]: order["customer_ref"]
        for order in read_rows(data_dir, "order_store")
    }
    for record in records:
        if extractors[record["source_name"]] == "fixed":
            record["customer_ref"] = customer_refs.get(record["order_id"])
    versions = read_rows(data_dir, "order_store") + [
        record for record in records if not record["error"]
    ]
    latest_orders = {
        order["order_id"]: order for order in sorted(versions, key=sort_key)
    }
    loaded_df = source_runs.ingest_mixed_sources(spark, data_dir, tmp_path).drop(
        "record_key"
    )
    assert_rows_equal(
        loaded_df,
        [tuple(map(order.get, loaded_df.columns)) for order in latest_orders.values()],
    )
    error_counts = Counter(
        entry["error_type"]
        for entry in collect_dicts(read_dead_letters(spark, tmp_path, "error_type"))
    )
    assert error_counts == Counter(
        record["error"] for record in records if record["error"]
    )
