"""Streaming ingestion of order files from a landing directory, with record-level lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_extract,
    substring_index,
    try_url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import LINE, POSITION, SOURCE, SOURCE_REF, healthy
from tidegate.operators.failures import dead_letter, drop_valid_payloads
from tidegate.operators.frames import union_by_name
from tidegate.plans.orders import CSV_FIELDS, ORDER_KEY, STORED_FIELDS, build_order_spec
from tidegate.plans.outputs import Outputs
from tidegate.plans.spec import RECORD_KEY
from tidegate.session import cached, run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.parquet import ParquetTable
from tidegate.sources.files import watch_files
from tidegate.sources.landed import read_csv, read_json_lines
from tidegate.sources.tables import STORED_ORDER_SCHEMA
from tidegate.storage import escape_glob_path
from tidegate.streaming.runner import start_stream

_POSITION_COLUMNS = ["file_id", "record_no"]
_ORDERS_SCHEMA = (
    f"{STORED_ORDER_SCHEMA}, file_id BIGINT, record_no BIGINT, {RECORD_KEY} STRING"
)
_ACCEPTED_SCHEMA = "file_id BIGINT, record_no BIGINT, source_name STRING, file_path STRING, order_id BIGINT"


def read_landing_stream(
    spark: SparkSession, landing_dir: str, **options: str
) -> DataFrame:
    """Stream files arriving anywhere under ``landing_dir`` as ``source=<URL-encoded name>/<file_id>.<format>``.

    Producers assign increasing file IDs. A file with a non-numeric name gets a negative ID derived from its path.
    """
    source_name = try_url_decode(regexp_extract("path", r"/source=([^/]*)/[^/]*\z", 1))
    parsed_file_id = regexp_extract("file_path", r"/(-?[0-9]+)\.[^/]*\z", 1).try_cast(
        "bigint"
    )
    return watch_files(
        spark, escape_glob_path(landing_dir), source_name, **options
    ).withColumns(
        {
            "file_id": coalesce(parsed_file_id, col("file_id").bitwiseOR(-1 << 63)),
            "file_format": substring_index("file_path", ".", -1),
        }
    )


class FolderIngestion:
    """Upserts each order's latest record from incoming CSV and JSON Lines files into ``orders``.

    Ties on ``last_seen`` are broken by highest file ID, then highest record number, so arrival order does not matter.
    Every record's lineage is stored, either in ``accepted`` or with its raw payload in the dead-letter queue.
    Writes to all three outputs are idempotent when a micro-batch is replayed after a restart.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        self.orders = KeyedTable(
            spark,
            self.outputs.destination,
            ORDER_KEY,
            ["last_seen", *_POSITION_COLUMNS],
            _ORDERS_SCHEMA,
        )
        self.accepted = ParquetTable(
            spark, self.outputs.path("accepted"), _ACCEPTED_SCHEMA
        )
        columns = [*STORED_FIELDS, f"{POSITION} AS file_id", f"{LINE} AS record_no"]
        self._spec = build_order_spec(
            self.orders, self.outputs, columns, tie_break=(POSITION, LINE)
        )

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a file stream, e.g. from ``read_landing_stream``. Unsupported formats are skipped."""
        return [
            start_stream(
                files_df, self._take, self.outputs.path("progress"), trigger_interval
            )
        ]

    def trace(self) -> DataFrame:
        """Return each processed record's lineage and ``outcome``: ``stored``, ``superseded`` or its error type."""
        stored_df = self.orders.read().selectExpr(
            *_POSITION_COLUMNS, "'stored' AS outcome"
        )
        accepted_df = (
            self.accepted.read()
            .join(stored_df, _POSITION_COLUMNS, "left")
            .fillna({"outcome": "superseded"})
        )
        dlq_df = self.outputs.dead_letters.read()
        rejected_df = dlq_df.select(
            "position", "line_no", "source_name", "source_ref", "error_type"
        )
        return union_by_name(
            [
                accepted_df,
                rejected_df.toDF(
                    *_POSITION_COLUMNS, "source_name", "file_path", "outcome"
                ),
            ]
        )

    def _take(self, files_df: DataFrame, label: str) -> None:
        lineage_exprs = (f"{SOURCE} AS source_name", f"{SOURCE_REF} AS file_path")
        with cached(files_df), cached(self._judge(files_df)) as validated_df:
            # Validate all records before writing anything, so a bug in validation cannot leave partial output.
            validated_df.count()
            run_concurrently(
                files_df.sparkSession,
                lambda: self.orders.load(self._spec.winners(validated_df), label),
                lambda: self.accepted.append(
                    healthy(validated_df).selectExpr(
                        *_POSITION_COLUMNS, *lineage_exprs, "order_id"
                    ),
                    label,
                ),
                lambda: self.outputs.dead_letters.send(
                    dead_letter(validated_df, label)
                ),
            )

    def _judge(self, files_df: DataFrame) -> DataFrame:
        parsed_dfs = [
            read_csv(files_df.filter("file_format = 'csv'"), CSV_FIELDS),
            read_json_lines(
                files_df.filter("file_format = 'jsonl'"),
                STORED_FIELDS,
                count_empty=False,
            ),
        ]
        return union_by_name(
            [
                drop_valid_payloads(self._spec.judge(records_df))
                for records_df in parsed_dfs
            ]
        )
