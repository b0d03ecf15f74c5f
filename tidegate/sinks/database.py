"""Upsert into a relational database using executor-side transactions.

Spark's JDBC writer can only insert, and one rejected row fails its whole job. Here each task holds
one connection and sends its batches as ``INSERT ... ON CONFLICT``, one transaction per batch, so a
rejected batch does not affect the others. PostgreSQL (through ``psycopg``, if installed)
and embedded SQLite share that syntax. For other databases see ``sinks.jdbc``.
"""

from __future__ import annotations

import importlib
import math
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache
from itertools import groupby, islice
from pathlib import Path
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.envelope import quoted
from tidegate.functions.arrow_values import python_values
from tidegate.policies import require_positive
from tidegate.session import ship_package
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.sql_text import column_list, identifier, not_older, table_name
from tidegate.storage import materialize

_SQLITE_URL = "sqlite:///"
_POSTGRES_URL = re.compile(r"postgres(?:ql)?(?:\+\w+)?://")
_SQLITE_LOCK_TIMEOUT_S = 600
_SQLITE_WAL_LIMIT_BYTES = 64 << 20
_SQLITE_WAL_TIMEOUT_S = 2
_PARAMETERS_PER_STATEMENT = 2000

_POSTGRES_TYPES = {
    "string": "TEXT",
    "binary": "BYTEA",
    "tinyint": "SMALLINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMPTZ",
}
# These types are sent as text to avoid losing precision. SQLite also stores them as text.
_TEXT_ENCODED_TYPES = (DecimalType, DateType, TimestampNTZType, TimestampType)

_RECEIPT_SCHEMA = pa.schema(
    [("_batch", pa.int64()), ("written", pa.int64()), ("refusal", pa.string())]
)


@dataclass(frozen=True)
class Database:
    """A database identified by ``postgresql://user:password@host/name`` or ``sqlite:///path``.

    There is no default URL, so no job connects to a database by accident. A SQLite file must be on a
    disk that all executors share, which in practice means a single machine.
    """

    url: str = field(repr=False)
    max_connections: int = 10
    batch_size: int = 5000

    def __post_init__(self) -> None:
        require_positive(
            max_connections=self.max_connections, batch_size=self.batch_size
        )
        if not self.is_embedded and not _POSTGRES_URL.match(self.url):
            raise ValueError(
                "the database URL must start with postgresql:// or sqlite:///"
            )

    @property
    def is_embedded(self) -> bool:
        """Whether this is a SQLite file."""
        return self.url.startswith(_SQLITE_URL)

    @property
    def client(self) -> ModuleType:
        """The DB-API module for this database."""
        return importlib.import_module("sqlite3" if self.is_embedded else "psycopg")

    def connect(self) -> Any:
        """Open a DB-API connection. The caller must close it."""
        if not self.is_embedded:
            return self.client.connect(
                _POSTGRES_URL.sub("postgresql://", self.url, count=1)
            )
        path = self.url.removeprefix(_SQLITE_URL)
        connection = self.client.connect(
            path, timeout=_SQLITE_LOCK_TIMEOUT_S, isolation_level="IMMEDIATE"
        )
        connection.execute("PRAGMA synchronous = NORMAL")
        connection.create_collation(
            "as_decimal", lambda left, right: int(Decimal(left).compare(Decimal(right)))
        )
        return connection

    def trim_log(self) -> None:
        """Truncate SQLite's write-ahead log (WAL) if it is too large. A WAL that stays busy is left for the next call.

        SQLite only resets the WAL during a gap between writes, which is rare with concurrent writers.
        """
        wal_path = Path(f"{self.url.removeprefix(_SQLITE_URL)}-wal")
        deadline = time.monotonic() + _SQLITE_WAL_TIMEOUT_S
        while (
            self.is_embedded
            and wal_path.exists()
            and wal_path.stat().st_size > _SQLITE_WAL_LIMIT_BYTES
            and time.monotonic() < deadline
        ):
            with suppress(self.client.OperationalError), closing(
                self.connect()
            ) as connection:
                connection.execute(
                    f"PRAGMA busy_timeout = {1000 * _SQLITE_WAL_TIMEOUT_S}"
                )
                connection.execute("PRAGMA wal_checkpoint(TRUNCATE)")
            # Another writer may be truncating the WAL, which it can only do while this one waits.
            time.sleep(0.02)

    def roll_back(self, connection: Any) -> Any:
        """Roll back the open transaction and return the connection. On failure, close it and return ``None``."""
        try:
            connection.rollback()
        except self.client.Error:
            connection.close()
            return None
        return connection

    def is_refusal(self, error: Exception) -> bool:
        """Return whether an error was caused by the data or the database rather than by invalid SQL."""
        client = self.client
        if getattr(error, "sqlite_errorname", None) == "SQLITE_ERROR":
            return False
        return isinstance(error, client.Error) and not isinstance(
            error, client.ProgrammingError
        )

    def placeholders(self, count: int) -> str:
        """Return ``count`` comma-separated parameter placeholders."""
        return ", ".join(["?" if self.is_embedded else "%s"] * count)

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL type that stores a Spark type losslessly."""
        if self.is_embedded and isinstance(data_type, _TEXT_ENCODED_TYPES):
            return "TEXT"
        type_name = data_type.simpleString()
        return _POSTGRES_TYPES.get(type_name, type_name.upper())


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with a primary key. Existing rows with a higher ``version`` are not overwritten.

    Every write is an upsert, so Spark task retries are idempotent. Rows with different ``batch_by``
    values never share a transaction, so a rejection in one group does not affect the others.
    """

    database: Database
    name: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    batch_by: Sequence[str] = ()

    def create(self, checks: Sequence[str] = ()) -> None:
        """Create the table if it does not exist. ``checks`` are SQL conditions added as CHECK constraints."""
        columns = [
            f"{identifier(column.name)} {self.database.column_type(column.dataType)}"
            for column in self.schema
        ]
        constraints = [
            f"PRIMARY KEY ({column_list(self.keys)})",
            *(f"CHECK ({check})" for check in checks),
        ]
        definition = ", ".join([*columns, *constraints])
        with closing(self.database.connect()) as connection:
            if self.database.is_embedded:
                connection.execute("PRAGMA journal_mode = WAL")
            connection.execute(
                f"CREATE TABLE IF NOT EXISTS {self._table} ({definition})"
            )
            connection.commit()

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        """Upsert a batch with unique keys, in transactions of at most the database's ``batch_size`` rows."""
        # Keys are unique and sorted, so transaction boundaries are deterministic across evaluations.
        batched_df = (
            batch.repartition(self._connections(batch.sparkSession), *self.keys)
            .sortWithinPartitions(*self.batch_by, *self.keys)
            .selectExpr(
                "*",
                f"monotonically_increasing_id() DIV {self.database.batch_size} AS _batch",
            )
            .withColumn("_batch", xxhash64("_batch", *self.batch_by))
        )
        receipts_df = self._send(batched_df)
        rows_written, failed_batch_count = receipts_df.agg(
            F.sum("written"), F.count("refusal")
        ).first()
        if not failed_batch_count:
            return LoadReport(rows_written or 0)
        rejected_df = batched_df.join(
            receipts_df.where("refusal IS NOT NULL"), "_batch"
        )
        return LoadReport(
            rows_written, refused=materialize(rejected_df.select(*self.keys, "refusal"))
        )

    def load_batches(self, df: DataFrame, batch_column: str) -> DataFrame:
        """Upsert each numbered batch (one row per key) atomically, continuing after failed batches.

        Returns one row per batch with the ``written`` row count and, if it failed, the error in ``refusal``.
        """
        batched_df = (
            df.withColumn("_batch", col(batch_column).cast("bigint"))
            .repartition(self._connections(df.sparkSession), "_batch")
            .sortWithinPartitions("_batch", *self.keys)
        )
        return self._send(batched_df).withColumnRenamed("_batch", batch_column)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table on the executors, range-partitioned by the first key column."""
        ship_package(spark)
        split_points = self._cuts(self._connections(spark))
        key_ranges = list(zip([None, *split_points], [*split_points, None]))

        def fetch_ranges(
            id_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in id_batches:
                for range_id in batch["id"].to_pylist():
                    yield from self._fetch_range(*key_ranges[range_id])

        return spark.range(len(key_ranges), numPartitions=len(key_ranges)).mapInArrow(
            fetch_ranges, self.schema
        )

    def upsert_statement(self, num_rows: int = 1) -> str:
        """Build the SQL to upsert ``num_rows`` rows without overwriting newer versions."""
        names = self.schema.names
        incoming = {name: f"excluded.{identifier(name)}" for name in names}
        updates = ", ".join(f"{identifier(name)} = {incoming[name]}" for name in names)
        values = ", ".join([f"({self.database.placeholders(len(names))})"] * num_rows)
        statement = (
            f"INSERT INTO {self._table} AS stored ({column_list(names)}) VALUES {values}"
            f" ON CONFLICT ({column_list(self.keys)}) DO UPDATE SET {updates}"
        )
        if self.database.is_embedded:
            decimal_cols = [
                column.name
                for column in self.schema
                if isinstance(column.dataType, DecimalType)
            ]
            incoming |= {
                name: f"{incoming[name]} COLLATE as_decimal" for name in decimal_cols
            }
        if self.version:
            statement += f" WHERE {not_older(incoming, 'stored', self.version)}"
        return statement

    @property
    def _table(self) -> str:
        return table_name(self.name)

    def _connections(self, spark: SparkSession) -> int:
        return min(self.database.max_connections, spark.sparkContext.defaultParallelism)

    def _send(self, batched_df: DataFrame) -> DataFrame:
        ship_package(batched_df.sparkSession)
        projected_df = batched_df.selectExpr("_batch", *map(quoted, self.schema.names))
        receipts_df = projected_df.mapInArrow(
            self._write_task, "_batch BIGINT, written BIGINT, refusal STRING"
        )
        return materialize(receipts_df)

    def _write_task(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one task's batches in order over a single connection, yielding the result of each."""
        receipts = self._transactions(
            row for chunk in chunks for row in self._as_tuples(chunk)
        )
        while receipt_chunk := list(islice(receipts, self.database.batch_size)):
            yield pa.RecordBatch.from_pylist(receipt_chunk, _RECEIPT_SCHEMA)

    def _transactions(self, rows: Iterable[tuple]) -> Iterator[dict[str, Any]]:
        get_statement = cache(self.upsert_statement)
        connection = None
        rows_per_statement = max(1, _PARAMETERS_PER_STATEMENT // len(self.schema))
        try:
            for batch_id, batch_rows in groupby(rows, key=lambda row: row[0]):
                try:
                    connection = connection or self.database.connect()
                    receipt = {"written": 0}
                    with closing(connection.cursor()) as cursor:
                        while chunk := list(islice(batch_rows, rows_per_statement)):
                            cursor.execute(
                                get_statement(len(chunk)),
                                [value for row in chunk for value in row[1:]],
                            )
                            receipt["written"] += cursor.rowcount
                    connection.commit()
                except self.database.client.Error as error:
                    if not self.database.is_refusal(error):
                        raise
                    receipt = {
                        "written": 0,
                        "refusal": f"{type(error).__name__}: {error}",
                    }
                    connection = connection and self.database.roll_back(connection)
                else:
                    self.database.trim_log()
                yield {"_batch": batch_id, **receipt}
        finally:
            if connection:
                connection.close()

    def _as_tuples(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        text_cols = {
            column.name
            for column in self.schema
            if isinstance(column.dataType, _TEXT_ENCODED_TYPES)
        }
        columns = [
            chunk[name].cast(pa.string()) if name in text_cols else chunk[name]
            for name in chunk.schema.names
        ]
        return zip(*map(python_values, columns))

    def _cuts(self, num_ranges: int) -> list[Any]:
        """Return key values that split the table into at most ``num_ranges`` ranges, read from its index."""
        key = identifier(self.keys[0])
        with closing(self.database.connect()) as connection:
            if isinstance(self.schema[self.keys[0]].dataType, IntegralType):
                bounds_query = f"SELECT (SELECT min({key}) FROM {self._table}), (SELECT max({key}) FROM {self._table})"
                low, high = connection.execute(bounds_query).fetchone()
                return (
                    []
                    if low is None
                    else sorted(
                        {
                            low + (high - low) * i // num_ranges
                            for i in range(1, num_ranges)
                        }
                    )
                )
            (row_count,) = connection.execute(
                f"SELECT count(*) FROM {self._table}"
            ).fetchone()
            step = max(math.ceil(row_count / num_ranges), self.database.batch_size)
            query_prefix = (
                f"SELECT {key} FROM {self._table} ORDER BY {key} LIMIT 1 OFFSET "
            )
            return [
                connection.execute(f"{query_prefix}{offset}").fetchone()[0]
                for offset in range(step, row_count, step)
            ]

    def _fetch_range(self, low: Any, high: Any) -> Iterator[pa.RecordBatch]:
        key = identifier(self.keys[0])
        placeholder = self.database.placeholders(1)
        bounds = {f"{key} >= {placeholder}": low, f"{key} < {placeholder}": high}
        bounds = {
            condition: value for condition, value in bounds.items() if value is not None
        }
        where_clause = " AND ".join(bounds) or "1 = 1"
        schema = to_arrow_schema(self.schema)
        with closing(self.database.connect()) as connection:
            # Use a named (server-side) cursor so PostgreSQL streams the range in chunks.
            cursor = (
                connection.cursor()
                if self.database.is_embedded
                else connection.cursor("rows")
            )
            query = f"SELECT {column_list(schema.names)} FROM {self._table} WHERE {where_clause}"
            cursor.execute(query, list(bounds.values()))
            while rows := cursor.fetchmany(self.database.batch_size):
                columns = [
                    pa.array(values).cast(arrow_type)
                    for values, arrow_type in zip(zip(*rows), schema.types)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
