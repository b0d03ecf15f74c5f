"""Convert failed records to dead-letter queue entries and classify them by error type."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    first,
    isnotnull,
    lit,
    to_json,
    when,
)

from tidegate import envelope
from tidegate.envelope import ERROR, RAW_FIELDS, RAW_TEXT, field
from tidegate.errors import PermanentError, TransientError, declared_error_types
from tidegate.functions.times import moment
from tidegate.operators.frames import MAX_SMALL_ROWS, fetch_if_small, create_literal_df
from tidegate.storage import materialize

ENTRY_SCHEMA = (
    "entry_id STRING, source_name STRING, source_ref STRING, position BIGINT, line_no BIGINT, "
    "run_id STRING, stage STRING, error_type STRING, error_message STRING, payload STRING, "
    "payload_bytes BINARY, corrected_payload STRING, attempts INT, failed_at TIMESTAMP_NTZ, "
    "resolved_at TIMESTAMP_NTZ"
)

TRANSIENT = "transient"
PERMANENT = "permanent"
UNCLASSIFIED = "unclassified"

# A DataFrame of ``error_type`` and ``parent_type``, or a child-to-parent mapping that extends the declared classes.
ErrorTypes = DataFrame | Mapping[str, str] | None

_FAMILY_SCHEMA = "error_type STRING, family STRING, hops INT"
_ID_ASSIGNMENT_BATCH_SIZE = 100_000


def drop_valid_payloads(records: DataFrame) -> DataFrame:
    """Keep raw payloads only for failed records, so valid records are cheaper to persist."""
    failed_payload = when(isnotnull(field(ERROR)), _payload(records))
    return records.withColumn(RAW_TEXT, failed_payload).drop(RAW_FIELDS)


def dead_letter(
    records: DataFrame,
    run_id: str | Column | None = None,
    failed_at: datetime | None = None,
) -> DataFrame:
    """Build a dead-letter queue entry for each failed record.

    ``entry_id`` is a hash of the record's lineage and payload. It cannot use the record's key, because
    the key fields may themselves be invalid. The ID is stable across runs, which lets the queue recognise
    the record. Duplicates at the same position or line produce one entry. Identical records with no
    position or line get a sequence number and one entry each.

    Raises ``ValueError`` if there are no lineage or raw payload columns, since the entries would be unusable.
    To avoid this, apply ``keep_raw_fields`` before the first stage. When streaming, call this per micro-batch.
    """
    identifying_cols = {
        envelope.SOURCE_REF,
        envelope.POSITION,
        envelope.LINE,
        RAW_FIELDS,
        RAW_TEXT,
        envelope.RAW_BYTES,
    }
    if identifying_cols.isdisjoint(records.columns):
        raise ValueError(
            "the records have no lineage and no raw form; apply keep_raw_fields before the stages"
        )

    def cast_or_null(name: str, data_type: str) -> str:
        return f"CAST({name if name in records.columns else 'NULL'} AS {data_type})"

    entries_df = (
        envelope.failed(records)
        .withColumns(
            {
                "_payload": _payload(records),
                "_run_id": lit(run_id),
                "_at": moment(failed_at),
            }
        )
        .selectExpr(
            f"{cast_or_null(envelope.SOURCE, 'STRING')} AS source_name",
            f"{cast_or_null(envelope.SOURCE_REF, 'STRING')} AS source_ref",
            f"{cast_or_null(envelope.POSITION, 'BIGINT')} AS position",
            f"{cast_or_null(envelope.LINE, 'BIGINT')} AS line_no",
            "CAST(_run_id AS STRING) AS run_id",
            f"{ERROR}.stage",
            f"{ERROR}.type AS error_type",
            f"{ERROR}.message AS error_message",
            "_payload AS payload",
            f"{cast_or_null(envelope.RAW_BYTES, 'BINARY')} AS payload_bytes",
            "CAST(NULL AS STRING) AS corrected_payload",
            "1 AS attempts",
            "_at AS failed_at",
            "CAST(NULL AS TIMESTAMP_NTZ) AS resolved_at",
        )
    )
    identity_expr = (
        "struct(source_name, source_ref, position, line_no,"
        " sha2(payload, 256) AS text, sha2(payload_bytes, 256) AS bytes)"
    )
    digest = expr(
        f"sha2(to_json({identity_expr}, map('ignoreNullFields', 'true')), 256) AS digest"
    )
    # Avoid packing the columns into a struct: Spark's nested field pruning yields an invalid plan across two explodes.
    return (
        entries_df.groupBy(digest)
        .agg(
            *[first(name).alias(name) for name in entries_df.columns],
            count("*").alias("equal"),
        )
        .withColumn(
            "last", expr("IF(coalesce(position, line_no) IS NULL, equal - 1, 0)")
        )
        .withColumn(
            "first", expr(f"explode(sequence(0L, last, {_ID_ASSIGNMENT_BATCH_SIZE}))")
        )
        .withColumn(
            "nth",
            expr(
                f"explode(sequence(first, least(first + {_ID_ASSIGNMENT_BATCH_SIZE - 1}, last)))"
            ),
        )
        .selectExpr(
            "IF(nth = 0, digest, sha2(concat(digest, '/', nth), 256)) AS entry_id",
            *entries_df.columns,
        )
    )


def classify_failures(entries: DataFrame, error_types: ErrorTypes = None) -> DataFrame:
    """Add ``failure_class`` and ``hops`` to rows that have an ``error_type``.

    ``TransientError`` and its subtypes are ``transient``, which takes precedence. ``PermanentError`` and
    its subtypes are ``permanent``, and all other types are ``unclassified``. ``hops`` is the number of
    parent links to the matching ancestor. Error messages are ignored.
    """
    roots = {TransientError.__name__: TRANSIENT, PermanentError.__name__: PERMANENT}
    families_df = resolve_error_families(entries.sparkSession, roots, error_types)
    return entries.join(families_df, "error_type", "left").selectExpr(
        *map(envelope.quoted, entries.columns),
        f"coalesce(family, IF(error_type IS NULL, NULL, '{UNCLASSIFIED}')) AS failure_class",
        "hops",
    )


def filter_by_error_family(
    entries: DataFrame, ancestor: str, error_types: ErrorTypes = None
) -> DataFrame:
    """Return the entries whose ``error_type`` is ``ancestor`` or one of its descendants."""
    family_df = resolve_error_families(
        entries.sparkSession, {ancestor: ancestor}, error_types
    )
    matched_df = entries.join(family_df, "error_type", "left_semi")
    return matched_df.selectExpr(*map(envelope.quoted, entries.columns))


def resolve_error_families(
    spark: SparkSession,
    roots: Mapping[str, str],
    error_types: ErrorTypes = None,
    max_local_types: int = MAX_SMALL_ROWS,
) -> DataFrame:
    """Return ``error_type``, ``family`` and ``hops`` for each type in ``roots`` and its descendants.

    ``roots`` maps a type to its family name; a type under several roots is assigned to the first. Small
    hierarchies are traversed on the driver and broadcast, and larger ones are resolved with iterative joins.
    """
    if isinstance(error_types, DataFrame):
        edges_df = error_types.select("error_type", "parent_type")
        local_edges = fetch_if_small(edges_df, max_local_types)
        if local_edges is None:
            return _resolve_families_with_joins(edges_df, roots)
        parents = dict(zip(*local_edges.to_pydict().values()))
    else:
        parents = {**declared_error_types(), **(error_types or {})}

    children = defaultdict(list)
    for child, parent in parents.items():
        children[parent].append(child)
    resolved: dict[str, tuple[str, str, int]] = {}
    for root, family in roots.items():
        frontier, hops = [root], 0
        while frontier:
            for name in frontier:
                resolved.setdefault(name, (name, family, hops))
            # Each type has one parent, so any cycle reachable from the root must pass through the root.
            frontier = [
                child for name in frontier for child in children[name] if child != root
            ]
            hops += 1
    return broadcast(create_literal_df(spark, resolved.values(), _FAMILY_SCHEMA))


def _payload(records: DataFrame) -> Column:
    """Return the replay payload: the raw fields as a JSON object, falling back to the raw text."""
    text = (
        field(RAW_TEXT) if RAW_TEXT in records.columns else expr("CAST(NULL AS STRING)")
    )
    if RAW_FIELDS not in records.columns:
        return text
    lossless_json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return coalesce(to_json(field(RAW_FIELDS), lossless_json_options), text)


def _resolve_families_with_joins(
    edges_df: DataFrame, roots: Mapping[str, str]
) -> DataFrame:
    spark = edges_df.sparkSession
    resolved_df = create_literal_df(spark, [], _FAMILY_SCHEMA)
    for root, family in roots.items():
        frontier_df = create_literal_df(spark, [(root, family, 0)], _FAMILY_SCHEMA)
        non_root_edges_df = edges_df.filter(field("error_type") != root)
        while not frontier_df.isEmpty():
            unvisited_df = frontier_df.join(resolved_df, "error_type", "left_anti")
            resolved_df = materialize(resolved_df.unionByName(unvisited_df))
            children_df = frontier_df.withColumnRenamed(
                "error_type", "parent_type"
            ).join(non_root_edges_df, "parent_type")
            frontier_df = materialize(
                children_df.selectExpr("error_type", "family", "hops + 1 AS hops")
            )
    return resolved_df
