"""Running order sources by the extractor that their configuration names."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tidegate.envelope import LINE, POSITION, SOURCE, field, healthy
from tidegate.errors import TransformError, UnknownExtractorError, ValidationError
from tidegate.logs import RunLog, new_run_id
from tidegate.operators.failures import filter_by_error_family
from tidegate.operators.frames import (
    to_struct_type,
    collect_metadata_rows,
    create_literal_df,
)
from tidegate.operators.retries import due_entries, filter_unresolved
from tidegate.plans.configured import MAPPING_EXTRACTOR
from tidegate.plans.ingest import ingest_together
from tidegate.plans.orders import (
    CSV_FILES,
    FIXED_WIDTH_FILES,
    JSON_LINES_FILES,
    ORDER_FEED,
    ORDER_KEY,
    STORED_FIELDS,
    judge_orders,
    build_order_spec,
    with_order_key,
)
from tidegate.plans.outputs import Outputs
from tidegate.plans.replay import replay
from tidegate.plans.spec import RECORD_KEY, IngestSpec
from tidegate.plans.summary import RunSummary
from tidegate.policies import RetryPolicy
from tidegate.session import session_with_shuffle_cleanup, run_concurrently
from tidegate.sinks.database import Database, DatabaseTable
from tidegate.sinks.interfaces import Destination
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.partial import PartialUpdateDestination
from tidegate.sinks.per_source import TablePerSource
from tidegate.sources.extractors import Extraction, Extractor, ExtractorRegistry
from tidegate.sources.tables import STORED_ORDER_SCHEMA, read_table

REPORT_SCHEMA = (
    "source_name STRING, outcome STRING, extracted BIGINT, validation_errors BIGINT, "
    "transform_errors BIGINT, other_errors BIGINT, loaded BIGINT, duplicates BIGINT, new_checkpoint STRING"
)
DATABASE_SCHEMA = f"{STORED_ORDER_SCHEMA}, note STRING, source_name STRING, record_id BIGINT, line_no BIGINT, replayed BOOLEAN"

# A table's version is the whole rank of its records, so it does not matter which run brings which.
_VERSION_COLUMNS = ("last_seen", "source_name", "position", "line_no")


def build_order_registry() -> ExtractorRegistry:
    """A registry of all order extractors that come with the library. Add your own to it."""
    return ExtractorRegistry(
        {
            "orders": ORDER_FEED,
            "csv": CSV_FILES,
            "jsonl": JSON_LINES_FILES,
            "fixed": FIXED_WIDTH_FILES,
        }
    )


def run_named_sources(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    destination_dir: str,
    dead_letter_dir: str,
    checkpoint_dir: str,
    registry: ExtractorRegistry | None = None,
) -> DataFrame:
    """Resume each of ``sources`` into a table of its own, and account for every record read.

    A source whose configured extractor is not in ``registry`` is reported with the outcome
    ``UnknownExtractorError`` and left unread. All others are read in one pass over their input.
    """
    outputs = Outputs(spark, destination_dir, dead_letter_dir, checkpoint_dir)
    is_named = field("source_name").isin(list(sources))
    configured = _get_configured_extractors(spark, data_dir, is_named)
    registry = registry or build_order_registry()
    known = _filter_runnable_sources(
        {name: configured.get(name) for name in sources}, registry
    )
    tables = TablePerSource(
        spark, destination_dir, list(known), ORDER_KEY, _VERSION_COLUMNS
    )
    spec = replace(_spec(tables, outputs), account_by_source=True)

    job_id = new_run_id()
    with ExitStack() as running:
        logs = {
            name: running.enter_context(
                RunLog(name, extractor, f"{job_id}-{name}").running()
            )
            for name, extractor in known.items()
        }
        extractions = _extract_from_checkpoints(
            spark, data_dir, known, registry, outputs
        )
        run_id = concat(lit(f"{job_id}-"), field(SOURCE))
        summaries = ingest_together(extractions, spec, run_id).by_source
        stored = collect_metadata_rows(outputs.checkpoints.read().filter(is_named))
        reached = {row["source_name"]: row["saved_value"] for row in stored}
        for name, summary in summaries.items():
            summary.log_to(logs[name])
            logs[name].event("checkpoint_saved", checkpoint=reached.get(name))

    def account(name: str) -> tuple:
        summary = summaries.get(name, RunSummary())
        invalid = summary.failures.get(ValidationError.__name__, 0)
        unbalanced = summary.failures.get(TransformError.__name__, 0)
        others = summary.dead_lettered - invalid - unbalanced
        outcome = "ok" if name in known else UnknownExtractorError.__name__
        counts = (
            summary.extracted,
            invalid,
            unbalanced,
            others,
            summary.loaded,
            summary.superseded,
        )
        return (name, outcome, *counts, reached.get(name))

    return create_literal_df(spark, map(account, sources), REPORT_SCHEMA)


def replay_sources(
    spark: SparkSession,
    data_dir: str,
    destination_dir: str,
    dead_letter_dir: str,
    registry: ExtractorRegistry | None = None,
    policy: RetryPolicy = RetryPolicy(),
    error_family: str | None = None,
) -> int:
    """Replay what ``run_named_sources`` queued into the sources' tables; return how many are resolved.

    It takes the transient entries that are due now or, on request, all open ones of an ``error_family``.
    An entry's corrected payload, if it has one, is used in place of the original.
    """
    outputs = Outputs(spark, destination_dir, dead_letter_dir)
    registry = registry or build_order_registry()
    known = _filter_runnable_sources(_get_order_sources(spark, data_dir), registry)
    spec = _spec(
        TablePerSource(
            spark, destination_dir, list(known), ORDER_KEY, _VERSION_COLUMNS
        ),
        outputs,
    )
    return _replay_by_extractor(
        outputs, spec, _group_by_extractor(known, registry), policy, error_family
    )


def ensure_orders_table(database: Database) -> DatabaseTable:
    """The table ``source_orders``, created unless it exists. Sources never share one of its transactions."""
    version = ["last_seen", "record_id", "line_no"]
    orders = DatabaseTable(
        database,
        "source_orders",
        to_struct_type(DATABASE_SCHEMA),
        ORDER_KEY,
        version,
        ["source_name"],
    )
    orders.create()
    return orders


def run_sources_into(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    database: Database,
    dead_letter_dir: str,
    checkpoint_dir: str,
    registry: ExtractorRegistry | None = None,
) -> RunSummary:
    """Resume ``sources`` into ``database_orders``, which a first run fills from the stored orders.

    Per order the latest ``last_seen`` wins, then the highest position, which is stored as ``record_id``.
    The records behind a transaction that the database refuses are queued as ``LoadError`` for ``replay_into``.
    A source whose extractor is not in ``registry`` is an ``UnknownExtractorError``, and nothing is run.
    """
    spark = session_with_shuffle_cleanup(spark)
    outputs = Outputs(spark, None, dead_letter_dir, checkpoint_dir)
    registry = registry or build_order_registry()
    configured = _get_configured_extractors(
        spark, data_dir, field("source_name").isin(list(sources))
    )
    extractors = {name: configured.get(name) for name in sources}
    for name in extractors.values():
        registry.resolve(name)
    orders = ensure_orders_table(database)
    if outputs.is_first_run():
        stored = read_table(spark, data_dir, "order_store").withColumn(
            "replayed", lit(False)
        )
        orders.load(stored.to(orders.schema)).require_whole()
    with RunLog(extractor=",".join(sorted(set(extractors.values())))).running() as run:
        extractions = _extract_from_checkpoints(
            spark, data_dir, extractors, registry, outputs
        )
        summary = ingest_together(
            extractions,
            _build_database_spec(orders, outputs, replayed=False),
            run.run_id,
        )
        summary.log_to(run)
    return summary


def replay_into(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    dead_letter_dir: str,
    registry: ExtractorRegistry | None = None,
    policy: RetryPolicy = RetryPolicy(),
    error_family: str | None = None,
    as_of: datetime | None = None,
) -> int:
    """Like ``replay_sources``, for what ``run_sources_into`` queued. The rows that it writes are ``replayed``."""
    spark = session_with_shuffle_cleanup(spark)
    outputs = Outputs(spark, None, dead_letter_dir)
    registry = registry or build_order_registry()
    known = _filter_runnable_sources(_get_order_sources(spark, data_dir), registry)
    spec = _build_database_spec(ensure_orders_table(database), outputs, replayed=True)
    return _replay_by_extractor(
        outputs, spec, _group_by_extractor(known, registry), policy, error_family, as_of
    )


def run_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume every source found in the order feed, and report what became of its records."""
    outputs = Outputs(spark, output)
    found = (
        read_table(spark, data_dir, ORDER_FEED.table).select("source_name").distinct()
    )
    report = run_named_sources(
        spark,
        data_dir,
        sources=sorted(row["source_name"] for row in collect_metadata_rows(found)),
        destination_dir=outputs.destination,
        dead_letter_dir=outputs.path("dead_letters"),
        checkpoint_dir=outputs.path("checkpoints"),
        registry=ExtractorRegistry({"orders": ORDER_FEED}),
    )
    return report.drop("other_errors")


def ingest_mixed_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume all configured order sources, feeds and files alike, into one table, and return it.

    The table starts as the stored orders. ``source_name`` tells which source last wrote a row and is
    null for untouched rows. Equal versions are decided by source name, then by place in the source.
    A winner from a format without customers leaves the stored ``customer_ref`` as it is.
    """
    outputs = Outputs(spark, output)
    orders = KeyedTable(spark, outputs.destination, ORDER_KEY, _VERSION_COLUMNS)
    ranked = to_struct_type(
        f"{STORED_ORDER_SCHEMA}, source_name STRING, position BIGINT, line_no BIGINT"
    )
    orders.initialize(
        with_order_key(read_table(spark, data_dir, "order_store").to(ranked))
    )
    spec = _spec(
        PartialUpdateDestination(orders, {"customer_ref": "has_customer"}),
        outputs,
        "has_customer",
    )

    registry = build_order_registry()
    known = _filter_runnable_sources(_get_order_sources(spark, data_dir), registry)
    with RunLog(extractor=",".join(sorted(set(known.values())))).running() as run:
        extractions = _extract_from_checkpoints(
            spark, data_dir, known, registry, outputs
        )
        ingest_together(extractions, spec, run.run_id).log_to(run)
    return orders.read().select(
        "order_id", RECORD_KEY, *STORED_FIELDS[1:], "source_name"
    )


def _get_configured_extractors(
    spark: SparkSession, data_dir: str, wanted: Column
) -> dict[str, str]:
    sources = (
        read_table(spark, data_dir, "feed_sources")
        .filter(wanted)
        .select("source_name", "extractor")
    )
    return {
        row["source_name"]: row["extractor"] for row in collect_metadata_rows(sources)
    }


def _get_order_sources(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return _get_configured_extractors(
        spark, data_dir, field("extractor") != MAPPING_EXTRACTOR
    )


def _replay_by_extractor(
    outputs: Outputs,
    spec: IngestSpec,
    extractors: Sequence[tuple[Extractor, Column]],
    policy: RetryPolicy,
    error_family: str | None,
    as_of: datetime | None = None,
) -> int:
    queued = filter_unresolved(outputs.dead_letters.read())
    chosen = (
        filter_by_error_family(queued, error_family)
        if error_family
        else due_entries(queued, as_of, policy)
    )
    resolved = 0
    for extractor, is_own in extractors:
        if not chosen.filter(is_own).isEmpty():
            tried = replay(
                chosen.filter(is_own),
                spec,
                extractor.fields,
                "coalesce(corrected_payload, payload)",
            )
            resolved += healthy(tried).count()
    return resolved


def _group_by_extractor(
    extractors: Mapping[str, str], registry: ExtractorRegistry
) -> list[tuple[Extractor, Column]]:
    """Each extractor in use, with the condition that picks the rows of its sources."""
    sharing = defaultdict(list)
    for source, name in extractors.items():
        sharing[name].append(source)
    return [
        (registry.resolve(name), field("source_name").isin(sources))
        for name, sources in sharing.items()
    ]


def _filter_runnable_sources(
    extractors: Mapping[str, str | None], registry: ExtractorRegistry
) -> dict[str, str]:
    """The sources that can be run. Each of the others is logged with the names that would work."""
    known = {}
    for source, name in extractors.items():
        try:
            registry.resolve(name)
        except UnknownExtractorError as error:
            RunLog(source, name).event(
                "source_skipped", logging.WARNING, reason=str(error)
            )
        else:
            known[source] = name
    return known


def _extract_from_checkpoints(
    spark: SparkSession,
    data_dir: str,
    extractors: Mapping[str, str],
    registry: ExtractorRegistry,
    outputs: Outputs,
) -> list[Extraction]:
    """Extract sources from their checkpoints, together where they share an extractor."""
    saved = outputs.resume_from(read_table(spark, data_dir, "saved_checkpoints"))

    def extract(extractor: Extractor, is_own: Column) -> Extraction:
        rows = read_table(spark, data_dir, extractor.table, spread=True)
        return extractor.extract(rows.filter(is_own), saved.filter(is_own))

    return run_concurrently(
        spark,
        *[
            partial(extract, *each)
            for each in _group_by_extractor(extractors, registry)
        ],
    )


def _spec(destination: Destination, outputs: Outputs, *more: str) -> IngestSpec:
    columns = [
        *STORED_FIELDS,
        f"{SOURCE} AS source_name",
        f"bigint({POSITION}) AS position",
        f"{LINE} AS line_no",
    ]
    return build_order_spec(
        destination,
        outputs,
        [*columns, *more],
        (SOURCE, POSITION, LINE),
        _judge_any_format,
    )


def _build_database_spec(
    orders: DatabaseTable, outputs: Outputs, replayed: bool
) -> IngestSpec:
    lineage = [
        f"{SOURCE} AS source_name",
        f"{POSITION} AS record_id",
        f"{LINE} AS line_no",
    ]
    columns = [*STORED_FIELDS, "note", *lineage, f"{replayed} AS replayed"]
    return build_order_spec(
        orders, outputs, columns, (POSITION, LINE), _judge_any_format
    )


def _judge_any_format(records: DataFrame) -> DataFrame:
    """Judge orders, and add the columns that not every format has."""
    blanks = {"customer_ref": "string", "note": "string", LINE: "bigint"}
    lacking = {
        name: lit(None).cast(kind)
        for name, kind in blanks.items()
        if name not in records.columns
    }
    return judge_orders(records).withColumns(
        {**lacking, "has_customer": lit("customer_ref" not in lacking)}
    )
