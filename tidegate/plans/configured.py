"""Jobs for semi-structured records, driven by each source's configured schema and key fields."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    transform,
    when,
)

from tidegate.envelope import failure, field, flag_errors, healthy
from tidegate.errors import ValidationError
from tidegate.functions.keys import key_text, or_null_text, record_key
from tidegate.functions.text import FORMATS_BY_TYPE
from tidegate.logs import RunLog
from tidegate.operators.failures import dead_letter, drop_valid_payloads
from tidegate.operators.frames import collect_metadata_rows
from tidegate.operators.open_records import (
    FIELD_NAMES,
    VALUES,
    find_field_violations,
    explode_fields,
    value_of,
    with_field_arrays,
    with_invalid_fields,
    with_key_values,
)
from tidegate.operators.skew import salted_left_join
from tidegate.plans.outputs import Outputs
from tidegate.plans.spec import RECORD_KEY
from tidegate.plans.summary import RunSummary, count_outcomes
from tidegate.session import cached, run_concurrently
from tidegate.sinks.per_source import TablePerSource
from tidegate.sources.extractors import as_raw_records
from tidegate.sources.tables import read_table

# Extractor name for sources with semi-structured records.
MAPPING_EXTRACTOR = "mapping"

# Minimum percentage of a field's non-null values that must parse as a type for it to be suggested.
TYPE_SUGGESTION_MIN_PERCENT = 95

_METADATA_COLUMNS = ("source_name", RECORD_KEY, "loose_id", "changed_at", "deliveries")


def validate_configured_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records against their source's field specs, returning one row per missing, null or mistyped field."""
    records = with_field_arrays(read_table(spark, data_dir, "loose_records"))
    violations = find_field_violations(
        records, read_table(spark, data_dir, "field_specs")
    )
    return violations.select(
        "loose_id", "field_name", "source_name", "problem", "field_value"
    )


def idempotency_keys_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's idempotency key from its source's key fields, or report the missing key field."""
    key = record_key(field("key_values")).alias(RECORD_KEY)
    return _with_configured_keys(spark, data_dir).select(
        "loose_id", "source_name", key, "missing_field"
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions within a source that would make distinct records overwrite each other.

    ``cause`` is ``separator`` if a value contains the key separator, or ``null_text`` if a value
    equals the null placeholder.
    """
    key_values = field("key_values")
    distinct_keys = (
        _with_configured_keys(spark, data_dir)
        .groupBy("source_name", "key_values")
        .count()
        .withColumns(
            {
                "key_text": key_text(key_values),
                "spelled": transform(key_values, or_null_text),
            }
        )
    )
    # Records without a key collapse into a single identity, so the final filter drops them.
    key_stats = distinct_keys.groupBy("source_name", "key_text").agg(
        record_key(array("key_text")).alias(RECORD_KEY),
        expr("count(*) AS identities"),
        expr("sum(count) AS records"),
        expr("IF(min(spelled) = max(spelled), 'null_text', 'separator') AS cause"),
    )
    return key_stats.filter("identities > 1")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's observed and expected fields, reporting when each was first and last seen."""
    records = read_table(spark, data_dir, "loose_records")
    observed = (
        records.withColumn("field_name", explode(array_distinct("entries.field_name")))
        .filter("field_name IS NOT NULL")
        .groupBy("source_name", "field_name")
        .agg(
            expr("count(*) AS listed"),
            expr("min(changed_at) AS first_seen_at"),
            expr("max(changed_at) AS last_seen_at"),
        )
    )
    specs = read_table(spark, data_dir, "field_specs")
    expected = specs.selectExpr("source_name", "field_name", "true AS is_expected")
    fields = observed.join(expected, ["source_name", "field_name"], "full")
    record_counts = records.groupBy("source_name").agg(expr("count(*) AS records"))
    return salted_left_join(
        fields, record_counts, ["source_name"], spread_by="field_name"
    ).selectExpr(
        "source_name",
        "field_name",
        "CASE WHEN listed IS NULL THEN 'never_seen' WHEN is_expected THEN 'expected'"
        " ELSE 'unexpected' END AS state",
        "zeroifnull(listed) AS records_with",
        "zeroifnull(records) - zeroifnull(listed) AS records_without",
        "first_seen_at",
        "last_seen_at",
    )


def profile_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every source and suggest its type, to help draft specs and pick keys.

    Values are pre-aggregated so that each distinct value is type-checked only once.
    """
    fields = explode_fields(
        with_field_arrays(read_table(spark, data_dir, "loose_records"))
    )
    value_counts = fields.groupBy(
        "source_name", "field_name", expr("field_value AS value")
    ).count()
    value, count = field("value"), field("count")
    type_match_counts = [
        F.sum(when(isnotnull(text_format.parse(value)), count).otherwise(0)).alias(
            f"fits_{name}"
        )
        for name, text_format in FORMATS_BY_TYPE.items()
    ]
    field_stats = value_counts.groupBy("source_name", "field_name").agg(
        expr("sum(IF(value IS NULL, 0, count)) AS filled"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_values"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        *type_match_counts,
    )
    when_clauses = " ".join(
        f"WHEN filled > 0 AND 100 * fits_{name} >= {TYPE_SUGGESTION_MIN_PERCENT} * filled"
        f" THEN struct('{name}' AS suggested_type, filled - fits_{name} AS misfits)"
        for name in FORMATS_BY_TYPE
    )
    suggestion = expr(
        f"CASE {when_clauses} ELSE struct('string' AS suggested_type, 0L AS misfits) END"
    )
    profile_columns = (
        "source_name",
        "field_name",
        "filled",
        "null_values",
        "distinct_values",
        "max_length",
    )
    return field_stats.withColumn("suggestion", suggestion).select(
        *profile_columns, "suggestion.*"
    )


def ingest_configured_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each semi-structured source into its own typed table and return the rows' metadata columns.

    Keeps the latest record per key; ``deliveries`` counts the valid records with that key.
    Records that lack a key field or violate their field specs go to the dead-letter queue.
    """
    outputs = Outputs(spark, output)
    sources = read_table(spark, data_dir, "feed_sources").filter(
        field("extractor") == MAPPING_EXTRACTOR
    )
    specs = read_table(spark, data_dir, "field_specs")
    tables = _open_typed_tables(spark, outputs.destination, sources, specs)

    records = read_table(spark, data_dir, "loose_records", spread=True)
    raw = as_raw_records(records, "loose_id", ["changed_at", "entries"])
    validated = drop_valid_payloads(_judge(raw, sources, specs))
    with RunLog(extractor=MAPPING_EXTRACTOR).running() as run, cached(validated):
        outcomes = count_outcomes(validated)
        latest_records = _latest_with_delivery_count(healthy(validated))
        report, _ = run_concurrently(
            spark,
            lambda: tables.load(latest_records),
            lambda: outputs.dead_letters.send(dead_letter(validated, run.run_id)),
        )
        RunSummary.of(outcomes, report.require_whole()).log_to(run)
    return tables.read(latest_records.select(*_METADATA_COLUMNS).schema)


def _with_configured_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    records = with_field_arrays(read_table(spark, data_dir, "loose_records"))
    return with_key_values(records, read_table(spark, data_dir, "feed_sources"))


def _judge(records: DataFrame, sources: DataFrame, specs: DataFrame) -> DataFrame:
    checked = with_invalid_fields(
        with_key_values(with_field_arrays(records), sources), specs
    )
    bad_fields = expr(
        "array_except(array_append(invalid_fields, missing_field), array(NULL))"
    )
    message = concat(lit("invalid or absent fields: "), array_join(bad_fields, ", "))
    is_invalid = expr("size(invalid_fields) > 0 OR missing_field IS NOT NULL")
    flagged = flag_errors(
        checked,
        when(is_invalid, failure("validate", ValidationError, message, bad_fields)),
    )
    keyed = flagged.withColumn(RECORD_KEY, record_key(field("key_values")))
    return keyed.drop("invalid_fields", "missing_field", "key_values")


def _latest_with_delivery_count(records: DataFrame) -> DataFrame:
    record_struct = f"struct(loose_id, changed_at, {FIELD_NAMES}, {VALUES})"
    latest = expr(f"max_by({record_struct}, struct(changed_at, loose_id)) AS latest")
    deduplicated = records.groupBy("source_name", RECORD_KEY).agg(
        latest, expr("count(*) AS deliveries")
    )
    return deduplicated.select("source_name", RECORD_KEY, "latest.*", "deliveries")


def _open_typed_tables(
    spark: SparkSession, root: str, sources: DataFrame, specs: DataFrame
) -> TablePerSource:
    types_by_source: dict[str, dict[str, str]] = defaultdict(dict)
    for spec in collect_metadata_rows(specs.join(sources, "source_name", "left_semi")):
        types_by_source[spec["source_name"]][spec["field_name"]] = spec["field_type"]
    return TablePerSource(
        spark,
        root,
        [
            source["source_name"]
            for source in collect_metadata_rows(sources.select("source_name"))
        ],
        keys=[RECORD_KEY],
        version=["changed_at", "loose_id"],
        reshape=lambda df, source: _to_typed_columns(df, types_by_source[source]),
    )


def _to_typed_columns(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Select one typed column per configured field, along with the metadata and raw field arrays.

    Column names are case-insensitive, so name collisions are resolved by appending underscores.
    """
    columns = {name: field(name) for name in (*_METADATA_COLUMNS, FIELD_NAMES, VALUES)}
    for name in sorted(field_types):
        text_format = FORMATS_BY_TYPE.get(field_types[name])
        raw_value = value_of(name)
        column_name = name
        while not column_name or column_name.lower() in map(str.lower, columns):
            column_name += "_"
        columns[column_name] = (
            text_format.parse(raw_value) if text_format else raw_value
        )
    return df.select(*columns.values()).toDF(*columns)
