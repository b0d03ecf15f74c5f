"""DuckDB reference queries for the expected output of the ``configured`` jobs."""

from tidegate.plans.orders_sql import parse_money_sql, parse_timestamp_sql, latest

_TYPE_CHECKS = {
    "integer": "regexp_full_match(field_value, '-?[0-9]{1,18}')",
    "decimal": f"{parse_money_sql('field_value')} IS NOT NULL",
    "boolean": "regexp_full_match(field_value, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')",
    "date": parse_timestamp_sql("(field_value || ' 00:00:00')") + " IS NOT NULL",
    "timestamp": f"{parse_timestamp_sql('field_value')} IS NOT NULL",
}
_TYPE_CHECK_CASES = " ".join(
    f"WHEN '{name}' THEN {check}" for name, check in _TYPE_CHECKS.items()
)
_SUGGESTED_TYPE_CASES = " ".join(
    f"WHEN filled > 0 AND count(*) FILTER ({check}) >= 0.95 * filled THEN '{name}'"
    for name, check in _TYPE_CHECKS.items()
)
_MATCH_COUNT_CASES = " ".join(
    f"WHEN '{name}' THEN count(*) FILTER ({check})"
    for name, check in _TYPE_CHECKS.items()
)

_ENTRIES = """(SELECT loose_id, source_name, changed_at, unnest(entries, recursive := true),
                      generate_subscripts(entries, 1) AS place FROM loose_records)"""
_FIELDS = latest(
    f"{_ENTRIES} WHERE field_name IS NOT NULL", "loose_id, field_name", "place DESC"
)

_KEYED_RECORDS = f"""
WITH key_fields AS (
    SELECT source_name, unnest(key_fields) AS field_name, generate_subscripts(key_fields, 1) AS nth
    FROM feed_sources)
SELECT loose_id, source_name, list(field_value ORDER BY nth) AS key_values,
       list(coalesce(field_value, 'None') ORDER BY nth) AS spelled,
       string_agg(coalesce(field_value, 'None'), '|' ORDER BY nth) AS key_text,
       arg_min(field_name, nth) FILTER (place IS NULL) AS missing_field
FROM loose_records JOIN key_fields USING (source_name)
LEFT JOIN ({_FIELDS}) USING (loose_id, source_name, field_name)
WHERE field_name IS NOT NULL GROUP BY loose_id, source_name"""

FIELD_VIOLATIONS = f"""
SELECT loose_id, field_name, source_name,
       CASE WHEN is_required AND place IS NULL THEN 'absent'
            WHEN is_required AND field_value IS NULL THEN 'null'
            WHEN field_value IS NOT NULL AND NOT CASE field_type {_TYPE_CHECK_CASES} ELSE true END
            THEN 'wrong_type' END AS problem,
       field_value
FROM loose_records JOIN field_specs USING (source_name)
LEFT JOIN ({_FIELDS}) USING (loose_id, source_name, field_name)
WHERE problem IS NOT NULL"""

CONFIGURED_KEYS = f"""
SELECT loose_id, source_name, CASE WHEN missing_field IS NULL THEN sha256(key_text) END AS record_key,
       missing_field
FROM ({_KEYED_RECORDS})"""

KEY_COLLISIONS = f"""
SELECT source_name, key_text, sha256(key_text) AS record_key, count(DISTINCT key_values) AS identities,
       count(*) AS records, CASE WHEN count(DISTINCT spelled) > 1 THEN 'separator' ELSE 'null_text' END AS cause
FROM ({_KEYED_RECORDS}) WHERE missing_field IS NULL GROUP BY source_name, key_text HAVING identities > 1"""

SCHEMA_DRIFT = f"""
SELECT source_name, field_name,
       CASE WHEN count(loose_id) = 0 THEN 'never_seen' WHEN count(field_type) = 0 THEN 'unexpected'
            ELSE 'expected' END AS state,
       count(loose_id) AS records_with, coalesce(max(records), 0) - count(loose_id) AS records_without,
       min(changed_at) AS first_seen_at, max(changed_at) AS last_seen_at
FROM ({_FIELDS}) FULL JOIN field_specs USING (source_name, field_name)
LEFT JOIN (SELECT source_name, count(*) AS records FROM loose_records GROUP BY source_name) USING (source_name)
GROUP BY source_name, field_name"""

FIELD_PROFILES = f"""
SELECT source_name, field_name, count(field_value) AS filled, count(*) - filled AS null_values,
       count(DISTINCT field_value) AS distinct_values, CAST(max(length(field_value)) AS INTEGER) AS max_length,
       CASE {_SUGGESTED_TYPE_CASES} ELSE 'string' END AS suggested_type,
       filled - CASE suggested_type {_MATCH_COUNT_CASES} ELSE filled END AS misfits
FROM ({_FIELDS}) GROUP BY source_name, field_name"""

LOADED_RECORDS = f"""
WITH accepted AS (
    SELECT source_name, record_key, loose_id, changed_at,
           count(*) OVER (PARTITION BY source_name, record_key) AS deliveries
    FROM ({CONFIGURED_KEYS}) JOIN loose_records USING (loose_id, source_name)
    JOIN feed_sources USING (source_name)
    WHERE extractor = 'mapping' AND record_key IS NOT NULL
      AND loose_id NOT IN (SELECT loose_id FROM ({FIELD_VIOLATIONS})))
{latest("accepted", "source_name, record_key", "changed_at DESC NULLS LAST, loose_id DESC")}"""
