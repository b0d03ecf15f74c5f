"""DuckDB reference queries for the expected output of the ``run_reports`` jobs."""

from tidegate.plans.orders_sql import parse_id_sql, parse_json_object_sql


def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(line, '{key}') = 'VARCHAR' THEN line ->> '{key}' END"


def _sum_metric_sql(metric: str, event: str) -> str:
    condition = (
        f"event = '{event}' AND regexp_full_match(line -> '{metric}', '-?[0-9]{{1,9}}')"
    )
    return f"CAST(sum(CASE WHEN {condition} THEN TRY_CAST(line ->> '{metric}' AS BIGINT) ELSE 0 END) AS BIGINT)"


_UTC_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{6})?Z"
)
_VALID_LOG_LINES = f"""
SELECT log_id, line, {_json_string_sql("run_id")} AS run_id, {_json_string_sql("event")} AS event,
       CASE WHEN regexp_full_match({_json_string_sql("timestamp")}, '{_UTC_TIMESTAMP_PATTERN}')
            THEN TRY_CAST(line ->> 'timestamp' AS TIMESTAMP) END AS logged_at
FROM (SELECT DISTINCT log_id, {parse_json_object_sql("log_text")} AS line FROM run_logs)
WHERE run_id IS NOT NULL AND event IS NOT NULL AND logged_at IS NOT NULL"""

RUN_OUTCOMES = f"""
SELECT run_id, first(line ->> 'source' ORDER BY logged_at, log_id) AS source_name,
       first(line ->> 'extractor' ORDER BY logged_at, log_id) AS extractor,
       min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS log_lines,
       {_sum_metric_sql("written", "batch_loaded")} AS written, {_sum_metric_sql("rejected", "records_rejected")} AS rejected,
       CASE WHEN bool_or(event = 'run_crashed') THEN 'crashed'
            WHEN bool_or(event = 'run_finished') THEN 'finished' ELSE 'unfinished' END AS outcome
FROM ({_VALID_LOG_LINES}) GROUP BY run_id"""

CHECKPOINT_REGRESSIONS = f"""
WITH saves AS (
    SELECT log_id, {_json_string_sql("source")} AS source_name, run_id, logged_at AS saved_at,
           {parse_id_sql(_json_string_sql("checkpoint"))} AS saved_position
    FROM ({_VALID_LOG_LINES})
    WHERE event = 'checkpoint_saved' AND source_name IS NOT NULL AND saved_position IS NOT NULL)
SELECT *, max(saved_position) OVER (PARTITION BY source_name ORDER BY saved_at, log_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest_before
FROM saves QUALIFY saved_position < highest_before"""

OVERLAPPING_RUNS = f"""
WITH runs AS (
    SELECT {_json_string_sql("source")} AS source_name, run_id, min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM ({_VALID_LOG_LINES}) GROUP BY ALL)
SELECT late.*, max(early.last_at) AS busy_until
FROM runs late JOIN runs early USING (source_name)
WHERE (early.first_at, early.run_id) < (late.first_at, late.run_id) AND early.last_at > late.first_at
GROUP BY ALL"""
