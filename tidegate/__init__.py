"""Reliable ingestion on PySpark: every record is loaded once, superseded, or dead-lettered with a reason."""

from tidegate.envelope import failed, healthy, keep_raw_fields
from tidegate.operators.decoding import decode_fallback, quarantine_corrupt
from tidegate.operators.deduplication import deduplicate
from tidegate.operators.failures import classify_failures, dead_letter
from tidegate.operators.incremental import incremental_extract, next_checkpoint
from tidegate.operators.keying import idempotency_key
from tidegate.operators.merging import upsert
from tidegate.operators.reconciliation import reconcile_totals
from tidegate.operators.retries import due_entries
from tidegate.operators.transformation import check_rules, transform
from tidegate.operators.user_stages import apply_user_stage
from tidegate.operators.validation import validate
from tidegate.plans.backfill import Backfill
from tidegate.plans.replay import replay
from tidegate.plans.spec import IngestSpec
from tidegate.plans.user_loads import load_through
from tidegate.policies import OutagePolicy, RetryPolicy
from tidegate.session import build_session
from tidegate.sinks.catalog import CatalogTable
from tidegate.sinks.checkpoints import CheckpointStore
from tidegate.sinks.database import Database, DatabaseTable
from tidegate.sinks.dead_letters import DeadLetterQueue
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.partitioned import PartitionedTable
from tidegate.sources.extractors import Extraction, ExtractorRegistry, as_raw_records
from tidegate.sources.files import extract, extract_stream, list_files, watch_files
from tidegate.streaming.ingest import ingest_stream

__all__ = [
    "Backfill",
    "CatalogTable",
    "CheckpointStore",
    "Database",
    "DatabaseTable",
    "DeadLetterQueue",
    "Extraction",
    "ExtractorRegistry",
    "IngestSpec",
    "KeyedTable",
    "OutagePolicy",
    "PartitionedTable",
    "RetryPolicy",
    "apply_user_stage",
    "as_raw_records",
    "build_session",
    "check_rules",
    "classify_failures",
    "dead_letter",
    "decode_fallback",
    "deduplicate",
    "due_entries",
    "extract",
    "extract_stream",
    "failed",
    "healthy",
    "idempotency_key",
    "incremental_extract",
    "ingest_stream",
    "keep_raw_fields",
    "list_files",
    "load_through",
    "next_checkpoint",
    "quarantine_corrupt",
    "reconcile_totals",
    "replay",
    "transform",
    "upsert",
    "validate",
    "watch_files",
]
