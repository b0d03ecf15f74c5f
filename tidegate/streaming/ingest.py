"""Streaming version of the ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import POSITION, SOURCE_REF
from tidegate.logs import RunLog
from tidegate.plans.ingest import ingest
from tidegate.plans.spec import IngestSpec
from tidegate.sources.extractors import Extraction
from tidegate.streaming.runner import start_stream


def ingest_stream(
    records_df: DataFrame,
    spec: IngestSpec,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``ingest`` on every micro-batch of a stream of raw records.

    The stream's only state is its offsets, which replace source checkpoints: the upsert is idempotent and
    the dead-letter queue deduplicates its entries. For the result to be independent of micro-batch boundaries,
    the destination's version columns must order rows the same way as ``spec.order_by``. Records without lineage
    are tagged with their micro-batch label, so identical failures in different batches get separate entries.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        has_lineage = {SOURCE_REF, POSITION} & set(batch_df.columns)
        batch_df = (
            batch_df if has_lineage else batch_df.withColumn(SOURCE_REF, lit(label))
        )
        ingest(Extraction(batch_df), spec, RunLog(extractor="stream", run_id=label))

    return start_stream(records_df, process_batch, checkpoint_dir, every)
