"""Output directory layout for a job."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidegate.logs import new_run_id
from tidegate.operators.failures import dead_letter
from tidegate.sinks.checkpoints import CheckpointStore
from tidegate.sinks.database import Database
from tidegate.sinks.dead_letters import DeadLetterQueue
from tidegate.storage import Folder, generate_scratch_path

# SQLite allows one writer at a time, so more than a few connections only add lock contention.
EMBEDDED_CONNECTIONS = 4


class Outputs:
    """A job's ``destination``, ``dead_letters`` and ``checkpoints`` under one output directory.

    Rerunning a job with the same ``folder`` resumes from its saved state. If ``folder`` is omitted, the
    job starts in a new directory under ``spark.checkpoint.dir``. The dead-letter and checkpoint
    locations can be overridden, for example to share them between jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        dead_letter_dir: str | None = None,
        checkpoint_dir: str | None = None,
    ) -> None:
        self._spark = spark
        self.folder = str(folder or generate_scratch_path(spark, "job"))
        self.destination = self.path("destination")
        self.dead_letters = DeadLetterQueue(
            spark, dead_letter_dir or self.path("dead_letters")
        )
        self.checkpoints = CheckpointStore(
            spark, checkpoint_dir or self.path("checkpoints")
        )

    def path(self, name: str) -> str:
        """Return the path of a table in the output directory."""
        return f"{self.folder}/{name}"

    def is_first_run(self) -> bool:
        """Return True if no checkpoints have been saved yet."""
        return not self.checkpoints.table.files.exists()

    def resume_from(self, seed_df: DataFrame) -> DataFrame:
        """Return the current checkpoints, initializing the store from ``seed_df`` on the first run."""
        self.checkpoints.table.initialize(seed_df)
        return self.checkpoints.read()

    def embedded_database(self) -> Database:
        """Return a SQLite database in the output directory. Single-node only; clusters need an external database."""
        scheme, _, location = Folder(self._spark, self.folder).uri_of().partition(":")
        if scheme != "file":
            raise ValueError(
                f"an embedded database needs a mounted folder, not {self.folder}"
            )
        local_dir = Path(location)
        local_dir.mkdir(parents=True, exist_ok=True)
        return Database(f"sqlite:///{local_dir}/destination.db", EMBEDDED_CONNECTIONS)

    def queue_failures(self, records: DataFrame) -> int:
        """Send the failed rows in ``records`` to the dead-letter queue and return the number of new entries."""
        return self.dead_letters.send(dead_letter(records, new_run_id()))
