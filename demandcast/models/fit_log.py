"""Training checkpoints on shared storage, so that progress survives executor loss and application restarts.

``trees/`` gets one small Parquet file per checkpoint. ``checkpoints/`` holds the blocks with their running
predictions, and its commit marker lists the matching tree files. Partial output of an interrupted write is ignored.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.models.passes import BLOCK_SPARK_SCHEMA, get_rows_per_block
from demandcast.sources.versions import VersionedFolder

# Parquet checks the row group size only every 100 rows, which would be gigabytes of blocks.
_BLOCKS_PER_FILE = 8
# A scan is as slow as its largest task and tasks read whole files, so each core needs several files to limit skew.
_FILES_PER_CORE = 8
_PARTITION_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "2g"
)
# The default Arrow batch size assumes ordinary rows and would send a task dozens of blocks at once.
_BATCH_PER_BLOCK_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


@dataclass
class TrainingProgress:
    """The number of trees a model has grown, excluding tree 0, and its mean losses after each tree."""

    n_grown: int = -1
    training_losses: list[float] = field(default_factory=list)
    held_out_losses: list[float] = field(default_factory=list)
    finished: bool = False

    @property
    def n_kept(self) -> int:
        """The smallest tree count with the lowest held-out loss, or all trees if no held-out loss is tracked."""
        losses = self.held_out_losses
        return losses.index(min(losses)) + 1 if losses else self.n_grown


class CheckpointLog:
    """Training checkpoints stored in ``folder``. The tree schema is ``model``, ``tree_no`` and then ``columns``.

    Pass ``n_rows`` when creating a new log; it determines the number of blocks per file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: str, n_rows: int = 0
    ) -> None:
        self._spark, self._folder = spark, folder
        self._schema = StructType.fromDDL(f"model int, tree_no int, {columns}")
        self._checkpoints = VersionedFolder(spark, f"{folder}/checkpoints")
        self._latest = self._checkpoints.latest()
        self._n_rows = (
            self._latest.notes.get("n_rows", n_rows) if self._latest else n_rows
        )

    def add(
        self,
        tree_rows: Sequence[dict],
        progress: Sequence[TrainingProgress],
        blocks: DataFrame,
    ) -> None:
        """Append tree rows and replace the progress and blocks. Blocks are dropped once all models have finished."""
        parts = self._latest.notes["parts"] if self._latest else []
        metadata = {
            "parts": list(parts),
            "progress": list(map(asdict, progress)),
            "n_rows": self._n_rows,
        }
        with self._checkpoints.publish(**metadata) as version:
            if tree_rows:
                buffer = io.BytesIO()
                pq.write_table(
                    pa.Table.from_pylist(tree_rows, to_arrow_schema(self._schema)),
                    buffer,
                )
                self._checkpoints.files.write_bytes(
                    self._part(version.number), buffer.getvalue()
                )
                version.notes["parts"].append(version.number)
            if not all(status.finished for status in progress):
                blocks.write.options(**self._block_options()).parquet(
                    version.path, mode="append"
                )
        self._latest = version
        self._checkpoints.discard_own(keep=[version.number])

    def progress(self) -> list[TrainingProgress]:
        return [TrainingProgress(**status) for status in self._latest.notes["progress"]]

    def blocks(self) -> DataFrame:
        """Read the checkpointed blocks so that Python workers receive one block per Arrow batch."""
        return self._block_by_block.read.schema(BLOCK_SPARK_SCHEMA).parquet(
            self._latest.path
        )

    def blocks_by_file(self) -> DataFrame:
        """Read the blocks with one partition per file, so they can be balanced across tasks without a shuffle."""
        return self._file_by_file.read.schema(BLOCK_SPARK_SCHEMA).parquet(
            self._latest.path
        )

    def trees(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._part, self._latest.notes["parts"])
        )

    @cached_property
    def _block_by_block(self) -> SparkSession:
        return self._session_with(_BATCH_PER_BLOCK_CONF)

    @cached_property
    def _file_by_file(self) -> SparkSession:
        return self._session_with(_PARTITION_PER_FILE_CONF)

    def _session_with(self, overrides: dict[str, str]) -> SparkSession:
        """Apply config overrides in a new session, so that concurrent jobs keep their partition and batch sizes."""
        session = self._spark.newSession()
        for key, value in (
            self._spark.conf.getAll | overrides
        ).items() - session.conf.getAll.items():
            session.conf.set(key, value)
        return session

    def _block_options(self) -> dict[str, int | bool]:
        """Return the Parquet write options for blocks.

        Blocks are unique and never filtered on, so dictionary encoding and statistics would only duplicate them.
        """
        target_n_files = _FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        blocks_per_file = min(
            _BLOCKS_PER_FILE,
            max(1, self._n_rows // (get_rows_per_block(self._spark) * target_n_files)),
        )
        disabled_options = (
            "parquet.enable.dictionary",
            "parquet.column.statistics.enabled",
        )
        return {
            "maxRecordsPerFile": blocks_per_file,
            **dict.fromkeys(disabled_options, False),
        }

    def _part(self, version_no: int) -> str:
        return f"{self._folder}/trees/part-{version_no:06d}.parquet"
