"""A log-structured Parquet table whose write cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.schemas import to_ddl
from demandcast.sources.versions import Version, VersionedFolder

MergeFn = Callable[[DataFrame], DataFrame]
Part = dict[str, int]

_COMPACTION_SIZE_RATIO = 4


class LogTable:
    """A merge-on-read table: each batch of changes is stored as a part, and ``merge`` combines the parts on read.

    ``merge`` must preserve the schema and give the same result whether or not some of its input was already merged.
    Compaction is size-tiered: it only merges parts of similar size, ``fan_in`` at a time. Both the number of parts
    and the write amplification therefore grow logarithmically with the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFn = lambda rows: rows,
        fan_in: int = 8,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._merge = merge
        self._fan_in = fan_in

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this is the last stored micro-batch, as when a stream stopped right after writing it."""
        version = self._folder.latest()
        return version is not None and version.notes["batch"] == batch_id

    def read(self) -> DataFrame:
        version = self._folder.current()
        return self._merge(self._stored(version, version.notes["parts"]))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self._publish(rows, [], None)

    def add(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        previous = self._folder.latest()
        version = self._publish(
            changes_df, previous.notes["parts"] if previous else [], batch_id
        )
        parts = version.notes["parts"]
        if parts_to_compact := self._smallest_alike(parts):
            remaining_parts = [part for part in parts if part not in parts_to_compact]
            compacted = self._publish(
                self._merge(self._stored(version, parts_to_compact)),
                remaining_parts,
                batch_id,
            )
            # Retain the parts just compacted for in-flight readers; those from earlier compactions can be deleted.
            self._folder.discard_own(
                keep={compacted.number, *(part["version"] for part in parts)}
            )

    def _smallest_alike(self, parts: list[Part]) -> list[Part]:
        """Return the smallest ``fan_in`` parts of similar size, or an empty list if there is no such group."""
        sorted_parts = sorted(parts, key=lambda part: part["bytes"])
        for start in range(len(parts) - self._fan_in + 1):
            group = sorted_parts[start : start + self._fan_in]
            if group[-1]["bytes"] <= _COMPACTION_SIZE_RATIO * group[0]["bytes"]:
                return group
        return []

    def _publish(
        self, rows: DataFrame, existing_parts: list[Part], batch_id: int | None
    ) -> Version:
        with self._folder.publish(
            batch=batch_id, schema=to_ddl(dict(rows.dtypes))
        ) as version:
            rows.write.parquet(version.path, mode="append")
            new_part = {
                "version": version.number,
                "bytes": self._folder.files.size(version.path),
            }
            version.notes["parts"] = [*existing_parts, new_part]
        return version

    def _stored(self, version: Version, parts: list[Part]) -> DataFrame:
        folders = (self._folder.folder_of(part["version"]) for part in parts)
        return self._spark.read.schema(version.notes["schema"]).parquet(*folders)
