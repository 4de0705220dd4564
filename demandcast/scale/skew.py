"""Salted joins between rows and per-key statistics that stay balanced under data skew.

Skew profiling counts rows in a fixed number of hash buckets, so it aggregates before the shuffle and its
result does not grow with the data. Rows in a hot bucket are then salted across several shards, and only
that bucket's statistics are replicated, once per shard. If there are no hot buckets, a regular join is used.
Adaptive query execution cannot split these skewed joins because the statistics side ends in an aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import array, with_columns

MIN_SHARD_ROWS_SETTING = "spark.demandcast.minShardRows"
_MIN_SHARD_ROWS = 50_000
MAX_TASK_ROWS_SETTING = "spark.demandcast.maxTaskRows"
_MAX_TASK_ROWS = 1_000_000

# Several shards per task balance the load across tasks. Many buckets per shard keep non-skewed keys out of hot buckets.
_SHARDS_PER_TASK = 4
_BUCKETS_PER_SHARD = 16
_MAX_SHARDS = 2**14

_CHEAP_SHUFFLE_ROWS = 1_000_000
_MIN_TASK_ROWS = 20_000
_SHARD_COLUMN = "_shard"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to keep the cores busy and let each task sort or group its partition in memory."""
    parallelism = min(
        n_rows // _MIN_TASK_ROWS,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return max(
        1,
        parallelism,
        math.ceil(
            n_rows / int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(_MAX_TASK_ROWS)))
        ),
    )


def fits_one_task(spark: SparkSession, n_rows: float) -> bool:
    """Return whether a group of ``n_rows`` rows is too small to be worth splitting across tasks."""
    return n_rows <= _get_min_shard_rows(spark)


def hash_bucket(keys: Sequence[str], n_buckets: int) -> str:
    """Return a SQL expression for a key's hash bucket. Keys are cast to string so equal INTs and BIGINTs match."""
    return f"int(pmod(xxhash64({', '.join(f'string({key})' for key in keys)}), {n_buckets}))"


@dataclass(frozen=True)
class HotKeys:
    """Skew profile of one join key: its hot buckets and the number of shards each needs.

    ``n_hot_rows`` of the ``n_rows`` profiled rows fall in hot buckets. ``few_keys`` is true if some buckets are empty.
    """

    keys: tuple[str, ...]
    buckets: int
    shards: Mapping[int, int]
    n_rows: int
    n_hot_rows: int
    few_keys: bool

    @property
    def cheap_to_shuffle(self) -> bool:
        """Whether the input is small enough that shuffling it costs less than launching another job."""
        return self.n_rows <= _CHEAP_SHUFFLE_ROWS

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition small inputs, which are read by only one or two tasks, before expensive per-row work."""
        n_partitions = min(
            self.n_rows // _MIN_TASK_ROWS, get_shuffle_partitions(rows.sparkSession)
        )
        return (
            rows.repartition(n_partitions, "row_id")
            if self.cheap_to_shuffle and n_partitions > 1
            else rows
        )

    @property
    def shard_count(self) -> str:
        """SQL expression for the number of shards assigned to a row's key."""
        entries = ", ".join(
            f"{bucket}, {count}" for bucket, count in sorted(self.shards.items())
        )
        return (
            f"coalesce(map({entries})[{hash_bucket(self.keys, self.buckets)}], 1)"
            if entries
            else "1"
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, _SHARD_COLUMN] if self.shards else list(self.keys)

    def deal(self, rows: DataFrame, spread_by: str = "row_id") -> DataFrame:
        """Salt each row with a shard of its key. The salt is a hash of ``spread_by``, so retries are deterministic."""
        salt_expr = f"int(pmod(xxhash64({spread_by}), {self.shard_count}))"
        return (
            with_columns(rows, **{_SHARD_COLUMN: salt_expr})
            if self.shards and _SHARD_COLUMN not in rows.columns
            else rows
        )

    def shuffle_for_join(self, rows: DataFrame, chunk_index: str) -> DataFrame:
        """Assign each key's numbered chunks to its shards round-robin, then repartition by the join keys.

        Window functions over the chunks can then reuse this shuffle. The next join must be on this key.
        """
        salted_df = (
            with_columns(
                rows, **{_SHARD_COLUMN: f"pmod({chunk_index}, {self.shard_count})"}
            )
            if self.shards
            else rows
        )
        # A join reshuffles whichever side has fewer partitions.
        n_partitions = max(
            estimate_num_tasks(rows.sparkSession, self.n_rows),
            get_shuffle_partitions(rows.sparkSession),
        )
        return salted_df.repartition(n_partitions, *self.join_keys)

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a table once per shard of its key."""
        explode_expr = f"explode(sequence(0, {self.shard_count} - 1))"
        return (
            with_columns(table, **{_SHARD_COLUMN: explode_expr})
            if self.shards
            else table
        )

    def join(
        self, rows: DataFrame, table: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Left-join ``rows`` to a table that has one row per key and ``also_on`` value."""
        return (
            self.deal(rows)
            .join(self.repeat(table), [*self.join_keys, *also_on], "left")
            .drop(_SHARD_COLUMN)
        )


def profile_key_skew(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the hot buckets of several single-column or composite join keys in one scan.

    Streams cannot be profiled up front. The source limits each micro-batch's size, so no key is treated as hot.
    """
    spark = rows.sparkSession
    max_shards = min(_SHARDS_PER_TASK * get_shuffle_partitions(spark), _MAX_SHARDS)
    n_buckets = _BUCKETS_PER_SHARD * max_shards
    bucketed_df = rows.selectExpr(
        f"posexplode({array(hash_bucket(key, n_buckets) for key in keys)}) AS (key_no, bucket)"
    )
    counts = (
        []
        if rows.isStreaming
        else bucketed_df.groupBy("key_no", "bucket").count().collect()
    )
    min_shard_rows = _get_min_shard_rows(spark)

    def build_profile(key_index: int) -> HotKeys:
        bucket_counts = {
            bucket: count for index, bucket, count in counts if index == key_index
        }
        n_rows = sum(bucket_counts.values())
        shard_rows = max(min_shard_rows, n_rows / max_shards)
        shards = {
            bucket: math.ceil(count / shard_rows)
            for bucket, count in bucket_counts.items()
            if count > shard_rows
        }
        n_hot_rows = sum(bucket_counts[bucket] for bucket in shards)
        return HotKeys(
            tuple(keys[key_index]),
            n_buckets,
            shards,
            n_rows,
            n_hot_rows,
            few_keys=len(bucket_counts) < n_buckets,
        )

    return [build_profile(key_index) for key_index in range(len(keys))]


def find_hot_keys(rows: DataFrame, *key_columns: str) -> HotKeys:
    """Return the skew profile of a single join key."""
    return profile_key_skew(rows, [key_columns])[0]


def find_hot_keys_by_column(rows: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Return the skew profiles of several single-column join keys, keyed by column name."""
    return (
        dict(zip(columns, profile_key_skew(rows, [[column] for column in columns])))
        if columns
        else {}
    )


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Profile key skew in ``rows``, then join them to a table with few rows per key, salting any hot keys."""
    hot_keys = find_hot_keys(rows, *keys)
    return (
        hot_keys.deal(rows, spread_by)
        .join(hot_keys.repeat(table), hot_keys.join_keys, how)
        .drop(_SHARD_COLUMN)
    )


def _get_min_shard_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(_MIN_SHARD_ROWS)))
