"""Keep the generated code for wide plans below the JVM's JIT compilation limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

_COALESCE_MAX_PARTITIONS = 2**30


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitioning.

    Spark fuses a chain of joins and projections into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run interpreted, about 20x slower. A no-op ``coalesce`` ends the stage without a shuffle
    or a session config change, and still allows predicate pushdown and column pruning.
    """
    return df.coalesce(_COALESCE_MAX_PARTITIONS)
