"""Test data builders and assertion helpers."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.queries.catalog import discover_queries
from demandcast.scale.quantiles import MAX_DISTINCT_SETTING
from demandcast.scale.skew import MIN_SHARD_ROWS_SETTING
from demandcast.sources.schemas import (
    DEMAND_FEED,
    PREDICTIONS,
    SCORE_PANEL,
    TABLES,
    TRAIN_PANEL,
    to_ddl,
)
from demandcast.sources.tables import table_path

NAN = float("nan")
CELL = "qp02z1"
NEXT_CELL = "qp02z3"
FAR_CELL = "u4pruy"

# Force the large-input code paths on small inputs: no auto-broadcast, sharded keys, quantile range narrowing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_SHARD_ROWS_SETTING: 1,
    MAX_DISTINCT_SETTING: 3,
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are NULL."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def reading(demand=None, cell=CELL, day=48, slot=0, **others):
    """Build one panel row as a dict."""
    return {
        "geohash": cell,
        "day_no": day,
        "time_text": f"{slot // 4}:{slot % 4 * 15}",
        "demand": demand,
        **others,
    }


def train_rows(spark, *rows):
    """Build a training DataFrame. ``row_id`` defaults to each row's zero-based index."""
    return make_df(
        spark, TRAIN_PANEL, [{"row_id": index, **row} for index, row in enumerate(rows)]
    )


def score_rows(spark, *rows):
    return make_df(
        spark, SCORE_PANEL, [{"row_id": index, **row} for index, row in enumerate(rows)]
    )


def make_feed_df(spark, *rows):
    return make_df(spark, DEMAND_FEED, rows)


def forecast(spark, values):
    """Build a forecast DataFrame with row ids starting at 0."""
    return make_df(spark, PREDICTIONS, list(enumerate(values)))


def column(rows, name, by="row_id"):
    """Collect the values of one column, sorted by the ``by`` column."""
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row[by])]


def collect_sorted(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql, folder, **views):
    """Run a DuckDB query over the tables in a folder and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order. NULL and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance / 1000,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def to_indexed_pandas(table):
    """Convert an Arrow table to a pandas DataFrame indexed and sorted by ``row_id``."""
    return table.to_pandas().set_index("row_id").sort_index()


def assert_beats_cell_means(predictions, folder, max_mse_ratio=1):
    """Assert that a forecast covers the score rows and beats the cell-mean baseline's MSE on the late labels."""
    baseline_sql = """
        SELECT row_id, coalesce(mean, (SELECT avg(demand) FROM train_panel)) AS cell_mean, demand
        FROM score_panel
        LEFT JOIN (SELECT geohash, avg(demand) AS mean FROM train_panel GROUP BY ALL) USING (geohash)
        LEFT JOIN late_labels USING (row_id) ORDER BY row_id"""
    baseline = run_sql(baseline_sql, folder).to_pandas().set_index("row_id")
    assert predictions.index.equals(baseline.index)
    assert predictions.between(0, 1).all()
    assert ((predictions - baseline.demand) ** 2).mean() < max_mse_ratio * (
        (baseline.cell_mean - baseline.demand) ** 2
    ).mean()


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(rows):
    """Assert that the plan has no cartesian or nested loop joins, Python UDFs or unpartitioned windows."""
    plan = get_executed_plan(rows)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def run_queries(spark, folder, names, options=None):
    """Run queries concurrently, since each leaves most cores idle. Return completed futures of Arrow tables by name."""

    def run_query(name):
        result_df = discover_queries()[name](
            spark, folder, **(options or {}).get(name, {})
        )
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in names}
