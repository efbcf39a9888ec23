"""Test helpers for building small tables and comparing results."""

import csv
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from plantseries import schemas

T0 = datetime(2019, 6, 1)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def at(seconds):
    return T0 + timedelta(seconds=float(seconds))


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples in column order. Omitted fields are null."""
    fields = [field.replace("`", "").split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame, where ``schema`` is an input table name or a DDL string."""
    schema = schemas.TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_reading(point, seconds, value, arrived=None):
    arrived_at = at(seconds if arrived is None else arrived)
    return {
        "point": point,
        "date": at(seconds),
        "value": value,
        "arrived_at": arrived_at,
    }


def make_feature(feature_id, name, members, unit_id=1):
    return {
        "feature_id": feature_id,
        "unit_id": unit_id,
        "feature": name,
        "members": members,
    }


def sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_in_date_order(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.date)]


def newest(folder):
    """Return the path of the highest-numbered output version in ``folder``."""
    return max(path for path in Path(folder).iterdir() if path.name.isdecimal())


def read_csv_lines(folder):
    """Read CSV part files in filename order and return the header followed by all data rows."""
    parts = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in sorted(Path(folder).glob("part-*"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute a query and return the number of rows output by its Parquet scans, before any Filter node."""
    df.collect()

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches an Arrow table within floating-point tolerance, ignoring row order."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_plan_metrics(df, metric_name):
    """Execute a query and return the metric from each plan node that reports it, from root to leaves."""
    df.collect()

    def collect_metrics(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_values = (
            [node.metrics().apply(metric_name).value()]
            if node.metrics().contains(metric_name)
            else []
        )
        return node_values + [
            value
            for n in range(node.children().size())
            for value in collect_metrics(node.children().apply(n))
        ]

    return collect_metrics(df._jdf.queryExecution().executedPlan())
