"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starloom import schemas
from starloom.plans import sql
from starloom.sources.dataset import TABLES
from starloom.sources.table import Table

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal),
    "decimal(21,2)": (pa.decimal128(21, 2), Decimal),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}


def arrow_table(schema: schemas.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. Decimals and timestamps may be given as strings."""
    rows = list(rows)
    columns = {}
    for index, (name, dtype) in enumerate(schema.items()):
        arrow_type, parse = _TYPES[dtype]
        values = [
            None if row[index] is None else parse(str(row[index])) for row in rows
        ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def frame(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schemas.ddl(schema))


def landing(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    """Build raw order lines from tuples of six strings, with sequence numbers in input order."""
    return frame(
        spark,
        schemas.SEQUENCED_RAW_ORDERS,
        ((n, *line) for n, line in enumerate(lines, 1)),
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats so that results compare equal across engines."""
    return Counter(
        tuple(round(v, 7) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_rows(result: DataFrame, *columns: str) -> Counter:
    return to_multiset((result.select(*columns) if columns else result).collect())


def collect_as_text(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows with decimals and timestamps as strings, for comparison with literals."""
    rows = [
        tuple(str(v) if isinstance(v, Decimal | datetime) else v for v in row)
        for row in collect_rows(result, *columns).elements()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables loaded."""
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def run_reference_query(data_dir: str, name: str) -> list[tuple]:
    return connect(data_dir).sql(sql.statement(name)).fetchall()


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def collect_metric(result: DataFrame, metric: str, operator_prefix: str = "") -> int:
    """Run a query and sum a Spark metric over its operators, optionally filtered by name prefix."""
    result.collect()
    total = 0
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith(operator_prefix) and node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        stack.extend(children.apply(index) for index in range(children.size()))
    return total


@contextmanager
def watching_writes(observe: Callable[[DataFrame], object]) -> Iterator[list]:
    """Record the result of ``observe`` for each DataFrame written to Parquet in the block."""
    original_write = DataFrameWriter.parquet
    observations = []

    def write_spy(writer, *args, **kwargs):
        observations.append(observe(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield observations


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_writing(name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to a table, then inject a failure and assert that the block raises."""
    original_store = Table._store
    allowed_writes = iter(range(after))

    def store_or_fail(table: Table, *args):
        if table.folder.endswith(f"/{name}") and next(allowed_writes, None) is None:
            raise InterruptedError("stopped by the test")
        return original_store(table, *args)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="by the test"
    )
    with patch.object(Table, "_store", store_or_fail), expect_failure:
        yield
