"""Helpers for running NumPy code in Spark tasks on bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import filesystem
from starloom.llm.arrays import chunk_by_weight
from starloom.llm.columns import text_or_empty, with_struct_fields
from starloom.scaling import new_folder

# Processing this much text at a time keeps the intermediate arrays in the CPU cache.
CHUNK_BYTES = 1 << 20
# Each task holds several off-heap copies of an Arrow batch, so batches are kept small.
BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
# Arrays are summed in slices of this many elements to spread the aggregation across tasks.
SLICE_LENGTH = 1 << 14

_contexts_with_package = WeakSet()


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``chunk_bytes`` of text each, without splitting any text."""
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def annotate(
    docs: DataFrame,
    text_col: str,
    compute_columns: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute_columns`` returns for each batch of texts.

    Only the text column is sent to the Python workers.
    """

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_columns(texts[chunk]))
            for chunk in chunk_by_bytes(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    _prepare_session(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    annotate_udf = F.arrow_udf(annotate_batch, schema).asNondeterministic()
    return with_struct_fields(docs, annotate_udf(text_or_empty(text_col)))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Prepare the session and run a function from this package with ``mapInArrow``."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Prepare the session and run a function from this package with ``applyInArrow``.

    The caller must keep group sizes bounded.
    """
    _prepare_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def sum_arrays(
    rows: DataFrame,
    tally: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    single: bool = False,
    combine: Callable[..., np.ndarray] | None = None,
) -> np.ndarray:
    """Sum the arrays of size ``length`` that ``tally`` computes for each partition.

    The sum runs on the executors, so the driver collects one array regardless of partition count.
    It uses double precision; with ``single``, the final sums are cast to float32 before collection.
    With ``combine``, ``tally`` returns stacked arrays. The tasks pass their sums to ``combine``,
    which must be element-wise and map all-zero inputs to zero, and only its result is collected.
    """
    dtype, sql_type = (np.float32, "float") if single else (np.float64, "double")

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = tally(batches).astype(np.float32, copy=False)
        totals = totals if combine else totals.ravel()
        for start in range(0, length, SLICE_LENGTH):
            part = totals[..., start : start + SLICE_LENGTH].ravel()
            if part.any():
                yield pa.record_batch({"start": [start], "part": [part.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                values = np.frombuffer(part.as_buffer(), np.float32)
                if start not in sums:
                    sums[start] = np.zeros(len(values))
                sums[start] += values
        for start, part in sums.items():
            part = part.astype(dtype, copy=False)
            if combine:
                part = combine(*part.reshape(-1, min(SLICE_LENGTH, length - start)))
            yield pa.record_batch({"start": [start], "part": [part]})

    # Use a binary column: Spark copies bytes in bulk but converts arrays element by element.
    partial_sums = map_batches(
        rows, emit_partial_sums, "start bigint, part binary"
    ).repartition("start")
    sums = map_batches(
        partial_sums, merge_partial_sums, f"start bigint, part array<{sql_type}>"
    ).toArrow()
    result = np.zeros(length, dtype)
    for start, part in zip(sums["start"].to_pylist(), sums["part"]):
        result[start : start + len(part)] = part.values.to_numpy()
    return result


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list column from list offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless the user has configured it, and ship the package."""
    if spark.conf.get(BATCH_SIZE_CONF, None) is None:
        spark.conf.set(BATCH_SIZE_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext so that executors do not need it installed."""
    context = spark.sparkContext
    package_dir = Path(filesystem.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_folder(spark, package_dir.name)}.zip"
    filesystem.create_file(spark, path, buffer.getvalue())
    context.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(context)
