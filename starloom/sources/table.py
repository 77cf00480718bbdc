"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and is committed once Spark adds its ``_SUCCESS``
marker. A table's snapshot is its latest committed ``full`` write plus any later ``added`` writes.
As a result, an interrupted job cannot corrupt a table, a table can be overwritten from its own
data, and concurrent readers keep their files. ``superseded`` lists obsolete directories; ``free``
deletes those written by the current run and leaves the rest to a retention job.
Only one writer per table is supported at a time.
"""

import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import filesystem
from starloom.scaling import is_small
from starloom.scaling.scratch import COMPRESSION_OPTIONS
from starloom.schemas import Schema, ddl

_WRITE_FOLDER = re.compile(r"/write=(\d+)\.(full|added|empty)\.([\w-]*)$", re.ASCII)
_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A row's tag comes from its directory name until compaction moves it into a column.
_ROW_TAG = "coalesce(first_tag, substring_index(write, '.', -1))"

_written_in_this_run: set[str] = set()


class TableWrite(NamedTuple):
    """Metadata for one write. The ``tag`` lets a job identify its own write after a restart."""

    number: int
    kind: str
    tag: str
    path: str


class Layout(NamedTuple):
    """The partitioning and sort order of a table's files.

    The partition ``column`` is a table column or a hidden integer column computed by ``derive``.
    If it is unset, files are only sorted, which avoids a shuffle and enables page skipping.
    """

    column: str | None = None
    derive: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()


class Table:
    """A directory of Parquet files with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.layout = layout
        self._last_scan: tuple[list[TableWrite], DataFrame] | None = None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        schema_path = f"{self.folder}/_schema.ddl"
        if not filesystem.exists(self.spark, schema_path):
            filesystem.create_file(self.spark, schema_path, ddl(self.schema))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_writes(self.writes())

    def read_tagged(self, tag_col: str) -> DataFrame:
        """Read the current snapshot, adding the tag of the write that first stored each row."""
        return self._scan(self.writes()).selectExpr(
            *self.schema, f"{_ROW_TAG} AS {tag_col}"
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to. Small tables are not pruned."""
        table_df = self._scan(self.writes())
        if not is_small(table_df):
            partitions = [
                value
                for (value,) in df.select(self.layout.derive()).distinct().collect()
            ]
            table_df = table_df.filter(F.col(self.layout.column).isin(partitions))
        return table_df.select(*self.schema)

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the rows of the given writes."""
        return self._scan(writes).selectExpr(*self.schema)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._store(df, "full", tag, self.schema)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` and return its rows as stored. Skip the write if the tag already exists."""
        if tag and self.has_tag(tag):
            return (
                self.read_tagged("first_tag")
                .filter(F.col("first_tag") == tag)
                .drop("first_tag")
            )
        return self._store(df, "added", tag, self.schema)

    def compact(self) -> None:
        """Compact small appends into one write. Run between jobs, not after an interrupted one."""
        writes = self.writes()
        if len(writes) > 1:
            tagged_schema = self.schema | {"first_tag": "string"}
            self._store(
                self.read_tagged("first_tag"), "full", writes[-1].tag, tagged_schema
            )

    def clear(self) -> None:
        """Truncate the table. It keeps its schema and remains readable."""
        if self.writes():
            filesystem.create_file(
                self.spark, f"{self._next('empty', '').path}/_SUCCESS"
            )

    def is_blank(self) -> bool:
        """Return whether there are no writes since creation or truncation. Reads no data."""
        return not self.writes()

    def has_rows(self) -> bool:
        """Return whether the table contains any rows."""
        return not self._scan(self.writes()).isEmpty()

    def has_tag(self, tag: str) -> bool:
        """Return whether the current snapshot includes a write with this tag."""
        return any(write.tag == tag for write in self.writes())

    def writes(self) -> list[TableWrite]:
        """List the writes in the current snapshot, oldest first."""
        return [write for write in self._current() if write.kind != "empty"]

    def superseded(self) -> list[str]:
        """List directories of overwritten data and of failed writes before the latest commit."""
        current = {write.number for write in self._current()}
        unreferenced = (
            write for write in self._list("*") if write.number not in current
        )
        return [
            write.path
            for write in unreferenced
            if write.number < max(current, default=0)
        ]

    def free(self) -> None:
        """Delete superseded directories written by this run. They must have no active readers."""
        stale_paths = {
            f"{self.folder}/{posixpath.basename(path)}" for path in self.superseded()
        }
        for stale_path in stale_paths & _written_in_this_run:
            fs, hadoop_path = filesystem.resolve_path(self.spark, stale_path)
            fs.delete(hadoop_path, True)
            _written_in_this_run.remove(stale_path)

    def read_storage(self) -> DataFrame:
        """Read all of the table's files, including superseded ones."""
        return self.read_writes(
            [write for write in self._list("*") if write.kind != "empty"]
        )

    def _current(self) -> list[TableWrite]:
        committed = self._list("*/_SUCCESS")
        snapshot_starts = [
            index for index, write in enumerate(committed) if write.kind != "added"
        ]
        return committed[max(snapshot_starts, default=0) :]

    def _list(self, pattern: str) -> list[TableWrite]:
        paths = filesystem.glob(
            self.spark, f"{filesystem.escape(self.folder)}/write={pattern}"
        )
        matches = (
            _WRITE_FOLDER.search(path.removesuffix("/_SUCCESS")) for path in paths
        )
        return sorted(TableWrite(int(m[1]), m[2], m[3], m.string) for m in matches if m)

    def _next(self, kind: str, tag: str) -> TableWrite:
        number = max((write.number for write in self._list("*")), default=0) + 1
        path = f"{self.folder}/write={number:06d}.{kind}.{tag}"
        if not _WRITE_FOLDER.search(path):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        return TableWrite(number, kind, tag, path)

    def _scan(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Scan the writes, reusing the last file listing since committed writes are immutable."""
        scan = self._last_scan
        if scan is None or scan[0] != list(writes):
            scan = self._last_scan = list(writes), self._open(writes)
        return scan[1]

    def _open(self, writes: Sequence[TableWrite]) -> DataFrame:
        schema = self.schema | {"first_tag": "string", "write": "string"}
        if self.layout and self.layout.derive:
            schema[self.layout.column] = "int"
        if not writes:
            nulls = ", ".join(
                f"cast(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
            )
            return self.spark.sql(f"SELECT {nulls} WHERE false")
        reader = self.spark.read.schema(ddl(schema)).option("basePath", self.folder)
        return reader.parquet(*(filesystem.escape(write.path) for write in writes))

    def _store(self, df: DataFrame, kind: str, tag: str, schema: Schema) -> DataFrame:
        write = self._next(kind, tag)
        df = df.selectExpr(*(f"cast({n} AS {t}) AS {n}" for n, t in schema.items()))
        partition_col, derive, sort_by = self.layout or Layout()
        if partition_col:
            if derive:
                df = df.withColumn(partition_col, derive())
            # Rebalance to avoid small files and to split skewed partitions.
            df = df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *sort_by
            )
            writer = df.write.partitionBy(partition_col)
        else:
            writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write
        writer.options(**COMPRESSION_OPTIONS).option(
            _MARK_SUCCESS_CONF, "true"
        ).parquet(write.path)
        _written_in_this_run.add(write.path)
        return self.read_writes([write])


class AggregateTable(Table):
    """An aggregate table maintained incrementally by merging partial aggregates.

    ``merge`` maps each measure to the SQL aggregate that combines it. The remaining columns form
    the grouping key, which is also the sort key of the files.

    Small tables are rewritten on every update (copy-on-write). Large tables append updates as
    delta files (merge-on-read) and are compacted only once ``MAX_PENDING`` have accumulated, so
    the cost of a typical update scales with the batch size rather than the table size.
    """

    MAX_PENDING = 16

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, merge: Mapping[str, str]
    ):
        key_cols = [name for name in schema if name not in merge]
        super().__init__(spark, folder, schema, Layout(sort_by=key_cols))
        self.merge = merge

    def read(self) -> DataFrame:
        """Read the current aggregates, one row per key."""
        writes = self.writes()
        df = self.read_writes(writes)
        return self._merged(df) if len(writes) > 1 else df

    def upsert(self, updates_df: DataFrame, tag: str) -> None:
        """Merge in a partial aggregate, unless the latest write has the same tag."""
        writes = self.writes()
        if not writes:
            self.replace(updates_df, tag)
        elif writes[-1].tag != tag:
            existing_df = self.read_writes(writes)
            if len(writes) > self.MAX_PENDING or is_small(existing_df):
                self.replace(self._merged(existing_df.unionByName(updates_df)), tag)
            else:
                self.append(updates_df, tag)

    def compact(self) -> None:
        """Merge pending updates and rewrite the table as a single write."""
        writes = self.writes()
        if len(writes) > 1:
            self.replace(self.read(), writes[-1].tag)

    def catch_up(
        self, source: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh the table to match ``aggregate`` applied to the whole source.

        Each update is tagged with the last source write it covers, which prevents double counting.
        If the source has since been overwritten, the aggregates are fully recomputed.
        """
        source_writes = source.writes()
        tags = [f"upto-{write.number}" for write in source_writes]
        last_tag = next((write.tag for write in reversed(self.writes())), None)
        if not source_writes:
            self.clear()
        elif last_tag not in tags:
            self.replace(aggregate(source.read_writes(source_writes)), tags[-1])
        elif last_tag != tags[-1]:
            pending_writes = source_writes[tags.index(last_tag) + 1 :]
            self.upsert(aggregate(source.read_writes(pending_writes)), tags[-1])

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            f"cast({sql} AS {self.schema[n]}) AS {n}" for n, sql in self.merge.items()
        )
        merged_df = df.groupBy(*self.layout.sort_by).agg(*map(F.expr, agg_exprs))
        return merged_df.selectExpr(*self.schema)
