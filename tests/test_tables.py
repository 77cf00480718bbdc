"""Tests that table writes are atomic, idempotent per tag, and never delete existing files."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import schemas
from tests.helpers import frame, physical_plan, collect_as_text

KEY_AMOUNT_SCHEMA = {"key": "string", "amount": "bigint"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs", KEY_AMOUNT_SCHEMA)


def test_new_or_cleared_table_is_readable_with_its_schema(spark, table):
    table.create()
    assert dict(table.read().dtypes) == KEY_AMOUNT_SCHEMA and not table.has_rows()
    table.append(frame(spark, KEY_AMOUNT_SCHEMA, [("a", 1)]))
    table.create()
    assert table.has_rows()
    table.clear()
    assert dict(table.read().dtypes) == KEY_AMOUNT_SCHEMA and not table.has_rows()


def test_self_overwrite_preserves_reader_snapshots(spark, table):
    snapshot_df = table.replace(frame(spark, KEY_AMOUNT_SCHEMA, [("a", 1)]))
    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    assert collect_as_text(table.read()) == [("a", 2)]
    assert collect_as_text(snapshot_df) == [("a", 1)]
    assert [Path(directory).name for directory in table.superseded()] == [
        "write=000001.full."
    ]


def test_free_deletes_only_superseded_directories_from_current_run(spark, table):
    frame(spark, KEY_AMOUNT_SCHEMA, [("earlier run", 1)]).write.parquet(
        f"{table.folder}/write=000001.full."
    )
    for key in ("replaced", "current"):
        table.replace(frame(spark, KEY_AMOUNT_SCHEMA, [(key, 1)]))
    assert table.read_storage().count() == 3
    for _ in range(2):
        table.free()
        assert collect_as_text(table.read_storage(), "key") == [
            ("current",),
            ("earlier run",),
        ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(frame(spark, KEY_AMOUNT_SCHEMA, [("a", 1)]))
    fail_on_last_row = "if(id = 7, raise_error('stop'), id) AS amount"
    failing_df = spark.range(8).selectExpr("'b' AS key", fail_on_last_row)
    for write in (table.replace, table.append):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df, "batch")
    assert collect_as_text(table.read()) == [("a", 1)]
    table.append(frame(spark, KEY_AMOUNT_SCHEMA, [("b", 2)]), "batch")
    assert collect_as_text(table.read()) == [("a", 1), ("b", 2)]
    assert len(table.superseded()) == 2


def test_files_without_success_marker_are_ignored(spark, table):
    writer = frame(spark, KEY_AMOUNT_SCHEMA, [("half", 1)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{table.folder}/write=000001.added.batch")
    assert not table.has_rows() and not table.has_tag("batch")


def test_append_is_idempotent_per_tag(spark, table):
    for tag, amount in [("first", 1), ("first", 9), ("second", 2)]:
        table.append(frame(spark, KEY_AMOUNT_SCHEMA, [("a", amount)]), tag)
    assert collect_as_text(table.read_tagged("tag")) == [
        ("a", 1, "first"),
        ("a", 2, "second"),
    ]
    with pytest.raises(ValueError, match="tag"):
        table.append(table.read(), "../elsewhere")


def test_compaction_preserves_rows_and_tags(spark, table):
    for tag, amount in [("first", 1), ("second", 2), ("second", 9), ("third", 3)]:
        stored_df = table.append(frame(spark, KEY_AMOUNT_SCHEMA, [("a", amount)]), tag)
        assert stored_df.count() == 1
        table.compact()
    assert len(table.writes()) == 1
    tagged_rows = collect_as_text(table.read_tagged("tag"), "amount", "tag")
    assert tagged_rows == [(1, "first"), (2, "second"), (3, "third")]


def test_read_near_prunes_partitions_to_batch_quarters(spark, large, warehouse):
    days = ["D202301010105", "D202301010330", "D202302041231", "nonsense"]
    facts = [(1, "PID_0001", "KV04010C1S1", day, 1, "1.00") for day in days]
    warehouse.facts.append(frame(spark, schemas.FACTS, facts))
    pruned_df = warehouse.facts.read_near(frame(spark, schemas.FACTS, facts[:1]))
    assert "PartitionFilters: [isnotnull(quarter_code" in physical_plan(pruned_df)
    assert collect_as_text(pruned_df) == facts[:2]
    assert collect_as_text(warehouse.facts.read()) == facts


def test_totals_upsert_is_idempotent_and_bounds_pending_writes(
    spark, any_size, warehouse
):
    totals = warehouse.totals("sums", KEY_AMOUNT_SCHEMA, {"amount": "sum(amount)"})
    totals.MAX_PENDING = 2
    for batch in [1, 2, 2, 3, 4, 4, 5]:
        totals.upsert(
            frame(spark, KEY_AMOUNT_SCHEMA, [(None, batch), (f"k{batch % 2}", 1)]),
            f"b{batch}",
        )
        assert len(totals.writes()) <= 3
    uncompacted_df = totals.read()
    totals.compact()
    assert len(totals.writes()) == 1
    assert (
        collect_as_text(uncompacted_df)
        == collect_as_text(totals.read())
        == [(None, 15), ("k0", 2), ("k1", 3)]
    )


def test_totals_refresh_after_source_append_replace_and_clear(spark, warehouse, table):
    totals = warehouse.totals("sums", KEY_AMOUNT_SCHEMA, {"amount": "sum(amount)"})
    rows_read = []

    def aggregate(df):
        rows_read.append(df.count())
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    for write, amount, total in [
        (table.append, 1, 1),
        (table.append, 2, 3),
        (table.replace, 7, 7),
    ]:
        write(frame(spark, KEY_AMOUNT_SCHEMA, [("a", amount)]))
        totals.catch_up(table, aggregate)
        totals.catch_up(table, aggregate)
        assert collect_as_text(totals.read()) == [("a", total)]
    assert rows_read == [1, 1, 1]
    table.clear()
    totals.catch_up(table, aggregate)
    assert not totals.has_rows()
