"""Tests that load overhead does not grow by one Spark task or JVM call per input file."""

from unittest.mock import patch

import pytest

from starloom import filesystem
from starloom.jobs.load import land_files


def write_orders(directory, names) -> list[str]:
    directory.mkdir(parents=True)
    for name in names:
        (directory / name).write_text(f"h\n{name},2,3,4,5,6")
    return [str(directory / name) for name in names]


def spy_on_jvm_calls(spark):
    client = spark.sparkContext._gateway._gateway_client
    return patch.object(client, "send_command", wraps=client.send_command)


def test_directory_listing_is_paginated(spark, tmp_path):
    names = [*(f"{n}.csv" for n in range(2000)), "a\nb\\ 50%#?:ж[1].csv"]
    paths = sorted(write_orders(tmp_path / "in", names))
    with patch.object(filesystem, "PAGE_ENTRIES", 1500, create=True), spy_on_jvm_calls(
        spark
    ) as spy:
        entries = filesystem.list_directory(spark, str(tmp_path / "in"))
    assert [entry.name for entry in entries] == sorted(names)
    assert entries[-2:] == [filesystem.get_status(spark, path) for path in paths[-2:]]
    assert sum(call.args[0].startswith("c\n") for call in spy.call_args_list) < 200
