"""Starloom builds a star schema and an OLAP cube from raw sales files using Spark."""

from starloom.jobs.catalog import EditRejected, add_product, change_price, correct_price
from starloom.jobs.load import (
    LoadOptions,
    LoadRefused,
    load_cleaned,
    load_csv_files,
    load_landing,
)
from starloom.jobs.slicing import slice_warehouse
from starloom.operators.hierarchy import Hierarchy
from starloom.session import build_session
from starloom.sources.warehouse import Warehouse

__all__ = [
    "EditRejected",
    "Hierarchy",
    "LoadOptions",
    "LoadRefused",
    "Warehouse",
    "add_product",
    "build_session",
    "change_price",
    "correct_price",
    "load_cleaned",
    "load_csv_files",
    "load_landing",
    "slice_warehouse",
]
