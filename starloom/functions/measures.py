"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import MONEY_SUM_TYPE


def money_sum(amount_expr: str) -> Column:
    """Return the exact sum of a SQL expression, ignoring nulls, or null if there are no values."""
    return F.expr(f"cast(sum({amount_expr}) AS {MONEY_SUM_TYPE})")


def sales_sum() -> Column:
    """Sum ``total_sales`` over fact rows."""
    return money_sum("total_sales").alias("total_sales_sum")


def billed_total() -> Column:
    """Sum the billed amount, using each order line's own unit price."""
    return money_sum("quantity_ordered * price_each").alias("billed_total")


def units() -> Column:
    """Sum the units sold."""
    return F.sum("quantity_ordered").alias("units")


def row_count(alias: str) -> Column:
    """Return a row count column with the given alias."""
    return F.expr(f"count(*) AS {alias}")
