"""Streaming sales aggregation over orders and facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.calendar import day_id
from starloom.functions.measures import row_count, sales_sum, units
from starloom.operators.keyed import filter_new_rows
from starloom.operators.prices import PriceBook
from starloom.scaling import scratch_scope
from starloom.schemas import FACTS, MONEY_SUM_TYPE
from starloom.sources.table import AggregateTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import Schedule, start_stream


def _get_product_day_table(
    warehouse: Warehouse, name: str, **measures: str
) -> AggregateTable:
    schema = {"product_id": "string", "time_id": "string"} | measures
    return warehouse.totals(
        name, schema, {measure: f"sum({measure})" for measure in measures}
    )


def daily_revenue(warehouse: Warehouse) -> AggregateTable:
    """Return the aggregate table maintained by ``track_daily_revenue``."""
    return _get_product_day_table(
        warehouse,
        "daily_revenue",
        order_lines="bigint",
        units="bigint",
        unpriced_lines="bigint",
        total_sales_sum=MONEY_SUM_TYPE,
    )


def track_daily_revenue(
    warehouse: Warehouse, products: DataFrame, orders: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Aggregate daily product revenue at point-in-time prices. Unknown products get a null ID."""
    price_book = PriceBook(products)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with scratch_scope(warehouse.spark):
            revenue_df = (
                price_book.value(batch_df)
                .groupBy("product_id", day_id("order_date").alias("time_id"))
                .agg(
                    row_count("order_lines"),
                    units(),
                    F.expr("count_if(total_sales IS NULL) AS unpriced_lines"),
                    sales_sum(),
                )
            )
            daily_revenue(warehouse).upsert(revenue_df, tag)

    return start_stream(orders, process_batch, schedule)


def product_day_cube(warehouse: Warehouse) -> AggregateTable:
    """Return the aggregate table maintained by ``append_facts``. A null ID means "all"."""
    return _get_product_day_table(
        warehouse,
        "product_day_cube",
        fact_rows="bigint",
        total_sales_sum=MONEY_SUM_TYPE,
    )


def refresh_product_day_cube(warehouse: Warehouse) -> None:
    """Incrementally merge unprocessed facts into the product-by-day cube."""
    product_day_cube(warehouse).catch_up(
        warehouse.facts,
        lambda facts: facts.cube("product_id", "time_id").agg(
            row_count("fact_rows"), sales_sum()
        ),
    )


def append_facts(
    warehouse: Warehouse, facts: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Append incoming facts, skipping duplicates, and refresh the product-by-day cube."""

    def process_batch(df: DataFrame, tag: str) -> None:
        existing_df = warehouse.facts.read_near(df)
        warehouse.facts.append(
            filter_new_rows(df.distinct(), existing_df, list(FACTS), df), tag
        )
        refresh_product_day_cube(warehouse)

    return start_stream(facts, process_batch, schedule)
