"""Reports on price history and its effect on order valuation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_number_from_id, month_number, month_start
from starloom.functions.keys import key_number
from starloom.functions.measures import billed_total, money_sum, row_count, units
from starloom.functions.text import match_key
from starloom.operators.catalog import correct_prices
from starloom.operators.periods import MONTH
from starloom.operators.prices import asof_price
from starloom.operators.products import get_first_seen_prices, detect_price_changes
from starloom.scaling import History, lookup, settle, walk_groups
from starloom.schemas import MONEY_SUM_TYPE

# Fitted coefficients below this magnitude are treated as floating-point error.
EPSILON = 1e-9


def build_price_change_history(orders: DataFrame) -> DataFrame:
    """Return one numbered version per interval in which a product sold at a constant price."""
    return walk_groups(
        settle(detect_price_changes(orders)),
        ["name_key"],
        ["valid_from", "price_each"],
        position="version_no",
        following={"valid_to": "valid_from"},
    ).select(
        "name_key",
        "version_no",
        "price_each",
        "previous_price",
        "valid_from",
        "valid_to",
    )


def build_price_validity_periods(products: DataFrame) -> DataFrame:
    """Return each version with its exclusive ``valid_to`` and change from the previous price."""
    versions = products.withColumns(
        {"key_no": key_number("product_key"), "priced": F.struct("price_each")}
    )
    return walk_groups(
        versions.select(
            "product_key", "product_id", "last_update_date", "key_no", "priced"
        ),
        ["product_id"],
        ["last_update_date", "key_no"],
        previous={"before": "priced"},
        following={"valid_to": "last_update_date"},
    ).selectExpr(
        "product_key",
        "product_id",
        "priced.price_each",
        "last_update_date AS valid_from",
        "valid_to",
        "cast(priced.price_each - before.price_each AS decimal(21,2)) AS price_step",
    )


def build_month_end_price_list(products: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each product's effective version at the end of every month in the time dimension."""
    months = periods.filter(f"time_level = {MONTH}").select(
        F.collect_list(
            F.struct("time_id", month_number_from_id("time_id").alias("number"))
        )
    )
    month_end_versions = (
        products.withColumn("key_no", key_number("product_key"))
        .groupBy("product_id", month_number("last_update_date").alias("began"))
        .agg(
            row_count("versions"),
            F.expr(
                "max((last_update_date, key_no, product_key, price_each)) AS latest"
            ),
        )
    )
    # Both the window partitions and the collected list are bounded by the number of months.
    product_window = Window.partitionBy("product_id").orderBy("began")
    is_effective = (
        "month.number >= began AND (month.number < replaced OR replaced IS NULL)"
    )
    return (
        month_end_versions.withColumn("replaced", F.lead("began").over(product_window))
        .withColumn("months", months.scalar())
        .withColumn(
            "listed", F.expr(f"explode(filter(months, month -> {is_effective}))")
        )
        .selectExpr(
            "listed.time_id AS month_id",
            "product_id",
            "latest.product_key",
            "latest.price_each",
            "if(listed.number = began, versions, 0) AS versions_in_month",
        )
    )


def compute_price_variance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare billed totals with list price totals by product and month."""
    return (
        asof_price(orders, products)
        .filter("list_price IS NOT NULL")
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(
            row_count("order_lines"),
            F.expr("count_if(price_each < list_price) AS lines_below"),
            F.expr("count_if(price_each > list_price) AS lines_above"),
            billed_total(),
            money_sum("total_sales").alias("list_total"),
        )
        .withColumn(
            "difference", F.expr(f"cast(billed_total - list_total AS {MONEY_SUM_TYPE})")
        )
    )


def compute_version_valuation_error(orders: DataFrame) -> DataFrame:
    """Compare each first-seen price version with the billed prices of the sales it applies to."""
    versions = settle(get_first_seen_prices(orders))
    order_lines = orders.select(
        match_key("product").alias("name_key"),
        "order_date",
        "quantity_ordered",
        F.col("price_each").alias("billed_price"),
    )
    history = History(
        versions.drop("order_lines"), "name_key", "first_seen", tiebreak="price_each"
    )
    priced_lines = history.join(order_lines, at="order_date")
    version_errors = priced_lines.groupBy("name_key", "price_each").agg(
        row_count("valued"),
        F.expr("count_if(billed_price != price_each) AS misvalued"),
        money_sum("quantity_ordered * (price_each - billed_price)").alias("overstated"),
    )
    return versions.join(version_errors, ["name_key", "price_each"], "left").selectExpr(
        "name_key",
        "price_each",
        "first_seen",
        "order_lines AS lines_billed",
        "coalesce(valued, 0) AS lines_valued",
        "coalesce(misvalued, 0) AS lines_misvalued",
        "coalesce(overstated, 0) AS overstatement",
    )


def compute_correction_impact(
    orders: DataFrame, products: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute the change in order value for each version whose price the edits would change."""
    changed_versions = settle(
        correct_prices(products, edits)
        .versions.filter("NOT old_price <=> price_each")
        .selectExpr("product_key", "product_id", "old_price", "price_each AS new_price")
    )
    version_totals = (
        asof_price(orders, products)
        .groupBy("product_key")
        .agg(row_count("order_lines"), units())
    )
    value_change_sql = (
        f"cast(units * (new_price - coalesce(old_price, 0)) AS {MONEY_SUM_TYPE})"
    )
    return (
        lookup(changed_versions, version_totals, ["product_key"], "left")
        .fillna(0, ["order_lines", "units"])
        .withColumn("value_change", F.expr(value_change_sql))
    )


def estimate_price_elasticity(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product."""

    def fit_coefficient(regr_function: str) -> Column:
        coefficient_sql = f"{regr_function}(ln(quantity_ordered), ln(price_each))"
        return F.expr(f"if(abs({coefficient_sql}) < {EPSILON}, 0D, {coefficient_sql})")

    return (
        orders.filter("quantity_ordered > 0 AND price_each > 0")
        .groupBy(match_key("product").alias("name_key"))
        .agg(
            row_count("order_lines"),
            F.count_distinct("price_each").alias("price_count"),
            fit_coefficient("regr_slope").alias("elasticity"),
            fit_coefficient("regr_intercept").alias("intercept"),
        )
        .filter("price_count > 1")
    )
