"""Sales trends by state and product. Facts with no matching hierarchy member are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import day_of, month_number_from_id
from starloom.functions.measures import money_sum, sales_sum, units
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.locations import STATE
from starloom.operators.periods import MONTH, QUARTER, YEAR
from starloom.schemas import MONEY_SUM_TYPE


def rank_top_products_by_state(
    facts: DataFrame, periods: Hierarchy, locations: Hierarchy, top_n: int = 5
) -> DataFrame:
    """Return the top products by total sales for each state and quarter.

    Spark also applies the rank filter before the shuffle, so no task receives all of a state's
    products.
    """
    facts_with_sales = facts.filter("total_sales IS NOT NULL")
    rank_window = Window.partitionBy("state_id", "quarter_id").orderBy(
        F.desc("total_sales_sum"), "product_id"
    )
    return (
        periods.lift(
            locations.lift(facts_with_sales, state_id=STATE), quarter_id=QUARTER
        )
        .groupBy("state_id", "quarter_id", "product_id")
        .agg(units(), sales_sum())
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "state_id",
            "quarter_id",
            "sales_rank",
            "product_id",
            "units",
            "total_sales_sum",
        )
    )


def compute_monthly_growth(
    facts: DataFrame, periods: Hierarchy, locations: Hierarchy
) -> DataFrame:
    """Return monthly sales by state with prior-month, prior-year and year-to-date figures."""
    monthly_sales = (
        periods.lift(locations.lift(facts, state_id=STATE), month_id=MONTH)
        .groupBy("state_id", "month_id")
        .agg(money_sum("coalesce(total_sales, 0)").alias("total_sales_sum"))
        .withColumn("month_no", month_number_from_id("month_id"))
    )
    state_window = Window.partitionBy("state_id").orderBy("month_no")
    ytd_window = Window.partitionBy("state_id", F.expr("month_no div 12")).orderBy(
        "month_no"
    )

    def lag_sales(months: int) -> Column:
        return F.max("total_sales_sum").over(
            state_window.rangeBetween(-months, -months)
        )

    return monthly_sales.select(
        "state_id",
        "month_id",
        "total_sales_sum",
        lag_sales(1).alias("previous_month_sum"),
        lag_sales(12).alias("previous_year_sum"),
        F.try_divide("total_sales_sum", lag_sales(12).cast("double")).alias(
            "year_ratio"
        ),
        F.sum("total_sales_sum")
        .over(ytd_window)
        .cast(MONEY_SUM_TYPE)
        .alias("year_to_date_sum"),
    )


def pivot_by_quarter(facts: DataFrame, periods: Hierarchy) -> DataFrame:
    """Pivot sales to one row per product and year, with a column for each quarter."""
    quarter_sums = (
        money_sum(f"if(endswith(quarter_id, '0{quarter}'), sales, 0)").alias(
            f"q{quarter}_sales"
        )
        for quarter in range(1, 5)
    )
    return (
        periods.lift(facts, quarter_id=QUARTER, year_id=YEAR)
        .withColumn("sales", F.zeroifnull("total_sales"))
        .groupBy("product_id", "year_id")
        .agg(*quarter_sums, money_sum("sales").alias("year_sales"))
    )


def find_sales_gaps(facts: DataFrame, locations: Hierarchy) -> DataFrame:
    """Find gaps between each state's sales dates, which may indicate a missing upload."""
    sales_dates = (
        locations.lift(facts, state_id=STATE)
        .select("state_id", "time_id")
        .distinct()
        .select("state_id", day_of("time_id").alias("day"))
    )
    # Invalid (null) dates sort first and duplicate dates produce no gap, so neither needs filtering.
    date_window = Window.partitionBy("state_id").orderBy("day")
    return (
        sales_dates.withColumn("day_before", F.lag("day").over(date_window))
        .selectExpr(
            "state_id",
            "day_before + 1 AS first_day",
            "day - 1 AS last_day",
            "datediff(day, day_before) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )
