"""Integrity checks for warehouse constraints that the storage layer does not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import money_sum, row_count
from starloom.functions.text import match_key
from starloom.operators.locations import STREET
from starloom.scaling import lookup, settle
from starloom.schemas import MONEY_SUM_TYPE, SALE_KEY

_RETAINED_MEASURES_SQL = "max((quantity_ordered, total_sales)) AS kept"


def find_violations(
    products: DataFrame, locations: DataFrame, periods: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per foreign key, versioning or uniqueness violation; empty if all pass."""
    version_counts = products.groupBy(F.col("product_id").alias("subject")).agg(
        row_count("versions"), F.expr("count_if(active_status = 'Y') AS active")
    )
    name_counts = products.groupBy(match_key("product_name").alias("subject")).agg(
        row_count("versions"), F.count_distinct("product_id").alias("owners")
    )
    streets = locations.filter(f"location_level = {STREET}")
    checks = {
        "fact_product": _find_orphan_keys(facts, "product_id", products, "product_id"),
        "fact_location": _find_orphan_keys(
            facts, "location_id", locations, "location_id"
        ),
        "fact_time": _find_orphan_keys(facts, "time_id", periods, "time_id"),
        "location_parent": _find_orphan_keys(
            locations, "parent_id", locations, "location_id"
        ),
        "time_parent": _find_orphan_keys(periods, "parent_id", periods, "time_id"),
        "no_active_version": version_counts.filter("active = 0").select(
            "subject", "versions"
        ),
        "many_active_versions": version_counts.filter("active > 1").select(
            "subject", "active"
        ),
        "name_shared": name_counts.filter("subject IS NOT NULL AND owners > 1").drop(
            "owners"
        ),
        "address_shared": _count_by_subject(streets, match_key("location_name")).filter(
            "row_count > 1"
        ),
    }
    labelled_violations = (
        violations.toDF("subject", "row_count").selectExpr(
            f"'{name}' AS check_name", "*"
        )
        for name, violations in checks.items()
    )
    return reduce(DataFrame.unionByName, labelled_violations)


def find_resent_sale_conflicts(facts: DataFrame) -> DataFrame:
    """Find sales stored as multiple conflicting fact rows and compute the overstated amount."""
    return (
        facts.groupBy(*SALE_KEY)
        .agg(
            row_count("fact_rows"),
            F.expr("min(quantity_ordered) AS min_quantity"),
            money_sum("coalesce(total_sales, 0)").alias("total_sales_sum"),
            F.expr(_RETAINED_MEASURES_SQL),
        )
        .filter("fact_rows > 1")
        .selectExpr(
            *SALE_KEY,
            "fact_rows",
            "min_quantity",
            "kept.quantity_ordered AS max_quantity",
            "total_sales_sum",
            f"cast(total_sales_sum - coalesce(kept.total_sales, 0) AS {MONEY_SUM_TYPE}) AS excess_sales",
        )
    )


def preview_append(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Summarize incoming facts per day as ``new``, ``stored``, ``changed`` or ``surplus``."""
    sales = settle(
        incoming.groupBy(*SALE_KEY).agg(
            row_count("lines"),
            F.expr("sum(quantity_ordered) AS all_units"),
            F.expr("sum(total_sales) AS all_sales"),
            F.expr("count(total_sales) AS valued_lines"),
            F.expr(_RETAINED_MEASURES_SQL),
        )
    )
    is_unchanged = (
        "quantity_ordered = kept.quantity_ordered AND total_sales <=> kept.total_sales"
    )
    matched = (
        lookup(existing, sales.select(*SALE_KEY, "kept"), SALE_KEY, nulls_match=True)
        .groupBy(*SALE_KEY)
        .agg(F.expr(f"if(bool_or({is_unchanged}), 'stored', 'changed') AS known_as"))
    )
    # Compute the surplus as the sale's totals minus the retained line to avoid ranking the lines.
    classified = lookup(
        sales, settle(matched), SALE_KEY, "left", nulls_match=True
    ).selectExpr(
        "time_id",
        f"""stack(2,
            coalesce(known_as, 'new'), 1L, bigint(kept.quantity_ordered),
            cast(kept.total_sales AS {MONEY_SUM_TYPE}),
            'surplus', lines - 1, all_units - kept.quantity_ordered,
            CASE WHEN valued_lines > int(kept.total_sales IS NOT NULL)
                 THEN cast(all_sales - coalesce(kept.total_sales, 0) AS {MONEY_SUM_TYPE}) END
        ) AS (status, fact_rows, units, total_sales)""",
    )
    return (
        classified.filter("fact_rows > 0")
        .groupBy("time_id", "status")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("units").alias("units"),
            money_sum("total_sales").alias("total_sales_sum"),
        )
    )


def _count_by_subject(df: DataFrame, subject: Column) -> DataFrame:
    return df.groupBy(subject.alias("subject")).agg(row_count("row_count"))


def _find_orphan_keys(
    df: DataFrame, foreign_key: str, dim: DataFrame, dim_key: str
) -> DataFrame:
    key_counts = _count_by_subject(df, F.col(foreign_key)).filter("subject IS NOT NULL")
    return key_counts.join(
        dim.selectExpr(f"{dim_key} AS subject").distinct(), "subject", "anti"
    )
