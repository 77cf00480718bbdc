"""The time hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.normalize import with_calendar_parts

DAY, MONTH, QUARTER, HALF, YEAR = range(5)

# Each entry holds the level, its id prefix, the calendar column it adds, and the label that
# precedes that column's value in the description.
LEVELS = (
    (YEAR, "Y", "year", ""),
    (HALF, "HY", "halfyear", ", half "),
    (QUARTER, "Q", "quarter", ", quarter "),
    (MONTH, "MO", "month", ", month "),
    (DAY, "D", "day", ", day "),
)


def build_time_dimension(orders: DataFrame) -> DataFrame:
    """Return every year, half-year, quarter, month and day with an order. Gaps are not filled."""
    members = []
    digits = "''"
    description = "''"
    parent_id = "NULL"
    for level, prefix, calendar_col, label in LEVELS:
        digits = f"{digits} || {calendar_col}"
        description = f"{description} || '{label}' || {calendar_col}"
        time_id = f"'{prefix}' || {digits}"
        members.append(
            f"struct({time_id} AS time_id, {description} AS time_desc,"
            f" {level} AS time_level, {parent_id} AS parent_id)"
        )
        parent_id = time_id
    days = orders.select(F.expr("date(order_date) AS order_date")).distinct()
    return (
        with_calendar_parts(days)
        .selectExpr(f"inline(array({', '.join(members)}))")
        .distinct()
    )
