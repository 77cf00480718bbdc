"""Date part and time id expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(moment: str) -> dict[str, Column]:
    """Return year, half-year, quarter, month and day as zero-padded strings, in that order."""
    return {
        "year": F.expr(f"lpad(string(year({moment})), 4, '0')"),
        "halfyear": F.expr(f"lpad(string((month({moment}) + 5) div 6), 2, '0')"),
        "quarter": F.expr(f"lpad(string(quarter({moment})), 2, '0')"),
        "month": F.expr(f"lpad(string(month({moment})), 2, '0')"),
        "day": F.expr(f"lpad(string(day({moment})), 2, '0')"),
    }


def day_id(moment: str) -> Column:
    """Build the day id for a timestamp, e.g. ``D202301020419`` for 19 April 2023."""
    return F.concat(F.lit("D"), *calendar_columns(moment).values())


def day_of(time_id: str) -> Column:
    """Parse a day id into a date, or return null if the id is invalid."""
    return F.expr(
        f"CASE WHEN length({time_id}) = 13 AND {time_id} RLIKE '^D[0-9]{{12}}' THEN try_cast("
        f"concat_ws('-', substr({time_id}, 2, 4), substr({time_id}, 10, 2), right({time_id}, 2))"
        " AS date) END"
    )


def quarter_code(time_id: str) -> Column:
    """Extract a day id's year and quarter as an integer, e.g. 202302, or 0 if unparseable."""
    return F.expr(
        f"coalesce(try_cast(substr({time_id}, 2, 4) || substr({time_id}, 8, 2) AS int), 0)"
    )


def month_number(moment: str) -> Column:
    """Return a timestamp's month index, counted from January of year 0."""
    return F.expr(f"year({moment}) * 12 + month({moment}) - 1")


def month_number_from_id(month_id: str) -> Column:
    """Return the same index as ``month_number`` for a month id such as ``MO2023010204``."""
    return F.expr(
        f"try_cast(regexp_substr({month_id}, '[0-9]{{4}}') AS int) * 12"
        f" + try_cast(right({month_id}, 2) AS int) - 1"
    )


def month_start(moment: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.expr(f"trunc(date({moment}), 'month')")


def whole_seconds(moment: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.expr(
        f"{moment} - make_dt_interval(0, 0, 0, extract(second FROM {moment}) % 1)"
    )
