"""Monthly unit sales forecasts by state.

Each forecast is the state's monthly average multiplied by a trend and seasonality factor. The
factor is fitted on all states combined, because a single state is too noisy to show seasonality.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.calendar import month_number_from_id
from starloom.functions.measures import units
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.locations import STATE
from starloom.operators.periods import MONTH
from starloom.scaling import materialize


def backtest_state_units(
    facts: DataFrame,
    time: Hierarchy,
    locations: Hierarchy,
    test_months: int = 3,
    trend_months: int = 12,
) -> DataFrame:
    """Hold out the last ``test_months`` months and return their forecasts alongside the actuals.

    ``baseline_units`` is the state's simple monthly average, which the forecast should beat.
    ``trend_months`` is the model's only assumption: how long the trend continues after the last
    observed month. It is held flat from then on so that growth does not compound indefinitely.
    """
    monthly = materialize(
        time.lift(locations.lift(facts, state_id=STATE), month_id=MONTH)
        .groupBy("state_id", "month_id")
        .agg(units())
    )
    monthly_totals = sorted(
        monthly.groupBy("month_id", month_number_from_id("month_id").alias("month_no"))
        .agg(F.sum("units").alias("units"))
        .collect()
    )
    training = monthly_totals[:-test_months]
    holdout = monthly_totals[-test_months:]
    holdout_ids = F.lit([month.month_id for month in holdout]).cast("array<string>")
    factors = forecast_demand_factors(
        training, [month.month_no for month in holdout], trend_months
    )
    factor_by_month = F.map_from_arrays(
        holdout_ids, F.lit(factors).cast("array<double>")
    )

    forecasts = (
        monthly.filter(~F.array_contains(holdout_ids, F.col("month_id")))
        .groupBy("state_id")
        .agg(F.try_divide(F.sum("units"), F.lit(len(training))).alias("baseline_units"))
        .select("*", F.explode(factor_by_month).alias("month_id", "factor"))
    )
    return forecasts.join(monthly, ["state_id", "month_id"], "left").selectExpr(
        "state_id",
        "month_id",
        "coalesce(units, 0) AS actual_units",
        "baseline_units",
        "greatest(baseline_units, 0) * factor AS forecast_units",
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of forecast and baseline, and their ratio."""
    return backtest.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS forecast_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_error",
    ).withColumn("error_ratio", F.try_divide("forecast_error", "baseline_error"))


def forecast_demand_factors(
    history: Sequence[Row], month_numbers: Sequence[int], trend_months: int = 12
) -> list[float]:
    """Forecast demand for the given months as a multiple of the historical monthly average.

    Log demand is fitted with one intercept per calendar month and a shared slope. The slope is
    estimated only from year-over-year comparisons, so seasonality is never mistaken for trend.
    """
    positive_months = [month for month in history if month.units > 0]
    mean_units = sum(month.units for month in history) / max(len(history), 1)
    if mean_units <= 0:
        return [1.0] * len(month_numbers)
    t = np.array([month.month_no for month in positive_months])
    log_demand = np.log([month.units / mean_units for month in positive_months])
    seasons = t % 12
    t_centred = t - np.array([t[seasons == season].mean() for season in seasons])
    sum_squares = t_centred @ t_centred
    slope = t_centred @ log_demand / sum_squares if sum_squares else 0.0

    factors = []
    for month_no in month_numbers:
        mask = seasons == month_no % 12
        projected = log_demand + slope * (min(month_no, t.max() + trend_months) - t)
        factors.append(
            float(np.exp(projected[mask].mean() if mask.any() else projected.mean()))
        )
    return factors
