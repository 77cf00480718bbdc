"""Test sketches against exact results, and models against held-out data and brute-force references."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom import Hierarchy, schemas
from starloom.analytics import forecast, segments, sketches
from starloom.plans import prices, reports, sql
from starloom.plans.workspace import read_star_schema
from tests.awkward import LOCATIONS
from tests.helpers import connect, frame, collect_rows, run_reference_query


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    """Return the path to a dataset with enough fact rows for statistical tests."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def star(spark, folder):
    return read_star_schema(spark, folder)


def facts_by_location(folder: str, level: int, column: str) -> list[tuple]:
    ancestors_sql = sql.statement("location_ancestors")
    query = f"""SELECT location_node, {column} FROM stored_facts JOIN ({ancestors_sql}) USING (location_id)
                WHERE location_node_level = {level} AND {column} IS NOT NULL"""
    return connect(folder).sql(query).fetchall()


def test_approx_distinct_addresses_are_close_to_exact_counts(spark, folder):
    query = f"""SELECT time_node, product_id, count(*), count(DISTINCT location_id)
                FROM stored_facts JOIN ({sql.statement("time_ancestors")}) USING (time_id)
                WHERE time_node_level > 0 GROUP BY time_node, ROLLUP (product_id)"""
    exact_counts = {row[:2]: row[2:] for row in connect(folder).sql(query).fetchall()}
    for row in reports.approx_distinct_addresses(spark, folder).collect():
        fact_count, address_count = exact_counts.pop(row[:2])
        assert row.fact_rows == fact_count
        assert abs(row.addresses - address_count) <= max(0.05 * address_count, 2)
    assert not exact_counts


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_by_state = defaultdict(list)
    for state, value in facts_by_location(folder, 3, "total_sales"):
        values_by_state[state].append(value)
        values_by_state[None].append(value)
    for row in reports.approx_line_value_quantiles(spark, folder).collect():
        values = sorted(values_by_state.pop(row.state_id))
        assert row.fact_rows == len(values)
        tolerance = 0.002 * len(values) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not values_by_state


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    large_amount = Decimal("214748364678525163.53")
    facts = frame(
        spark,
        schemas.FACTS,
        [(1, "PID_0001", "KV04010C7S9", "D202301010312", 1, large_amount)],
    )
    location_hierarchy = Hierarchy.of_locations(
        frame(spark, schemas.LOCATIONS, LOCATIONS)
    )
    assert collect_rows(
        sketches.estimate_line_value_quantiles(facts, location_hierarchy), "p50"
    ) == {(large_amount,): 2}


def test_forecast_beats_mean_baseline_on_held_out_months(spark, folder):
    state_months = run_reference_query(folder, "state_months")
    months = sorted({row[1] for row in state_months})
    units = {row[:2]: row[-1] for row in state_months}

    backtest = reports.forecast_state_units(spark, folder)

    rows = backtest.collect()
    expected_keys = {(state, month) for state, _ in units for month in months[-3:]}
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    for row in rows:
        training_units = [units.get((row.state_id, month), 0) for month in months[:-3]]
        assert row.actual_units == units.get(row[:2], 0)
        assert row.baseline_units == pytest.approx(np.mean(training_units))
    assert forecast.forecast_errors(backtest).first().error_ratio <= 0.7


def test_held_out_months_do_not_leak_into_forecast(star):
    facts, time_hierarchy, location_hierarchy = star
    inflated_quantity = F.expr("quantity_ordered * if(time_id >= 'D20230204', 50, 1)")
    original_forecast, perturbed_forecast = (
        forecast.backtest_state_units(df, time_hierarchy, location_hierarchy).drop(
            "actual_units"
        )
        for df in (
            facts,
            facts.withColumn("quantity_ordered", inflated_quantity).repartition(5),
        )
    )
    assert collect_rows(original_forecast) == collect_rows(perturbed_forecast)


def test_forecast_recovers_trend_and_seasonality():
    demand = [1.02**month * (3 if month % 12 == 11 else 1) for month in range(36)]
    history = [
        Row(month_no=month, units=units) for month, units in enumerate(demand[:33])
    ]
    factors = forecast.forecast_demand_factors(history, [33, 34, 35])
    assert np.mean(demand[:33]) * np.array(factors) == pytest.approx(demand[33:])


@pytest.mark.parametrize("units", [[], [5], [0, 0], [-4, 2], [9, -1, 0, 10**15]])
def test_edge_case_histories_produce_finite_factors(units):
    history = [Row(month_no=12 * year, units=value) for year, value in enumerate(units)]
    assert all(
        0 <= factor < np.inf
        for factor in forecast.forecast_demand_factors(history, [50, 100_000])
    )


@pytest.mark.parametrize("source", ["folder", "awkward_dir"])
def test_elasticity_matches_least_squares_fit(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    query = """SELECT lower(trim(product, ' ')), list(ln(price_each)), list(ln(quantity_ordered))
               FROM staged_orders WHERE price_each > 0 AND quantity_ordered > 0
               GROUP BY 1 HAVING min(price_each) < max(price_each)"""
    samples_by_product = {
        name: samples for name, *samples in connect(dataset_dir).sql(query).fetchall()
    }
    for row in prices.price_elasticity(spark, dataset_dir).collect():
        log_prices, log_quantities = samples_by_product.pop(row.name_key)
        assert (row.order_lines, row.price_count) == (
            len(log_prices),
            len(set(log_prices)),
        )
        assert row[3:] == pytest.approx(
            np.polyfit(log_prices, log_quantities, 1), rel=1e-6, abs=1e-8
        )
    assert not samples_by_product


@pytest.fixture(params=["sample", "many_zips"])
def zip_sales(request, spark, folder, star) -> tuple:
    """Return each fact's (ZIP code, product) pair, the facts DataFrame and the location hierarchy."""
    if request.param == "sample":
        return np.array(facts_by_location(folder, 2, "product_id")), star[0], star[2]
    rng = np.random.default_rng(0)
    product_distributions = rng.dirichlet(np.ones(24), 4)
    sales = [
        (f"Z{zip_index}", f"P{product:02d}")
        for zip_index in range(2500)
        for product in rng.choice(
            24, 12 + zip_index % 20, p=product_distributions[zip_index % 7 % 4]
        )
    ]
    zips = frame(
        spark, schemas.LOCATIONS, [(name, name, 2, None) for name in dict(sales)]
    )
    facts = frame(spark, {"location_id": "string", "product_id": "string"}, sales)
    return np.array(sales), facts, Hierarchy.of_locations(zips)


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(zip_sales):
    sales, facts, location_hierarchy = zip_sales
    (zips, zip_indices), (_, product_indices) = (
        np.unique(ids, return_inverse=True) for ids in sales.T
    )
    counts = np.zeros((zip_indices.max() + 1, product_indices.max() + 1))
    np.add.at(counts, (zip_indices, product_indices), 1)
    weights = counts.sum(axis=1)
    features = (
        counts[:, np.argsort(-counts.sum(axis=0), kind="stable")[:20]]
        / weights[:, None]
    )

    def compute_centroids(labels):
        cluster_masks = (labels == label for label in np.unique(labels))
        return np.array(
            [np.average(features, 0, weights * mask) for mask in cluster_masks]
        )

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(features, 4, replace=False)
        for _ in range(100):
            squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
            centroids = compute_centroids(squared_distances.argmin(axis=1))
        return weights @ squared_distances.min(axis=1)

    result = segments.segment_zip_codes(facts, location_hierarchy)

    ids, fact_rows, labels, distances = map(
        np.array, zip(*sorted(result.zips.collect()))
    )
    assert (list(ids), list(fact_rows), set(labels)) == (
        list(zips),
        list(weights),
        {0, 1, 2, 3},
    )
    assert distances == pytest.approx(
        np.linalg.norm(features - compute_centroids(labels)[labels], axis=1)
    )
    assert weights @ distances**2 <= 1.25 * min(map(compute_kmeans_cost, range(10)))
    assert result.converged and result.centres.count() == 4 * 20


def test_segmentation_reports_non_convergence(star):
    facts, _, location_hierarchy = star
    assert not segments.segment_zip_codes(
        facts, location_hierarchy, starts=1, max_iterations=0
    ).converged


def test_segmentation_is_independent_of_partitioning(spark, folder, star):
    facts, _, location_hierarchy = star
    repartitioned_result = segments.segment_zip_codes(
        facts.repartition(7, "order_id"), location_hierarchy
    ).zips
    assert collect_rows(repartitioned_result) == collect_rows(
        reports.segment_zip_codes(spark, folder)
    )


def test_each_zip_gets_own_segment_when_fewer_zips_than_segments(spark, awkward_dir):
    assert collect_rows(
        reports.segment_zip_codes(spark, awkward_dir), "segment", "distance"
    ) == {
        (0, 0.0): 1,
        (1, 0.0): 1,
    }
