"""Test catalog edits against a sequential Python reference implementation."""

from datetime import datetime
from random import Random

import pytest

from starloom import EditRejected, add_product, change_price, correct_price, schemas
from starloom.jobs import catalog as jobs
from starloom.operators import catalog
from tests.awkward import generate_edge_case_tables
from tests.helpers import to_multiset, frame, collect_rows, collect_as_text

STORED_PRODUCTS = [
    ("PK_0001", "PID_0001", "Cable", "11.95", "2019-04-19 08:46:00", "N", "I"),
    ("PK_0002", "PID_0001", "Cable", "12.50", "2019-07-01 00:05:00", "Y", "U"),
    ("PK_0003", "PID_0002", "Phone", "600.00", "2019-04-12 14:38:00", "Y", "I"),
]
NOON = datetime(2020, 1, 1, 12, 0, 0, 750000)


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.products.replace(frame(spark, schemas.PRODUCTS, STORED_PRODUCTS))
    return warehouse


def random_catalog(spark, seed):
    tables = generate_edge_case_tables(seed)
    products = frame(spark, schemas.PRODUCTS, tables["stored_products"])
    return products, frame(spark, schemas.CATALOG_EDITS, tables["catalog_edits"])


def normalize_name(name):
    return None if name is None else name.strip(" ").lower()


def sort_by_key_number(products):
    versions = (row.asDict() for row in products.collect())
    return sorted(versions, key=lambda version: int(version["product_key"][3:]))


@pytest.mark.parametrize("seed", [3, 4])
def test_price_changes_match_sequential_reference(spark, any_size, seed):
    products, edits = random_catalog(spark, seed)
    versions = sort_by_key_number(products)
    max_key_number = int(versions[-1]["product_key"][3:])
    active_versions = [
        v
        for v in versions
        if v["active_status"] == "Y" and v["product_name"] is not None
    ]
    expected_rejections = []
    for edit in (
        edits.filter("edit_kind = 'change'").orderBy(*catalog.EDIT_ORDER).collect()
    ):
        name = normalize_name(edit.product_name)
        matched_indices = [
            i
            for i, v in enumerate(active_versions)
            if normalize_name(v["product_name"]) == name
        ]
        if not matched_indices or edit.price_each is None:
            expected_rejections.append(
                (
                    edit.edit_id,
                    "price_missing" if matched_indices else "product_not_found",
                )
            )
            continue
        for i in matched_indices:
            if active_versions[i]["price_each"] is None:
                active_versions[i]["price_each"] = edit.price_each
            elif active_versions[i]["price_each"] != edit.price_each:
                max_key_number += 1
                new_version = active_versions[i] | {
                    "product_key": f"PK_{max_key_number}",
                    "price_each": edit.price_each,
                    "last_update_date": edit.requested_at.replace(microsecond=0),
                    "action_flag": "U",
                }
                active_versions[i]["active_status"] = "N"
                active_versions[i] = new_version
                versions.append(new_version)

    result = catalog.change_prices(products, edits)

    assert collect_rows(result.versions) == to_multiset(
        version.values() for version in versions
    )
    assert collect_rows(result.rejected, "edit_id", "reason") == to_multiset(
        expected_rejections
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_edit_outcomes_match_sequential_reference(spark, any_size, seed):
    products, edits = random_catalog(spark, seed)
    active_versions = [
        v for v in sort_by_key_number(products) if v["active_status"] == "Y"
    ]
    prices = {
        normalize_name(version["product_name"]): version["price_each"]
        for version in active_versions
    }
    expected = []
    for edit in (
        edits.filter("edit_kind != 'correct'").orderBy(*catalog.EDIT_ORDER).collect()
    ):
        name = normalize_name(edit.product_name)
        if not name or edit.price_each is None:
            expected.append((edit.edit_id, "invalid", None, None))
            continue
        previous_price = prices.get(name)
        if edit.edit_kind == "add":
            outcome = "exists" if name in prices else "added"
        elif name not in prices:
            outcome = "not_found"
        else:
            outcome = "unchanged" if previous_price == edit.price_each else "changed"
        if outcome in ("added", "changed"):
            prices[name] = edit.price_each
        expected.append((edit.edit_id, outcome, previous_price, prices.get(name)))

    outcomes = catalog.get_edit_outcomes(products, edits)

    assert collect_rows(outcomes.drop("edit_kind", "name_key")) == to_multiset(expected)


def test_mixed_edit_log_matches_sequential_reference(spark, any_size):
    rng = Random(5)
    names = ["cable", " Phone", "hub", "HUB ", "lamp", "desk", " ", None]
    stored = STORED_PRODUCTS + [
        ("PK_0005", "PID_0003", "PHONE", None, "2019-01-01", "Y", "I")
    ]
    edit_log = [
        (
            edit_id,
            rng.choices(["add", "change", "correct", "other"], [3, 8, 12, 1])[0],
            rng.choice(names),
            f"PK_{rng.randrange(40):04d}",
            rng.choice([1, 2, 3, None]),
            NOON.replace(minute=rng.randrange(40)),
        )
        for edit_id in range(240)
    ]
    products = frame(spark, schemas.PRODUCTS, stored)
    edits = frame(spark, schemas.CATALOG_EDITS, edit_log)
    versions = sort_by_key_number(products)
    active_versions = [
        version for version in versions if version["active_status"] == "Y"
    ]

    def append_version(edit, product_id: str, name: str, action_flag: str) -> dict:
        updated_at = edit.requested_at.replace(microsecond=0)
        values = (
            f"PK_{len(versions) + 2:04d}",
            product_id,
            name,
            edit.price_each,
            updated_at,
            "Y",
            action_flag,
        )
        versions.append(dict(zip(schemas.PRODUCTS, values)))
        return versions[-1]

    expected_rejections = []
    for edit in edits.orderBy(*catalog.EDIT_ORDER).collect():
        name, price = normalize_name(edit.product_name), edit.price_each
        matched_indices = [
            i
            for i, v in enumerate(active_versions)
            if normalize_name(v["product_name"]) == name
        ]
        inactive_by_key = {
            v["product_key"]: v for v in versions if v["active_status"] == "N"
        }
        if edit.edit_kind == "add" and price and name and not matched_indices:
            active_versions.append(
                append_version(
                    edit, f"PID_{len(active_versions) + 1:04d}", name.title(), "I"
                )
            )
        elif (
            edit.edit_kind == "correct"
            and price
            and edit.product_key in inactive_by_key
        ):
            inactive_by_key[edit.product_key]["price_each"] = price
        elif edit.edit_kind == "change" and price and matched_indices:
            for i, current in ((i, active_versions[i]) for i in matched_indices):
                current["price_each"] = current["price_each"] or price
                if current["price_each"] != price:
                    current["active_status"] = "N"
                    active_versions[i] = append_version(
                        edit, current["product_id"], current["product_name"], "U"
                    )
        else:
            expected_rejections.append((edit.edit_id,))

    result = catalog.apply_edits(products, edits)

    assert collect_rows(result.versions, *schemas.PRODUCTS) == to_multiset(
        v.values() for v in versions
    )
    assert collect_rows(result.rejected, "edit_id") == to_multiset(expected_rejections)


def test_single_edits_update_catalog(stocked):
    change_price(stocked, " phone ", "650", NOON)
    change_price(stocked, "Phone", "650.004")
    add_product(stocked, " usb-c hub ", "20", NOON)
    correct_price(stocked, "PK_0001", "11")
    assert collect_as_text(stocked.products.read()) == [
        ("PK_0001", "PID_0001", "Cable", "11.00", "2019-04-19 08:46:00", "N", "I"),
        STORED_PRODUCTS[1],
        ("PK_0003", "PID_0002", "Phone", "600.00", "2019-04-12 14:38:00", "N", "I"),
        ("PK_0004", "PID_0002", "Phone", "650.00", "2020-01-01 12:00:00", "Y", "U"),
        ("PK_0005", "PID_0003", "Usb-C Hub", "20.00", "2020-01-01 12:00:00", "Y", "I"),
    ]


@pytest.mark.parametrize(
    "edit, target, price, reason",
    [
        (change_price, "Tablet", "1", "product_not_found"),
        (change_price, "Phone", None, "price_missing"),
        (add_product, "cable", "1", "already_exists"),
        (add_product, "  ", "1", "incomplete"),
        (correct_price, "PK_0002", "1", "version_active"),
        (correct_price, "PK_0404", "1", "key_not_found"),
    ],
)
def test_rejected_edit_raises_and_is_logged(stocked, edit, target, price, reason):
    with pytest.raises(EditRejected, match=reason):
        edit(stocked, target, price)
    assert collect_as_text(stocked.products.read()) == STORED_PRODUCTS
    assert collect_as_text(stocked.rejected_edits.read(), "reason") == [(reason,)]


def test_rejects_duplicate_product_when_capitalization_alters_name(stocked):
    add_product(stocked, "µ meter", "5")
    with pytest.raises(EditRejected, match="already_exists"):
        add_product(stocked, "µ meter", "5")


def test_edit_jobs_are_idempotent(spark, warehouse):
    products, edits = random_catalog(spark, seed=5)
    before = collect_rows(warehouse.products.replace(products))
    for run_job in (
        lambda: jobs.apply_additions(warehouse, edits),
        lambda: jobs.apply_corrections(warehouse, edits),
        lambda: jobs.apply_price_changes(warehouse, edits, tag="monday"),
    ):
        after_first_run = collect_rows(run_job().versions, *schemas.PRODUCTS)
        assert (
            before
            != after_first_run
            == collect_rows(run_job().versions, *schemas.PRODUCTS)
        )
        before = after_first_run
