"""Apply catalog edits to a warehouse, in bulk or individually."""

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starloom.operators import catalog
from starloom.scaling import scratch_scope, together
from starloom.schemas import CATALOG_EDITS
from starloom.sources.warehouse import Warehouse

CORRECTIONS_SCHEMA = {
    "product_key": "string",
    "old_price": "decimal(10,2)",
    "price_each": "decimal(10,2)",
    "applied_edit_id": "bigint",
}


class EditRejected(ValueError):
    """Raised when a single edit is rejected. The message includes the reason."""


def apply_price_changes(
    warehouse: Warehouse, edits: DataFrame, tag: str = ""
) -> catalog.EditResult:
    """Apply the ``change`` edits and return the updated dimension and the rejected edits.

    Submitting the same changes twice creates duplicate versions. Pass a ``tag`` to make retries
    idempotent.
    """
    with scratch_scope(warehouse.spark):
        result = catalog.change_prices(warehouse.products.read(), edits)
        return _store(
            warehouse,
            result,
            partial(_replace_products_idempotent, warehouse, tag),
            tag,
        )


def apply_edits(
    warehouse: Warehouse, edits: DataFrame, tag: str = ""
) -> catalog.EditResult:
    """Apply edits of all kinds in order and return the updated dimension and the rejected edits.

    The logs are written first, then the dimension is overwritten in a single write. Pass a ``tag``
    to make retries idempotent.
    """
    with scratch_scope(warehouse.spark):
        versions, rejected = catalog.apply_edits(warehouse.products.read(), edits)
        corrected = versions.filter("applied_edit_id IS NOT NULL")
        rejected, _ = together(
            warehouse.spark,
            lambda: warehouse.rejected_edits.append(rejected, tag),
            lambda: warehouse.table("price_corrections", CORRECTIONS_SCHEMA).append(
                corrected, tag
            ),
        )
        _replace_products_idempotent(warehouse, tag, versions)
    return catalog.EditResult(warehouse.products.read(), rejected)


def apply_additions(warehouse: Warehouse, edits: DataFrame) -> catalog.EditResult:
    """Apply the ``add`` edits and return the updated dimension and the rejected edits."""
    with scratch_scope(warehouse.spark):
        result = catalog.add_products(warehouse.products.read(), edits)
        return _store(warehouse, result, warehouse.products.append)


def apply_corrections(warehouse: Warehouse, edits: DataFrame) -> catalog.EditResult:
    """Apply the ``correct`` edits and return the updated dimension and the rejected edits.

    Corrections update a version in place, so the old price is first saved to
    ``price_corrections``. The returned versions include ``applied_edit_id``.
    """
    with scratch_scope(warehouse.spark):
        result = catalog.correct_prices(warehouse.products.read(), edits)
        corrections = warehouse.table("price_corrections", CORRECTIONS_SCHEMA).append(
            result.versions.filter("applied_edit_id IS NOT NULL")
        )
        stored = _store(warehouse, result, warehouse.products.replace)
    edit_ids = corrections.select("product_key", "applied_edit_id")
    return stored._replace(
        versions=stored.versions.join(edit_ids, "product_key", "left")
    )


def log_edit_outcomes(
    warehouse: Warehouse, products: DataFrame, edits: DataFrame
) -> DataFrame:
    """Dry-run each addition and price change against ``products`` and log the outcomes."""
    with scratch_scope(warehouse.spark):
        return warehouse.edit_log.append(catalog.get_edit_outcomes(products, edits))


def change_price(
    warehouse: Warehouse, name: str, price: Decimal | str, at: datetime | None = None
) -> None:
    """Change an active product's price, effective from ``at`` (default: now)."""
    _apply_single_edit(
        warehouse, apply_price_changes, "change", price, at, product_name=name
    )


def add_product(
    warehouse: Warehouse, name: str, price: Decimal | str, at: datetime | None = None
) -> None:
    """Add a product. The name must not belong to an active product."""
    _apply_single_edit(warehouse, apply_additions, "add", price, at, product_name=name)


def correct_price(warehouse: Warehouse, product_key: str, price: Decimal | str) -> None:
    """Overwrite the price of an expired product version."""
    _apply_single_edit(
        warehouse, apply_corrections, "correct", price, None, product_key=product_key
    )


def _replace_products_idempotent(
    warehouse: Warehouse, tag: str, versions: DataFrame
) -> None:
    if not (tag and warehouse.products.has_tag(tag)):
        warehouse.products.replace(versions, tag)


def _store(
    warehouse: Warehouse,
    result: catalog.EditResult,
    write_fn: Callable[[DataFrame], Any],
    tag: str = "",
) -> catalog.EditResult:
    _, rejected = together(
        warehouse.spark,
        lambda: write_fn(result.versions),
        lambda: warehouse.rejected_edits.append(result.rejected, tag),
    )
    return catalog.EditResult(warehouse.products.read(), rejected)


def _apply_single_edit(
    warehouse: Warehouse,
    apply_fn: Callable[[Warehouse, DataFrame], catalog.EditResult],
    edit_kind: str,
    price: Decimal | str,
    at: datetime | None,
    **target: str,
) -> None:
    params = dict.fromkeys(CATALOG_EDITS) | target
    params |= {
        "edit_id": 0,
        "edit_kind": edit_kind,
        "price_each": None if price is None else str(price),
        "requested_at": (at or datetime.now()).isoformat(),
    }
    columns = ", ".join(
        f"try_cast(:{n} AS {type_}) AS {n}" for n, type_ in CATALOG_EDITS.items()
    )
    edit = warehouse.spark.sql(f"SELECT {columns}", args=params)
    rejection = apply_fn(warehouse, edit).rejected.first()
    if rejection:
        raise EditRejected(
            f"cannot {edit_kind} {', '.join(target.values())}: {rejection.reason}"
        )
