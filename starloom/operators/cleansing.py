"""Cleanse a batch by deduplicating order lines and reassigning colliding order ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import canonical_price
from starloom.functions.measures import row_count
from starloom.operators.keyed import repeated_keys
from starloom.operators.validation import (
    TYPED_COLUMNS,
    validate_rows,
    trim_text,
    replace_with_typed_columns,
)
from starloom.scaling import (
    is_small,
    lookup,
    materialize,
    number_rows,
    rereadable,
    settle,
    sparse_lookup,
    split_off_repeats,
    spread,
)
from starloom.schemas import CLEANED, ORDER_FIELDS, SOURCE_METADATA, REJECTS


def normalize_prices(df: DataFrame, price_col: str = "price_each") -> DataFrame:
    """Format plain numeric prices with two decimals, so ``600`` and ``600.00`` compare equal."""
    return df.withColumn(price_col, canonical_price(price_col))


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the lowest ``src_seq`` and the row count as ``copies``."""
    return df.groupBy(*keys).agg(F.expr("min(src_seq) AS src_seq"), row_count("copies"))


def validate_and_deduplicate(
    landing: DataFrame, batch_by: Sequence[str] = ()
) -> DataFrame:
    """Validate landing rows and deduplicate the valid ones.

    Invalid rows are neither deduplicated nor modified. The result is materialized because both
    ``get_rejected_lines`` and ``get_cleaned_lines`` read it. The ``batch_by`` columns split the
    rows into batches that are cleansed independently. For large inputs, only lines that match
    another line on every field except the price are shuffled.
    """
    is_valid = F.expr("reason IS NULL")
    price = F.when(is_valid, canonical_price("price_each")).otherwise(
        F.col("price_each")
    )
    invalid_row_key = F.when(~is_valid, F.col("src_seq"))
    keys = [*batch_by, *ORDER_FIELDS, *TYPED_COLUMNS, "reason", "_apart"]

    def prepare_rows(df: DataFrame) -> DataFrame:
        return validate_rows(df).withColumns(
            {"price_each": price, "_apart": invalid_row_key}
        )

    df = landing.select("src_seq", *batch_by, *ORDER_FIELDS)
    if is_small(df):
        return materialize(
            deduplicate_with_counts(prepare_rows(spread(df)), keys).drop("_apart")
        )
    exact_match_cols = [
        *batch_by,
        *(name for name in ORDER_FIELDS if name != "price_each"),
    ]
    unique, candidates = map(
        prepare_rows, split_off_repeats(rereadable(df), exact_match_cols)
    )
    lines = deduplicate_with_counts(candidates, keys).unionByName(
        unique.withColumn("copies", F.expr("1L"))
    )
    return materialize(lines.drop("_apart"), packed=True)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid rows and one row per duplicate group from ``validate_and_deduplicate``."""
    rejected = lines.filter("reason IS NOT NULL OR copies > 1")
    return rejected.withColumn(
        "reason", F.expr("coalesce(reason, 'duplicate')")
    ).select(*REJECTS)


def with_source_metadata(rejects: DataFrame, landing: DataFrame) -> DataFrame:
    """Add each row's source upload, file and record, where ``landing`` has those columns."""
    metadata = landing.select(
        "src_seq", *(name for name in SOURCE_METADATA if name in landing.columns)
    )
    return sparse_lookup(metadata, settle(rejects), ["src_seq"], "inner")


def get_cleaned_lines(lines: DataFrame, batch_by: Sequence[str] = ()) -> DataFrame:
    """Cast and trim the valid lines from ``validate_and_deduplicate`` and reassign colliding ids.

    Lines collide if they have no duplicates and share a raw order id. New ids are assigned in
    arrival order, after the batch's highest retained id. Lines that keep their id are not shuffled.
    """
    order_key = [*batch_by, "order_id"]
    unique_lines = lines.filter("reason IS NULL AND copies = 1")
    colliding_ids = materialize(
        repeated_keys(unique_lines, order_key).select(*order_key)
    )
    colliding, non_colliding = (
        sparse_lookup(unique_lines, colliding_ids, order_key, how, skewed=True)
        for how in ("semi", "anti")
    )
    retained = replace_with_typed_columns(
        non_colliding.unionByName(lines.filter("reason IS NULL AND copies > 1"))
    )
    numbered = number_rows(
        settle(replace_with_typed_columns(colliding)), [*batch_by, "src_seq"], "_no"
    )
    if batch_by:
        max_ids = retained.groupBy(*batch_by).agg(F.expr("max(order_id) AS highest"))
        row_offsets = numbered.groupBy(*batch_by).agg(F.expr("min(_no) - 1 AS earlier"))
        id_offsets = row_offsets.join(max_ids, list(batch_by), "left").selectExpr(
            *batch_by, "coalesce(highest, 0) - earlier AS _base"
        )
        numbered = lookup(numbered, settle(id_offsets), batch_by)
    else:
        id_offset = retained.selectExpr("coalesce(max(order_id), 0)").scalar()
        numbered = numbered.withColumn("_base", id_offset)
    cleaned = retained.unionByName(numbered, allowMissingColumns=True).withColumns(
        {
            "order_id": F.expr("coalesce(_base + _no, order_id)"),
            "source_order_id": F.col("order_id"),
            "rekeyed": F.expr("_no IS NOT NULL"),
        }
    )
    return trim_text(cleaned).select(*batch_by, *CLEANED)


def cleanse_orders(landing: DataFrame, batch_by: Sequence[str] = ()) -> DataFrame:
    """Validate and deduplicate landing rows and return the cleaned orders."""
    return get_cleaned_lines(validate_and_deduplicate(landing, batch_by), batch_by)
