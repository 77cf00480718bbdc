"""Market basket analysis: products that are bought in the same order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import row_count
from starloom.functions.text import match_key
from starloom.operators.keyed import repeated_keys
from starloom.operators.validation import get_valid_orders
from starloom.scaling import lookup, materialize, settle, shuffle_partitions, spread
from starloom.schemas import ORDER_FIELDS

ORDER_KEY_COLUMNS = ["order_id", "order_date", "address_key"]
TILE_SIZE = 256


def count_product_pairs(landing: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the orders in which each pair of products co-occurs.

    Reads landing rows because cleansing rekeys an order's lines to different ids. Orders are keyed
    by id, timestamp and address so that a placeholder id does not group unrelated sales.

    Every generated pair contributes to the result. Very large orders are not capped: their pairs
    are split into tiles of about ``tile_size`` products per side and counted by separate tasks.
    """
    items = materialize(
        get_valid_orders(spread(landing.select(*ORDER_FIELDS)))
        .select(
            "order_id",
            "order_date",
            match_key("purchase_address").alias("address_key"),
            match_key("product").alias("product"),
        )
        .filter("product != ''")
        .distinct()
    )
    banded_items = settle(
        lookup(
            items, settle(repeated_keys(items, ORDER_KEY_COLUMNS)), ORDER_KEY_COLUMNS
        )
        .withColumn("bands", F.expr(f"ceil(occurrences / {tile_size})"))
        .withColumn("own_band", F.expr("pmod(xxhash64(product), bands)"))
    )

    def build_join_side(
        product_col: str, band_col: str, other_band_col: str
    ) -> DataFrame:
        return banded_items.selectExpr(
            *ORDER_KEY_COLUMNS,
            f"product AS {product_col}",
            f"own_band AS {band_col}",
            f"explode(sequence(0, bands - 1)) AS {other_band_col}",
        )

    tile_keys = [*ORDER_KEY_COLUMNS, "band_a", "band_b"]
    # A tile's output is far larger than its input, so AQE must not coalesce by input size.
    num_partitions = shuffle_partitions(landing.sparkSession)
    pairs = (
        build_join_side("product_a", "band_a", "band_b")
        .repartition(num_partitions, *tile_keys)
        .join(build_join_side("product_b", "band_b", "band_a").hint("merge"), tile_keys)
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(row_count("pair_orders"))
    )
    result = pairs = settle(pairs)
    product_counts = settle(items.groupBy("product").count())
    for suffix in "ab":
        order_counts = product_counts.toDF(f"product_{suffix}", f"orders_{suffix}")
        result = lookup(result, order_counts, [f"product_{suffix}"], keys_from=pairs)
    return result
