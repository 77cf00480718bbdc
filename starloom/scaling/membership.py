"""A Bloom filter that excludes unmatched rows from a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import unique_column_name
from starloom.scaling.scratch import materialize

# Each key sets one bit in each word of one block, for a false positive rate of about 0.2%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
# Cap the broadcast bitset at 64 MB. The false positive rate rises beyond 33 million keys.
MAX_BLOCKS = (1 << 20) - 1


class KeyFilter:
    """A split-block Bloom filter over a table's keys, represented as a DataFrame of bounded size.

    The keys are read twice, so they should be cheap to read. Key comparison is null-safe.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        self._types = {name: keys.schema[name].dataType for name in on}
        self._blocks = min(keys.count() // KEYS_PER_BLOCK | 1, MAX_BLOCKS)
        block, masks = self._address(keys)
        words = (
            F.bit_or(mask).alias(f"word_{index}") for index, mask in enumerate(masks)
        )
        self._table = keys.groupBy(block.alias("block")).agg(*words)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the filter, including false positives, without shuffling them."""
        return self._test(df, "semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent: the exact complement of ``possible``."""
        return self._test(df, "anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        filter_df = self._table.toDF(*self._table.columns)
        block, masks = self._address(df)
        condition = filter_df["block"] == block
        for index, mask in enumerate(masks):
            condition &= filter_df[f"word_{index}"].bitwiseAND(mask) != 0
        return df.join(F.broadcast(filter_df), condition, how)

    def _address(self, df: DataFrame) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(
            *(df[name].cast(dtype) for name, dtype in self._types.items())
        )
        offsets = (
            F.shiftright(key_hash, 6 * word).bitwiseAND(63)
            for word in range(WORDS_PER_BLOCK)
        )
        one = F.lit(1).cast("bigint")
        masks = [
            F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        ]
        return F.pmod(key_hash, self._blocks), masks


def split_off_repeats(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows with unique keys and duplicate candidates.

    The candidates include all duplicates and a few false positives. Only key hashes are shuffled.
    The input is read three times, so it should be cheap to read. Key comparison is null-safe.
    """
    hash_col = unique_column_name("_key_hash", df)
    hashed = df.withColumn(hash_col, F.xxhash64(*on))
    duplicate_hashes = (
        hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    bloom_filter = KeyFilter(materialize(duplicate_hashes), [hash_col])
    return bloom_filter.absent(hashed).drop(hash_col), bloom_filter.possible(
        hashed
    ).drop(hash_col)
