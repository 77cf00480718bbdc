"""An as-of join whose cost per row grows logarithmically with the number of versions per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.scaling.joins import bounded_lookup, lookup
from starloom.scaling.ordering import walk_groups
from starloom.scaling.sizing import settle

PAGE_SIZE = 64


class History:
    """Versioned records, indexed once for reuse across as-of joins.

    A version is effective for its key (``on``) from ``since`` until the next version starts. A
    null ``since`` means no lower bound. If versions share a start time, the one with the highest
    ``tiebreak`` takes precedence.

    A plain range join compares a row with every version of its key. This class splits histories
    into pages and builds a multi-level index over long ones, descending one level per join. Each
    join compares a row with at most ``page_size`` entries, and short histories need only one join.
    """

    def __init__(
        self,
        versions: DataFrame,
        on: str,
        since: str,
        tiebreak: str,
        page_size: int = PAGE_SIZE,
    ):
        self._on, self._since = on, since
        periods = walk_groups(
            versions,
            [on],
            [since, tiebreak],
            position="_no",
            following={"_until": since},
        )
        periods = settle(periods)
        self._periods = periods.withColumn(
            "_page", F.expr(f"(_no - 1) div {page_size}")
        )

        max_versions = periods.agg(F.max("_no")).first()[0] or 0
        self._levels = []
        page_span = page_size
        while page_span < max_versions:
            # Skip each key's first page, so only the few keys with long histories are indexed.
            pages = (
                periods.filter(f"_no > {page_span}")
                .groupBy(on, F.expr(f"(_no - 1) div {page_span} AS _subpage"))
                .agg(
                    F.min(since).alias(since), F.max_by("_until", "_no").alias("_until")
                )
                .withColumn("_page", F.expr(f"_subpage div {page_size}"))
            )
            self._levels.insert(0, settle(pages))
            page_span *= page_size

    def join(self, df: DataFrame, at: str) -> DataFrame:
        """Left join each row to the version effective at the timestamp in its ``at`` column."""
        since = self._since
        join_keys = [self._on, "_page"]
        is_effective = f"({at} >= {since} OR {since} IS NULL) AND ({at} < _until OR _until IS NULL)"
        df = df.withColumn("_page", F.expr("0L"))
        for pages in self._levels:
            df = (
                lookup(df, pages, join_keys, "left", where=is_effective)
                .withColumn("_page", F.expr("coalesce(_subpage, 0)"))
                .drop("_subpage", since, "_until")
            )
        joined = bounded_lookup(
            df, self._periods, join_keys, "left", where=is_effective
        )
        return joined.drop("_page", "_no", "_until")
