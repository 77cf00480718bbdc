"""Traverse a hierarchy by its parent links. Ancestry is never parsed from an id string."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.locations import STATE
from starloom.operators.periods import YEAR
from starloom.scaling import lookup, materialize, settle, together


class Hierarchy:
    """A table of members, each with an id, a name, a level (0 for leaves) and a ``parent_id``.

    The leaf count grows with sales volume, but parent members are few. Ancestor chains are
    therefore resolved once, for parents only, and any member gets all its ancestors from a single
    join on ``parent_id``. A chain ends at a missing parent or a cycle.
    """

    def __init__(
        self, members: DataFrame, id: str, name: str, level: str, top_level: int
    ):
        self.members = members
        self.id = id
        self.name = name
        self.level = level
        self.top_level = top_level
        self._itself = f"array(struct({id} AS id, {name} AS name, {level} AS level))"
        self._traced: DataFrame | None = None

    @classmethod
    def of_time(cls, periods: DataFrame) -> "Hierarchy":
        """Create the time hierarchy: day, month, quarter, half-year and year."""
        return cls(periods, "time_id", "time_desc", "time_level", YEAR)

    @classmethod
    def of_locations(cls, locations: DataFrame) -> "Hierarchy":
        """Create the location hierarchy: street, city, zip code and state."""
        return cls(locations, "location_id", "location_name", "location_level", STATE)

    def traced(self) -> "Hierarchy":
        """Resolve ancestor chains eagerly instead of on first use."""
        if self._traced is None:
            self._traced = self._trace_parents()
        return self

    @property
    def _parents(self) -> DataFrame:
        return self.traced()._traced

    def lineage(self) -> DataFrame:
        """Return members with a ``lineage`` array: the member, then its ancestors in order."""
        self_chain = self._itself
        return lookup(self.members, self._parents, ["parent_id"], "left").selectExpr(
            *self.members.columns,
            f"""CASE WHEN chain IS NULL THEN {self_chain}
                     WHEN array_contains(chain.id, {self.id}) THEN array_union({self_chain}, chain)
                     ELSE concat({self_chain}, chain) END AS lineage""",
        )

    def closure(self) -> DataFrame:
        """Return the closure table of member-ancestor pairs and self-pairs, with ``distance``."""
        pairs = self.lineage().selectExpr(
            "*", "posexplode(lineage) AS (distance, ancestor)"
        )
        return pairs.selectExpr(
            *self.members.columns,
            "ancestor.id AS ancestor_id",
            "ancestor.level AS ancestor_level",
            "distance",
        )

    def flatten(
        self, ids: Mapping[str, int], names: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return members with added columns for their ancestors' ``ids`` and ``names``.

        Both map an output column to a level. The value is null if the chain lacks that level.
        """
        specs = [(column, level, "id", self.id) for column, level in ids.items()]
        specs += [
            (column, level, "name", self.name)
            for column, level in (names or {}).items()
        ]
        ancestors = self._parents.selectExpr(
            "parent_id",
            *(
                f"get(filter(chain, link -> link.level = {level}), 0).{field} AS {column}"
                for column, level, field, _ in specs
            ),
        )
        return lookup(self.members, ancestors, ["parent_id"], "left").selectExpr(
            *self.members.columns,
            *(
                f"if({self.level} = {level}, {member_col}, {column}) AS {column}"
                for column, level, _, member_col in specs
            ),
        )

    def lift(self, df: DataFrame, **ids: int) -> DataFrame:
        """Add the ids of each row's ancestors at the given levels; drop rows that lack one."""
        return lookup(df, self.flatten(ids).select(self.id, *ids).dropna(), [self.id])

    def select(
        self, top_node: str | None = None, grain: int | None = None
    ) -> DataFrame:
        """Select members by node and level.

        Without ``top_node``, return the top level. With only ``top_node``, return its descendants.
        With both, filter the node and its descendants to ``grain``. An unknown node yields no rows.
        """
        if top_node is None:
            return self.members.filter(F.col(self.level) == self.top_level)
        subtree = self._parents.filter(F.array_contains("chain.id", top_node))
        flagged = lookup(
            self.members,
            subtree.selectExpr("parent_id", "true AS is_below"),
            ["parent_id"],
            "left",
        )
        is_top_node = F.col(self.id) == top_node
        if grain is None:
            condition = F.col("is_below") & ~is_top_node
        else:
            condition = (F.col(self.level) == grain) & (F.col("is_below") | is_top_node)
        return flagged.filter(condition).drop("is_below")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Run ``select`` in bulk for a table of ``request_id``, ``top_node`` and ``grain``."""
        candidates = self.closure().withColumnRenamed("ancestor_id", "top_node")
        candidates = candidates.unionByName(self.select(), allowMissingColumns=True)
        matched = lookup(
            candidates,
            requests.select("request_id", "top_node", "grain"),
            ["top_node"],
            where=f"top_node IS NULL OR if(grain IS NULL, distance > 0, grain = {self.level})",
            nulls_match=True,
        )
        return matched.select("request_id", *self.members.columns)

    def _trace_parents(self) -> DataFrame:
        """Build the ancestor ``chain`` from each parent member to its root.

        One iteration resolves a well-formed hierarchy. If links don't follow the level order, each
        further iteration multiplies the depth covered until every chain terminates.
        """
        parent_ids = settle(
            self.members.selectExpr(f"parent_id AS {self.id}").distinct()
        )
        chains = settle(
            lookup(
                self.members, parent_ids, [self.id], "semi", skewed=False
            ).selectExpr(
                f"{self.id} AS start_id",
                f"{self._itself} AS chain",
                "parent_id AS next_id",
            )
        )
        while True:
            links = chains.toDF("next_id", "rest", "after_id")
            for _ in range(max(self.top_level - 1, 1)):
                chains = lookup(chains, links, ["next_id"], "left").selectExpr(
                    "start_id",
                    "coalesce(array_union(chain, rest), chain) AS chain",
                    "if(arrays_overlap(chain.id, rest.id), NULL, after_id) AS next_id",
                )
            chains = materialize(chains)
            if chains.filter("next_id IS NOT NULL").isEmpty():
                return chains.selectExpr("start_id AS parent_id", "chain")


def build_hierarchies(periods: DataFrame, locations: DataFrame) -> list[Hierarchy]:
    """Build the time and location hierarchies, resolving their ancestor chains concurrently."""
    return together(
        periods.sparkSession,
        Hierarchy.of_time(periods).traced,
        Hierarchy.of_locations(locations).traced,
    )


def get_leaf_members(
    periods: DataFrame,
    time_node: str | None,
    locations: DataFrame,
    location_node: str | None,
) -> list[DataFrame | None]:
    """Return the days and streets at or under the given nodes; ``None`` where no node is given."""

    def get_leaves(
        factory: Callable[[DataFrame], Hierarchy], members: DataFrame, node: str | None
    ):
        return None if node is None else factory(members).select(node, grain=0)

    return together(
        periods.sparkSession,
        lambda: get_leaves(Hierarchy.of_time, periods, time_node),
        lambda: get_leaves(Hierarchy.of_locations, locations, location_node),
    )
