"""Tests for hierarchy traversal, including missing parents, deep chains and cycles."""

from starloom import Hierarchy, schemas
from tests.helpers import to_multiset, frame, collect_rows, collect_as_text

# Synthetic parent links that a real load would never produce.
PARENTS = {f"n{n}": f"n{n + 1}" for n in range(20)}
PARENTS |= {"self": "self", "a": "b", "b": "c", "c": "a", "tail": "b", "root": None}


def make_irregular_hierarchy(spark) -> Hierarchy:
    members = [(name, name, len(name) % 4, parent) for name, parent in PARENTS.items()]
    return Hierarchy.of_locations(frame(spark, schemas.LOCATIONS, members))


def test_closure_matches_iterative_ancestor_traversal(spark, any_size):
    expected = []
    for member in PARENTS:
        ancestors, node = [], member
        while node in PARENTS and node not in ancestors:
            ancestors.append(node)
            node = PARENTS[node]
        expected += [
            (member, ancestor, distance) for distance, ancestor in enumerate(ancestors)
        ]
    closure_df = make_irregular_hierarchy(spark).closure()
    assert collect_rows(
        closure_df, "location_id", "ancestor_id", "distance"
    ) == to_multiset(expected)


def test_select_excludes_start_node_and_is_empty_for_missing_parent(spark):
    hierarchy = make_irregular_hierarchy(spark)
    assert collect_as_text(hierarchy.select("a"), "location_id") == [
        ("b",),
        ("c",),
        ("tail",),
    ]
    assert hierarchy.select("self").isEmpty()
    assert hierarchy.select("n20").isEmpty()


def test_empty_hierarchy_has_empty_closure(warehouse):
    assert Hierarchy.of_time(warehouse.periods.read()).closure().isEmpty()
