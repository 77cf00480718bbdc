"""The location hierarchy: state, zip code, city, street. A zip code is the parent of a city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.addresses import address_key, is_placeable
from starloom.functions.text import match_key
from starloom.scaling import (
    is_small,
    lookup,
    materialize,
    settle,
    together,
    walk_groups,
)
from starloom.schemas import ADDRESS_PARTS, LOCATIONS

STREET, CITY, ZIP, STATE = range(4)

# City and street ids consist of the parent id, this prefix and a sequence number.
ID_PREFIXES = {CITY: "C", STREET: "S"}


def location_dimension(normalized: DataFrame) -> DataFrame:
    """Build the location dimension from all addresses that resolve to a location.

    Members match case-insensitively and use the spelling that sorts first as their display name.
    Cities are numbered per state and streets per city, in display name order and across zip codes.
    """
    addresses = normalized.select(*ADDRESS_PARTS).distinct().filter(is_placeable())
    variants = materialize(addresses, packed=True).selectExpr(
        "*",
        "upper(state) AS state_id",
        "lower(city) AS city_key",
        "lower(street) AS street_key",
    )
    state_keys = ["state_id"]
    city_keys = ["state_id", "city_key"]
    street_keys = [*city_keys, "street_key"]

    def get_display_names(
        keys: list[str], name_col: str, *extra_aggs: Column
    ) -> DataFrame:
        display_names = variants.groupBy(*keys).agg(
            F.min(name_col).alias(name_col), *extra_aggs
        )
        return settle(display_names.drop("street_key"))

    city_zips = variants.select(*city_keys, "zip_code").distinct()
    cities = walk_groups(
        get_display_names(city_keys, "city"), state_keys, ["city"], position="city_no"
    )
    cities = lookup(
        cities, get_display_names(state_keys, "state"), state_keys, keys_from=variants
    )
    cities = settle(
        lookup(city_zips, cities, city_keys, keys_from=variants).selectExpr(
            "*",
            "state_id || zip_code AS zip_id",
            "state || ' ' || zip_code AS zip_name",
            f"state_id || zip_code || '{ID_PREFIXES[CITY]}' || city_no AS city_id",
            "city || ', ' || state || ' ' || zip_code AS city_name",
        )
    )
    parent_members = cities.selectExpr(
        f"""stack(3, city_id, city_name, {CITY}, zip_id,
                     zip_id, zip_name, {ZIP}, state_id,
                     state_id, state, {STATE}, NULL) AS ({", ".join(LOCATIONS)})"""
    ).distinct()

    streets = get_display_names(
        street_keys, "street", F.collect_set("zip_code").alias("zip_code")
    )
    streets = walk_groups(streets, city_keys, ["street"], position="street_no")
    streets = streets.withColumn("zip_code", F.explode("zip_code"))
    street_members = lookup(
        streets, cities, [*city_keys, "zip_code"], keys_from=variants
    ).selectExpr(
        f"city_id || '{ID_PREFIXES[STREET]}' || street_no AS location_id",
        "street || ', ' || city_name AS location_name",
        f"{STREET} AS location_level",
        "city_id AS parent_id",
    )
    return street_members.unionByName(parent_members)


def get_new_locations(
    members: DataFrame, existing: DataFrame, reserved: DataFrame | None = None
) -> DataFrame:
    """Return the batch's hierarchy ``members`` that are not in ``existing``, with their final ids.

    New cities and streets are numbered after the highest number in the existing ids, parent ids
    and ``reserved`` (``highest_id_numbers`` of the facts). This prevents them from reusing a
    missing member's id and inheriting its children or sales.
    """
    max_numbers = highest_id_numbers(
        existing.selectExpr("stack(2, location_id, parent_id) AS location_id")
    )
    if reserved is not None:
        max_numbers = max_numbers.unionByName(reserved)
    # Existing members are only needed as parents, so existing streets can be dropped.
    is_new_or_parent = f"stored_id IS NULL OR location_level > {STREET}"
    matched, (max_city_no, max_street_no) = together(
        members.sparkSession,
        lambda: materialize(
            _with_stored_ids(members, existing).filter(is_new_or_parent)
        ),
        lambda: max_numbers.selectExpr("max(city_no)", "max(street_no)").first(),
    )

    # A zip code matched to a different existing id may share it with another zip code in the
    # batch, so offset its city numbers to avoid collisions.
    city_count = (
        matched.filter(f"location_level = {CITY}").selectExpr("count(*)").scalar()
    )
    city_offset = F.when(F.expr("final_parent_id = parent_id"), 0).otherwise(city_count)
    new_ids = {
        ZIP: F.col("location_id"),
        CITY: _build_child_id(CITY, city_offset + max_city_no),
        STREET: _build_child_id(STREET, F.lit(max_street_no)),
    }
    resolved = matched.filter(f"location_level = {STATE}").selectExpr(
        "*",
        "string(NULL) AS final_parent_id",
        "coalesce(stored_id, location_id) AS final_id",
    )
    all_levels = resolved
    for level, new_id in new_ids.items():
        parents = resolved.selectExpr(
            "location_id AS parent_id", "final_id AS final_parent_id"
        )
        resolved = lookup(
            matched.filter(f"location_level = {level}"), settle(parents), ["parent_id"]
        )
        resolved = resolved.withColumn("final_id", F.coalesce("stored_id", new_id))
        all_levels = all_levels.unionByName(resolved)
    return all_levels.filter("stored_id IS NULL").selectExpr(
        "final_id AS location_id",
        "location_name",
        "location_level",
        "final_parent_id AS parent_id",
    )


def highest_id_numbers(rows: DataFrame) -> DataFrame:
    """Return one row with the max ``city_no`` and ``street_no`` in any ``location_id``, or 0."""
    return rows.agg(
        F.zeroifnull(F.max(_extract_id_number(CITY))).alias("city_no"),
        F.zeroifnull(F.max(_extract_id_number(STREET))).alias("street_no"),
    )


def get_street_ids(locations: DataFrame) -> DataFrame:
    """Map each ``address_key`` to its street's ``location_id``, the lowest if several match."""
    streets = locations.filter(f"location_level = {STREET}")
    return streets.groupBy(match_key("location_name").alias("address_key")).agg(
        F.min("location_id").alias("location_id")
    )


def lookup_location(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the street ``location_id`` for each row's parsed address, dropping unmatched rows."""
    keyed = rows.withColumn("address_key", address_key())
    return lookup(keyed, get_street_ids(locations), ["address_key"]).drop("address_key")


def _with_stored_ids(members: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``stored_id`` by matching on level and name. States and zip codes also match on id."""
    name_key = match_key("location_name").alias("name_key")
    by_name = existing.groupBy("location_level", name_key).agg(
        F.expr("min(location_id) AS by_name")
    )
    states_and_zips = existing.filter(f"location_level >= {ZIP}")
    by_id = states_and_zips.selectExpr("location_id", "location_id AS by_id")
    if not is_small(by_name):
        # Otherwise the lookup would materialize members with their keys, storing each name twice.
        members = settle(members)
    keyed = members.select("*", name_key)
    keyed = lookup(keyed, settle(by_id), ["location_id"], "left", skewed=False)
    return lookup(
        keyed, by_name, ["location_level", "name_key"], "left", skewed=False
    ).selectExpr(*LOCATIONS, "least(by_name, by_id) AS stored_id")


def _extract_id_number(level: int) -> Column:
    digits = F.regexp_extract("location_id", rf"[0-9]{ID_PREFIXES[level]}([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def _build_child_id(level: int, offset: Column) -> Column:
    number = (offset + _extract_id_number(level)).cast("string")
    return F.concat("final_parent_id", F.lit(ID_PREFIXES[level]), number)
