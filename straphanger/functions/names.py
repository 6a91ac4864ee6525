"""Expressions that derive display names for trips, stops, routes, suburbs and directions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from straphanger.functions.parsing import regexp_full_match

# The display label for each direction value in the extracts.
DIRECTION_LABELS = {
    "Up": "Towards City",
    "Inbound": "Towards City",
    "Down": "Away from City",
    "Outbound": "Away from City",
}

# Metro trip keys with this suffix contain a run number in characters 10 to 16.
METRO_LINE = "M1"
METRO_KEY_SUFFIX = ":1000"


def shorten_metro_trip(line: Column, trip_key: Column) -> Column:
    """Extract the run number of a regular metro trip. Other keys are returned unchanged."""
    is_regular = (line == METRO_LINE) & trip_key.endswith(METRO_KEY_SUFFIX)
    return F.when(is_regular, trip_key.substr(10, 7)).otherwise(trip_key)


def shorten_ferry_trip(line: Column, trip_key: Column) -> Column:
    """Run and departure of a ferry trip: ``R7-x-1.2.0830`` gives ``R7-0830``.

    Only lines named ``F`` and one digit are shortened; on others the result would be ambiguous.
    """
    run = F.substring_index(trip_key, "-", 1)
    departure = F.substring_index(F.substring_index(trip_key, "-", -1), ".", -1)
    return F.when(
        regexp_full_match(line, "F[0-9]"), F.concat(run, F.lit("-"), departure)
    ).otherwise(trip_key)


def clean_light_rail_stop(name: Column) -> Column:
    """Remove ``Light Rail`` from a stop name."""
    return F.replace(name, F.lit(" Light Rail"), F.lit(""))


def clean_ferry_stop(name: Column) -> Column:
    """Strip the wharf suffix so that a quay's numbered wharves map to one ferry stop."""
    return F.substring_index(name, " Wharf", 1)


def base_route(route: Column) -> Column:
    """Strip the variant suffix from a bus route: ``333-1`` gives ``333``."""
    return F.substring_index(route, "-", 1)


def parse_stop_name(description: Column) -> Column:
    """Extract the name from an ``id - name, area`` description, returning null if malformed."""
    return F.get(F.split(F.substring_index(description, ",", 1), " - ", 2), 1)


def title_case(text: Column) -> Column:
    """Capitalise each ASCII word, including after a hyphen or apostrophe (unlike ``initcap``)."""

    def capitalise(word: Column) -> Column:
        first_char = F.left(word, F.lit(1))
        capitalised = F.overlay(word, F.upper(first_char), 1)
        return F.when(first_char.between("a", "z"), capitalised).otherwise(word)

    words = F.split(F.lower(text), "(?<![a-z0-9_])(?=[a-z])")
    return F.array_join(F.transform(words, capitalise), "")


def map_name(name: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a name in ``mapping``, falling back to the original name."""
    return F.coalesce(*[F.when(name == old, new) for old, new in mapping.items()], name)


def direction_label(direction: Column) -> Column:
    """Label a direction relative to the city. Unknown directions are returned unchanged."""
    return map_name(direction, DIRECTION_LABELS)


def concat_label(*parts: Column) -> Column:
    """Concatenate the non-null parts with dashes to label a chart point or route."""
    return F.concat_ws(" - ", *parts)
