"""Entity resolution of stop names across the extracts of all modes.

Distinct places often have names one letter apart, so string similarity alone is not a match. Two
spellings match if they are equal after normalising case, accents, punctuation, parenthetical notes
and platform or wharf suffixes, or if the data shows that one is an alias of the other:

* a bus stop keeps its id when it is renamed or misspelt;
* a similar name appears at the position in a scheduled trip where the other usually appears.

The stop id or trip position is a blocking key: each name is compared only with the most frequent
name in its block, which avoids an all-pairs comparison.
"""

import unicodedata
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.network.components import connected_components
from straphanger.operators.cleaning import conform
from straphanger.scratch import materialise
from straphanger.settings import BUS

MAX_EDIT_DISTANCE = 2

# Parenthetical notes, and suffixes that name a mode or a facility such as a platform.
_PARENTHETICAL = r"\([^)]*\)?"
_FACILITY_SUFFIX = (
    r"(?i)(?:[\s,-]++(?:light\s+rail|station|wharf(?:\s+\w{1,2})?"
    r"|(?:platform|side|stand)\s+\w{1,2})\b)++[\s,.-]*+\z"
)
_STOP_ID_PREFIX = r"\A\s*[0-9]+ - "

# Maps each lowercase accented Latin letter to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def extract_place_name(raw_name: Column, is_bus: Column) -> Column:
    """Extract the place name from a stop name or bus stop description."""
    without_notes = F.regexp_replace(raw_name, _PARENTHETICAL, " ")
    bus_stop_name = F.regexp_replace(
        F.substring_index(without_notes, ",", 1), _STOP_ID_PREFIX, ""
    )
    name = F.trim(
        F.regexp_replace(
            F.when(is_bus, bus_stop_name).otherwise(without_notes), r"\s+", " "
        )
    )
    return F.coalesce(
        F.nullif(F.regexp_replace(name, _FACILITY_SUFFIX, ""), F.lit("")), raw_name
    )


def comparison_key(name: Column) -> Column:
    """Lowercase a name and strip accents and non-alphanumerics, keeping it as is if nothing remains."""
    normalised = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.coalesce(
        F.nullif(F.regexp_replace(normalised, r"[^\p{L}\p{N}]", ""), F.lit("")), name
    )


def _extract_name_occurrences(mode: str, extract: DataFrame) -> DataFrame:
    """Select each row's ``spelling`` and ``anchor``, a hash of its stop id or trip position."""
    name_col, blocking_cols = (
        ("description", ["stop"]) if mode == BUS else ("stop", ["trip_key", "seq"])
    )
    has_blocking_key = reduce(
        Column.__and__, [F.col(name).isNotNull() for name in blocking_cols]
    )
    return conform(mode, extract).select(
        F.lit(mode).alias("mode"),
        F.col(name_col).alias("spelling"),
        F.when(has_blocking_key, F.xxhash64(F.lit(mode), *blocking_cols)).alias(
            "anchor"
        ),
    )


def _find_alias_pairs(occurrences: DataFrame) -> DataFrame:
    """Find key pairs, as ``members``, where one is an alias of the other in most of its calls."""
    block_counts = (
        occurrences.filter(F.col("anchor").isNotNull())
        .groupBy("mode", "anchor", "key")
        .agg(F.sum("calls").alias("calls"))
    )
    most_frequent_keys = block_counts.groupBy("anchor").agg(
        F.min_by("key", F.struct(-F.col("calls"), "key")).alias("usual_key")
    )
    is_similar = F.levenshtein("key", "usual_key", MAX_EDIT_DISTANCE) >= 0
    is_variant = (F.col("mode") == BUS) | is_similar
    resolved_key = F.when(is_variant, F.col("usual_key")).otherwise(F.col("key"))
    return (
        block_counts.join(most_frequent_keys, "anchor")
        .groupBy("key", resolved_key.alias("other"))
        .agg(F.sum("calls").alias("calls"))
        .groupBy("key")
        .agg(
            F.when(
                F.max("calls") * 2 > F.sum("calls"), F.max_by("other", "calls")
            ).alias("other")
        )
        .filter(F.col("key") != F.col("other"))
        .select(F.array("key", "other").alias("members"))
    )


def match_stop_names(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mode and ``spelling``, with the canonical ``place`` it resolves to.

    The canonical name is the most frequent one. ``matched_by`` is ``name`` if the spelling
    normalises to that name, and ``context`` if it was matched as an alias.
    """
    occurrences = materialise(
        reduce(
            DataFrame.union,
            [_extract_name_occurrences(mode, df) for mode, df in extracts.items()],
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("mode", "spelling", "anchor")
        .agg(F.count("*").alias("calls"))
        .withColumn("name", extract_place_name(F.col("spelling"), F.col("mode") == BUS))
        .withColumn("key", comparison_key(F.col("name")))
    )
    roots = connected_components(_find_alias_pairs(occurrences)).withColumnRenamed(
        "node", "key"
    )
    spellings = (
        occurrences.groupBy("mode", "spelling", "name", "key")
        .agg(F.sum("calls").alias("calls"))
        .join(roots, "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    places = spellings.groupBy("root").agg(
        F.min_by(F.struct("name", "key"), F.struct(-F.col("calls"), "name")).alias(
            "usual"
        ),
        F.count("*").alias("place_spellings"),
        F.array_join(F.sort_array(F.collect_set("mode")), ", ").alias("place_modes"),
    )
    return spellings.join(places, "root").select(
        "mode",
        "spelling",
        "calls",
        F.col("usual.name").alias("place"),
        F.when(F.col("key") == F.col("usual.key"), "name")
        .otherwise("context")
        .alias("matched_by"),
        "place_spellings",
        "place_modes",
    )
