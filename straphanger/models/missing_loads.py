"""Impute missing loads in stored trips.

A missing load is first linearly interpolated from the nearest known loads in its trip. The model
then predicts the residual at each station; for example, the true load tends to exceed the
interpolated value just before an interchange.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import following, preceding, prefix_scan
from straphanger.functions.times import day_type
from straphanger.models.history import HistoryModel, ModelSpec
from straphanger.operators.entries import explode_entries

LOAD_RESIDUAL = ModelSpec(
    label="residual",
    levels=(
        ("mode", "known_sides"),
        ("mode", "known_sides", "line", "direction", "stop"),
        ("mode", "known_sides", "line", "trip_name", "stop", "day_type"),
    ),
    features=("bridged", "only_behind", "only_ahead"),
)


def _interpolate_loads(trips: DataFrame) -> DataFrame:
    """Interpolate each entry's load from the other known loads in its trip, ignoring its own."""
    known_pos = F.transform(
        "stops.load", lambda load, index: F.when(load.isNotNull(), index + 1)
    )
    array_columns = {
        "loads": F.col("stops.load"),
        "last_known": prefix_scan(preceding(known_pos), F.greatest),
        "next_known": F.reverse(prefix_scan(F.reverse(following(known_pos)), F.least)),
    }
    position = F.col("position")
    start = F.element_at("last_known", position)
    end = F.element_at("next_known", position)
    prev_load = F.col("behind")
    next_load = F.col("ahead")
    interpolated = prev_load + (next_load - prev_load) * (
        (position - start) / (end - start)
    )
    return (
        explode_entries(trips.withColumns(array_columns), "stop", "load")
        .withColumns(
            {
                "behind": F.element_at("loads", start),
                "ahead": F.element_at("loads", end),
            }
        )
        .withColumns(
            {
                "bridged": F.coalesce(interpolated, prev_load, next_load, F.lit(0.0)),
                "only_behind": F.when(next_load.isNull(), prev_load),
                "only_ahead": F.when(prev_load.isNull(), next_load),
                "known_sides": F.array(prev_load.isNotNull(), next_load.isNotNull()),
                "day_type": day_type(F.col("service_date")),
            }
        )
    )


def train_load_imputer(trips: DataFrame, model_dir: str) -> None:
    """Train and save a model on the leave-one-out interpolation residuals of all known loads."""
    observed = _interpolate_loads(trips).filter(F.col("load").isNotNull())
    examples = observed.withColumn(
        "residual", F.round(F.col("load") - F.col("bridged"))
    )
    HistoryModel(trips.sparkSession, LOAD_RESIDUAL, model_dir).train(examples)


def impute_loads(trips: DataFrame, model_dir: str) -> DataFrame:
    """Return one row per missing load, with trip columns, ``position`` and ``estimated_load``."""
    missing = _interpolate_loads(trips).filter(F.col("load").isNull())
    scored = HistoryModel(trips.sparkSession, LOAD_RESIDUAL, model_dir).score(missing)
    estimate = F.greatest(F.col("bridged") + F.col("prediction"), F.lit(0.0))
    return scored.select(*trips.columns, "position", estimate.alias("estimated_load"))


def impute_with_holdout(
    trips: DataFrame, model_dir: str, mask_every: int = 20
) -> DataFrame:
    """Mask one in ``mask_every`` known loads, train on the rest, and impute masked and null loads.

    ``actual_load`` contains the held-out value, for measuring the imputation error.
    """

    def mask(entry: Column, index: Column) -> Column:
        is_held_out = F.pmod(F.col("trip_no") + index + 1, mask_every) == 0
        return entry.withField("load", F.when(~is_held_out, entry["load"]))

    masked = trips.withColumns(
        {"truth": F.col("stops.load"), "stops": F.transform("stops", mask)}
    )
    train_load_imputer(masked, model_dir)
    estimates = impute_loads(masked, model_dir)
    actual_load = F.element_at("truth", F.col("position")).alias("actual_load")
    return estimates.select("trip_no", "position", actual_load, "estimated_load")
