"""Link fare card rides into end-to-end journeys, including transfers between lines and modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import slice_after, first_of, last_of
from straphanger.functions.times import MINUTE
from straphanger.operators.ordering import SlicedWindow
from straphanger.scratch import materialise

# Valid gap between taps for a transfer. A shorter gap is a spurious tap; a longer one, a new journey.
MIN_TRANSFER_SECONDS = 2 * MINUTE
MAX_TRANSFER_SECONDS = 30 * MINUTE

_TAP_COLUMNS = ("card_id", "on_stop", "on_time", "off_stop", "off_time")
_ORDER_COLUMNS = ("on_time", "ride_no")


def get_valid_rides(rides: DataFrame) -> DataFrame:
    """Return rides with a card ID and both taps in order, deduplicated to the lowest ``ride_no``."""
    valid_rides = rides.dropna(subset=list(_TAP_COLUMNS)).filter(
        F.col("off_time") >= F.col("on_time")
    )
    return valid_rides.groupBy(*_TAP_COLUMNS, "mode", "line").agg(
        F.min("ride_no").alias("ride_no")
    )


def link_journeys(
    rides: DataFrame,
    min_transfer_seconds: int = MIN_TRANSFER_SECONDS,
    max_transfer_seconds: int = MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Return one row per journey with its endpoints, number of ``rides`` and ``change_stops``.

    A ride is a transfer if it starts where the card's previous ride ended, on a different line or
    mode, within the transfer time bounds. Heavily shared cards are split across tasks to limit skew.
    """
    card_window = SlicedWindow(
        materialise(get_valid_rides(rides)), ["card_id"], _ORDER_COLUMNS, "ride_no"
    )
    rides_with_previous = card_window.with_columns(
        before=card_window.previous("mode", "line", "off_stop", "off_time")
    )
    transfer_bounds = (
        F.make_dt_interval(secs=F.lit(seconds))
        for seconds in (min_transfer_seconds, max_transfer_seconds)
    )
    is_transfer = (
        (F.col("on_stop") == F.col("before.off_stop"))
        & (F.col("on_time") - F.col("before.off_time")).between(*transfer_bounds)
        & (F.struct("mode", "line") != F.struct("before.mode", "before.line"))
    )
    start_ride_no = F.when(~is_transfer.eqNullSafe(True), F.col("ride_no"))
    marked_rides = rides_with_previous.select(
        *_TAP_COLUMNS, "ride_no", start_ride_no.alias("opens")
    )

    card_window = SlicedWindow(marked_rides, ["card_id"], _ORDER_COLUMNS, "ride_no")
    legs = F.col("legs")
    leg = F.struct(*_ORDER_COLUMNS, "on_stop", "off_stop", "off_time")
    return (
        card_window.with_columns(first_ride_no=card_window.latest(F.col("opens")))
        .groupBy("first_ride_no", "card_id")
        .agg(F.sort_array(F.collect_list(leg)).alias("legs"))
        .select(
            "first_ride_no",
            "card_id",
            first_of(legs)["on_stop"].alias("origin"),
            last_of(legs)["off_stop"].alias("destination"),
            first_of(legs)["on_time"].alias("start_time"),
            last_of(legs)["off_time"].alias("end_time"),
            F.size(legs).alias("rides"),
            slice_after(legs["on_stop"], F.lit(1)).alias("change_stops"),
        )
    )
