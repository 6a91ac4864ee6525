"""Passenger load analytics for rail, light rail, ferry and bus networks, on Apache Spark.

Daily stop-level occupancy extracts are cleaned and nested into one record per trip. Boards,
load profiles, crowding reports, network metrics and forecasts are computed from those trips.
"""

__version__ = "0.1.0"
