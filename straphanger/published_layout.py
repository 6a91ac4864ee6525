"""File names and JSON keys of a published export, shared by the web viewer, writers and readers."""

CATALOG_FILE = "directory.json"
VOLUME_LIST_FILE = "volumes.json"
STOP_LIST_FILE = "stoplist.json"
ROUTE_LIST_FILE = "busroutes.json"
DATASET_FOLDER = "processed"

# Maps each trip column to its JSON key, in output order. The stop tuples are written last.
TRIP_KEYS = {
    "trip_name": "TRIP_NAME",
    "line": "LINE",
    "origin": "ORIG_STN",
    "destination": "DEST_STN",
    "start_time": "TIME",
    "capacity": "SEAT_CAPACITY",
    "direction": "SEGMENT_DIRECTION",
}
BUS_TRIP_KEYS = {
    "trip_name": "TRIP_ID",
    "line": "ROUTE",
    "start_time": "TIME",
    "capacity": "CAPACITY",
    "direction": "DIRECTION",
    "depot": "DEPOT",
    "bus_type": "BUS_TYPE",
    "peak_load": "PEAK_LOAD",
}
STOPS_KEY = "STOPS"
