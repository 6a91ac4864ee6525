"""Transport modes and network-specific business rules."""

from collections.abc import Mapping
from dataclasses import dataclass

RAIL = "rail"
LIGHT_RAIL = "light_rail"
FERRY = "ferry"
BUS = "bus"

# These three modes use stop names and full timestamps, so their trips share a schema.
RAIL_FAMILY = (RAIL, LIGHT_RAIL, FERRY)
MODES = (*RAIL_FAMILY, BUS)

# Maps each mode to the name used in file and folder paths. Data providers may use other names.
FeedNames = Mapping[str, str]
FEED_NAMES = {mode: mode for mode in MODES}

# Display name of each mode.
MODE_LABELS = {RAIL: "Trains", LIGHT_RAIL: "Light Rail", FERRY: "Ferries", BUS: "Buses"}

# Card type of the rail rows that hold totals across all fare cards.
TOTAL_CARD_TYPE = "All card types"

# Reporting lines for long-distance trains, whose passengers do not use fare cards.
REGIONAL_LINES = (
    "Southern NSW",
    "Western NSW",
    "North West NSW",
    "North Coast NSW",
    "NSW TrainLink North Western Train Services",
    "NSW TrainLink Southern Train Services",
)

# GTFS route type for public buses, and routes that are excluded despite having that type.
PUBLIC_BUS_ROUTE_TYPE = 700
EXCLUDED_ROUTES = ("SW1", "SW2", "SW3")

# Lines whose crowding is measured against twice the reported capacity.
DOUBLE_CAPACITY_LINES = ("M1", "L2", "L3")

# Maps line names in the extracts to short codes. Used when no line code lookup is supplied.
DEFAULT_LINE_CODES = {
    "Metro North West & Bankstown Line": "M1",
    "T1 North Shore Line": "T1 North Shore",
    "T1 Western Line": "T1 Western",
    "T2 Inner West & Leppington Line & T2 Leppington & Inner West Line": "T2",
    "T3 Bankstown Line & T3 Liverpool & Inner West Line": "T3",
    "T4 Eastern Suburbs & Illawarra Line": "T4",
    "T5 Cumberland Line": "T5",
    "T6 Lidcombe & Bankstown Line": "T6",
    "T7 Olympic Park Line": "T7",
    "T8 Airport & South Line": "T8",
    "T9 Northern Line": "T9",
    "Blue Mountains Line": "BMT",
    "Central Coast & Newcastle Line": "CCN",
    "Hunter Line": "HUN",
    "South Coast Line": "SCO",
    "Southern Highlands Line": "SHL",
    "IWLR-191": "L1",
    "1001_L2": "L2",
    "1001_L3": "L3",
    "ISD-17-6720_L4": "L4",
    "1001_LX": "LX",
    "NT_NLR": "NLR",
    "F1 Manly": "F1",
    "F2 Taronga Zoo": "F2",
    "F3 Parramatta River": "F3",
    "F4 Pyrmont Bay": "F4",
    "F5 Neutral Bay": "F5",
    "F6 Mosman Bay": "F6",
    "F7 Double Bay": "F7",
    "F8 Cockatoo Island": "F8",
    "F9 Watsons Bay": "F9",
    "F10 Blackwattle Bay": "F10",
    "MFF Manly Fast Ferry": "MFF",
    "Stkn Stockton Ferry": "Stockton Ferry",
}


@dataclass(frozen=True)
class CleaningRules:
    """Filters that select the extract rows used to build trips.

    Set ``card_total`` to ``None`` for rail extracts that contain only total rows. Set
    ``card_total_in_any_field`` for extracts whose fare card column has a different name.
    """

    card_total: str | None = TOTAL_CARD_TYPE
    card_total_in_any_field: bool = False
    regional_lines: tuple[str, ...] = REGIONAL_LINES
    public_route_type: int = PUBLIC_BUS_ROUTE_TYPE
    excluded_routes: tuple[str, ...] = EXCLUDED_ROUTES


DEFAULT_RULES = CleaningRules()
