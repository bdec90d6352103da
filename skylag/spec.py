"""Column roles of the on-time flight schema.

The raw table has 29 text columns.  A :class:`FlightSpec` names which of them
are typed as integers, which reveal the label (known only after landing),
which are unused, which are categories and which form the feature vector.
The defaults describe the carriers' on-time export; another table with the
same roles can pass its own spec to every operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 29 exported flight fields in their standard order.
FLIGHT_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns read as lenient 32-bit integers.
INT_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime", "DepDelay", "Distance",
    "TaxiOut", "Cancelled", "Diverted", "ArrDelay",
)

# Columns that are only known after landing and would leak the label.
LEAKAGE_COLUMNS: tuple[str, ...] = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns that are redundant with others or not used by the models.
UNUSED_COLUMNS: tuple[str, ...] = (
    "CRSDepTime", "CRSArrTime", "TailNum", "CancellationCode", "CRSElapsedTime", "Distance",
)

# Category columns mapped to frequency ranks; the index column adds "Enc".
CATEGORY_COLUMNS: tuple[str, ...] = ("UniqueCarrier", "Origin", "Dest")

# The nine model features in vector order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime",
    "DepDelay", "TaxiOut", "UniqueCarrierEnc", "OriginEnc",
)

# The seven numeric features that must be present for a row to be scored.
NUMERIC_FEATURES: tuple[str, ...] = FEATURE_COLUMNS[:7]

# The twelve columns of the clean table, in order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "UniqueCarrier", "FlightNum",
    "ArrDelay", "DepDelay", "Origin", "Dest", "TaxiOut",
)

# Columns that together name one flight.
FLIGHT_KEY: tuple[str, ...] = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin")


@dataclass(frozen=True)
class FlightSpec:
    """Roles of the columns of a flight table."""

    columns: tuple[str, ...] = FLIGHT_COLUMNS
    int_columns: tuple[str, ...] = INT_COLUMNS
    clock_column: str = "DepTime"
    leakage: tuple[str, ...] = LEAKAGE_COLUMNS
    unused: tuple[str, ...] = UNUSED_COLUMNS
    categories: tuple[str, ...] = CATEGORY_COLUMNS
    features: tuple[str, ...] = FEATURE_COLUMNS
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    clean_columns: tuple[str, ...] = CLEAN_COLUMNS
    label: str = "ArrDelay"
    prediction: str = "prediction"
    flight_id: str = "FlightNum"
    id_columns: tuple[str, ...] = field(default=("FlightNum",))
    diverted: str = "Diverted"
    cancelled: str = "Cancelled"

    def encoded(self, column: str) -> str:
        """Name of the index column of a category column."""
        return column + "Enc"


DEFAULT_SPEC = FlightSpec()
