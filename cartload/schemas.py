"""Column lists and type maps for taxi-trip files.

The loaders accept any schema; these are the presets for the yellow and
green trip files and the zone lookup.
"""

from __future__ import annotations

# The 18 columns of a yellow trip file, in the order the monthly files use.
YELLOW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# The 20 columns of a green trip file, in file order.
GREEN_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]

# Declared types of the monthly yellow loader, by column name: six nullable
# 64-bit integers, one string and nine 64-bit floats.
YELLOW_DTYPES = {
    "VendorID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Columns the monthly yellow loader parses as timestamps without time zone.
YELLOW_TIMESTAMPS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

# The full by-name type map of a monthly yellow file: declared types plus
# the parsed timestamps.
YELLOW_TYPE_MAP = {
    **YELLOW_DTYPES,
    **{c: "timestamp_ntz" for c in YELLOW_TIMESTAMPS},
}

# Types of a green trip file, by column name.
GREEN_TYPE_MAP = {
    **{c: "double" for c in GREEN_COLUMNS},
    **{c: "bigint" for c in ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]},
    **{c: "bigint" for c in ["passenger_count", "payment_type", "trip_type"]},
    **{c: "timestamp_ntz" for c in ["lpep_pickup_datetime", "lpep_dropoff_datetime"]},
    "store_and_fwd_flag": "string",
}

# The eight money columns of a yellow trip.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# PostgreSQL column type a load creates for each Spark type.
POSTGRES_TYPES = {
    "BIGINT": "BIGINT",
    "INT": "INTEGER",
    "DOUBLE": "FLOAT(53)",
    "FLOAT": "REAL",
    "STRING": "TEXT",
    "BOOLEAN": "BOOLEAN",
    "TIMESTAMP_NTZ": "TIMESTAMP WITHOUT TIME ZONE",
    "TIMESTAMP": "TIMESTAMP WITH TIME ZONE",
    "DATE": "DATE",
    "BINARY": "BYTEA",
}
