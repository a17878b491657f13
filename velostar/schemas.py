"""Declared schemas of the landed payloads and of the star tables.

Payload schemas are all-nullable and applied on read, so fields a feed
omits become null and fields it adds are ignored.  A text field would take
a number or an object as text too, so text and flags of the hub messages are
declared as VARIANT, which keeps their JSON type: ``functions.payload.json_text``
reads the text, ``functions.flags`` both spellings of a flag.
"""

from pyspark.sql import types as T

# --- landed tables -----------------------------------------------------------

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

CATALOG_TABLE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

POLL_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
])

DOCK_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("is_return", T.BooleanType()),
])

# --- JSON payloads -------------------------------------------------------------

CATALOG_SCHEMA = T.StructType([
    T.StructField("networks", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("company", T.ArrayType(T.StringType())),
        T.StructField("location", T.StructType([
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("city", T.StringType()),
            T.StructField("country", T.StringType()),
        ])),
    ]))),
])

STATION_EXTRA_SCHEMA = T.StructType([
    T.StructField("uid", T.VariantType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("renting", T.VariantType()),
    T.StructField("returning", T.VariantType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("address", T.VariantType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("normal_bikes", T.IntegerType()),
    T.StructField("ebikes", T.IntegerType()),
    T.StructField("has_ebikes", T.VariantType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("name", T.VariantType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("free_bikes", T.IntegerType()),
    T.StructField("empty_slots", T.IntegerType()),
    T.StructField("extra", STATION_EXTRA_SCHEMA),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("network", T.StructType([
        T.StructField("id", T.VariantType()),
        T.StructField("name", T.VariantType()),
        T.StructField("location", T.StructType([
            T.StructField("city", T.VariantType()),
            T.StructField("country", T.VariantType()),
        ])),
        T.StructField("company", T.ArrayType(T.StringType())),
        T.StructField("stations", T.ArrayType(STATION_SCHEMA)),
    ])),
])

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("location", T.StructType([
        T.StructField("name", T.VariantType()),
        T.StructField("country", T.VariantType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("localtime_epoch", T.LongType()),
        T.StructField("localtime", T.VariantType()),
    ])),
    T.StructField("current", T.StructType([
        T.StructField("last_updated_epoch", T.LongType()),
        T.StructField("last_updated", T.VariantType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("condition", T.StructType([T.StructField("text", T.VariantType())])),
        T.StructField("wind_mph", T.DoubleType()),
        T.StructField("wind_degree", T.LongType()),
        T.StructField("wind_dir", T.VariantType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("cloud", T.LongType()),
        T.StructField("feelslike_c", T.DoubleType()),
        T.StructField("heatindex_c", T.DoubleType()),
    ])),
])

# --- star tables -------------------------------------------------------------------

DIM_BIKE_NETWORKS = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("network_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("company", T.StringType()),
])

DIM_BIKE_STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("address", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("has_ebikes", T.BooleanType()),
    T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("last_updated_tz", T.TimestampType()),
])

DIM_TIME = T.StructType([
    T.StructField("timestamp_id", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("year_", T.IntegerType()),
    T.StructField("month_", T.IntegerType()),
    T.StructField("day_", T.IntegerType()),
    T.StructField("hour_", T.IntegerType()),
    T.StructField("minute_", T.IntegerType()),
    T.StructField("second_", T.IntegerType()),
])

FACT_STATIONS_STATUS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("timestamp_id", T.TimestampType()),
    T.StructField("free_bikes", T.IntegerType()),
    T.StructField("empty_slots", T.IntegerType()),
    T.StructField("ebikes", T.IntegerType()),
    T.StructField("normal_bikes", T.IntegerType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()),
])

STAGING_STATION_STATUS = T.StructType([
    f for f in FACT_STATIONS_STATUS.fields if f.name not in ("is_renting", "is_returning")
])

FACT_WEATHER = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("weather_latitude", T.DoubleType()),
    T.StructField("weather_longitude", T.DoubleType()),
    T.StructField("localtime_tz", T.TimestampNTZType()),
    T.StructField("last_updated_tz", T.TimestampNTZType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("feelslike_c", T.DoubleType()),
    T.StructField("heat_index", T.DoubleType()),
    T.StructField("wind_mph", T.DoubleType()),
    T.StructField("wind_degree", T.LongType()),
    T.StructField("wind_dir", T.StringType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("cloud", T.LongType()),
])

# Keys of the star tables (the target schema's primary keys).
KEYS = {
    "dim_bike_networks": ["network_id"],
    "dim_bike_stations": ["station_id"],
    "dim_time": ["timestamp_id"],
    "fact_stations_status": ["station_id", "timestamp_id"],
    "staging_station_status": ["station_id"],
    "fact_weather": ["country", "city", "weather_latitude", "weather_longitude", "localtime_tz"],
}

STAR_TABLES = {
    "dim_bike_networks": DIM_BIKE_NETWORKS,
    "dim_bike_stations": DIM_BIKE_STATIONS,
    "dim_time": DIM_TIME,
    "fact_stations_status": FACT_STATIONS_STATUS,
    "staging_station_status": STAGING_STATION_STATUS,
    "fact_weather": FACT_WEATHER,
}

# The target schema stores text as VARCHAR(255).
MAX_TEXT_LENGTH = 255


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
