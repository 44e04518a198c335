"""Schemas of the pipeline's layers."""

from pyspark.sql import types as T

# The ten fields of a position message, in wire order.
MESSAGE = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.DoubleType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]
MEASURE_FIELDS = ["trip_miles", "trip_time", "base_passenger_fare", "latitude", "longitude", "speed"]

# Records as a message broker hands them over (Kafka source columns).
BROKER_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Bronze and silver share these twelve columns.
BRONZE = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.DoubleType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
BRONZE_FIELDS = [f.name for f in BRONZE.fields]

GOLD = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
    ]
)

# A WGS 84 point, longitude first.
POINT = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

# The five position columns copied from silver into the serving table.
SERVING_COLUMNS = ["vehicle_id", "event_time", "latitude", "longitude", "speed"]
# The serving table as the dashboard reads it (the point column is derived).
SERVING_READ_COLUMNS = ["id", *SERVING_COLUMNS, "district_name"]

# The serving table as a database stores it: the point as bytes a spatial index can take.
SERVING_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType(), nullable=False),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("geom", T.BinaryType()),
    ]
)

# Columns of the raw monthly trip file, as it names them.
TRIP_RECORD = (
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_miles double, "
    "trip_time bigint, base_passenger_fare double, tolls double, bcf double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
    "wav_request_flag string, wav_match_flag string, cbd_congestion_fee double"
)
