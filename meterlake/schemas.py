"""Fixed schemas and column lists shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip records as they land from the monthly files.  Every field is
# nullable so that the checks can see bad rows instead of the reader failing.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("file_month", T.DateType()),
    ]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
# The twenty columns a meter reports; file_month is the load batch.
RAW_SOURCE_COLUMNS = RAW_TRIP_COLUMNS[:-1]

RAW_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

CODE_TABLE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("description", T.StringType())]
)
FLAG_TABLE_SCHEMA = T.StructType(
    [T.StructField("flag", T.StringType()), T.StructField("description", T.StringType())]
)

# Raw name -> (staged name, staged type), in raw order.
STAGED_COLUMNS = [
    ("VendorID", "vendor_id", "smallint"),
    ("tpep_pickup_datetime", "meter_on", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "meter_off", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "smallint"),
    ("trip_distance", "trip_distance", "decimal(8,2)"),
    ("RatecodeID", "rate_code_id", "smallint"),
    ("store_and_fwd_flag", "stored_flag", "string"),
    ("PULocationID", "meter_on_zone_id", "smallint"),
    ("DOLocationID", "meter_off_zone_id", "smallint"),
    ("payment_type", "payment_type", "smallint"),
    ("fare_amount", "fare_amount", "decimal(8,2)"),
    ("extra", "extra_charges", "decimal(8,2)"),
    ("mta_tax", "tax_amount", "decimal(8,2)"),
    ("tip_amount", "tip_amount", "decimal(8,2)"),
    ("tolls_amount", "tolls_amount", "decimal(8,2)"),
    ("improvement_surcharge", "improvement_surcharge", "decimal(8,2)"),
    ("congestion_surcharge", "congestion_surcharge", "decimal(8,2)"),
    ("Airport_fee", "airport_fee", "decimal(8,2)"),
    ("cbd_congestion_fee", "cbd_congestion_fee", "decimal(8,2)"),
    ("total_amount", "total_amount", "decimal(8,2)"),
]

# Raw columns whose text forms the trip key, in key order.
TRIP_KEY_SOURCE = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
]

# The nine parts that should add up to the reported total.
COMPONENTS = [
    "fare_amount",
    "extra_charges",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

STAGED_NAMES = ["trip_id"] + [s for _, s, _ in STAGED_COLUMNS]
RECONCILED_NAMES = STAGED_NAMES + ["calculated_total_amount", "payment_discrepancy"]
FLAGGED_NAMES = RECONCILED_NAMES + ["is_suspicious", "is_returned"]

# Columns that identify a charge and its reversal: same vendor, times and zones.
REVERSAL_KEYS = ["vendor_id", "meter_on", "meter_off", "meter_on_zone_id", "meter_off_zone_id"]

# Summed columns of the revenue reports, in report order.
SUMMED_COLUMNS = COMPONENTS + ["total_amount", "calculated_total_amount", "payment_discrepancy"]

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "vendor_name",
    "meter_on",
    "meter_off",
    "duration_time",
    "trip_distance",
    "average_speed",
    "passenger_count",
    "meter_on_zone_id",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "pickup_zone_status",
    "meter_off_zone_id",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "dropoff_zone_status",
    "rate_code_id",
    "rate_code_description",
    "payment_type",
    "payment_type_description",
    *COMPONENTS,
    "total_amount",
    "calculated_total_amount",
    "payment_discrepancy",
    "is_suspicious",
    "is_returned",
    "stored_flag",
    "stored_flag_description",
]

# Group keys of the two audit reports.
AUDIT_KEYS = [
    "report_year_month",
    "vendor_id",
    "vendor_name",
    "rate_code_id",
    "rate_code_description",
    "payment_type",
    "payment_type_description",
]

_MONEY = T.DecimalType(8, 2)
_TYPES = {
    "trip_id": T.StringType(),
    "vendor_id": T.ShortType(),
    "meter_on": T.TimestampNTZType(),
    "meter_off": T.TimestampNTZType(),
    "passenger_count": T.ShortType(),
    "trip_distance": _MONEY,
    "rate_code_id": T.ShortType(),
    "stored_flag": T.StringType(),
    "meter_on_zone_id": T.ShortType(),
    "meter_off_zone_id": T.ShortType(),
    "payment_type": T.ShortType(),
    **{c: _MONEY for c in COMPONENTS},
    "total_amount": _MONEY,
    "calculated_total_amount": _MONEY,
    "payment_discrepancy": T.DecimalType(9, 2),
    "is_suspicious": T.BooleanType(),
    "is_returned": T.BooleanType(),
    "vendor_name": T.StringType(),
    "duration_time": T.DayTimeIntervalType(0, 3),
    "average_speed": T.DoubleType(),
    "pickup_borough": T.StringType(),
    "pickup_zone": T.StringType(),
    "pickup_service_zone": T.StringType(),
    "pickup_zone_status": T.StringType(),
    "dropoff_borough": T.StringType(),
    "dropoff_zone": T.StringType(),
    "dropoff_service_zone": T.StringType(),
    "dropoff_zone_status": T.StringType(),
    "rate_code_description": T.StringType(),
    "payment_type_description": T.StringType(),
    "stored_flag_description": T.StringType(),
}

# Stored table schemas (all columns nullable, as Parquet reads them back).
CLEANED_SCHEMA = T.StructType([T.StructField(n, _TYPES[n]) for n in RECONCILED_NAMES])
FLAGGED_SCHEMA = T.StructType([T.StructField(n, _TYPES[n]) for n in FLAGGED_NAMES])
FACT_SCHEMA = T.StructType([T.StructField(n, _TYPES[n]) for n in FACT_COLUMNS])
