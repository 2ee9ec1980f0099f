"""Declared schemas of every dataset the jobs read or publish.

Declaring them keeps column types stable when a column is entirely null and
avoids schema-inference passes over large inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Decoded variable name -> output column, in output order. The decode service
# names these variables; the vehicles table stores them under these columns.
VEHICLE_ATTRIBUTES: list[tuple[str, str]] = [
    ("Manufacturer Name", "Manufacturer_Name"),
    ("Make", "Make"),
    ("Model", "Model"),
    ("Model Year", "Model_Year"),
    ("Trim", "Trim"),
    ("Vehicle Type", "Vehicle_Type_ID"),
    ("Body Class", "Body_Class_ID"),
    ("Base Price ($)", "Base_Price"),
    ("NCSA Make", "NCSA_Make"),
    ("NCSA Model", "NCSA_Model"),
]

ATTRIBUTE_COLUMNS: list[str] = [c for _, c in VEHICLE_ATTRIBUTES]
VEHICLE_COLUMNS: list[str] = ["Sent_VIN", *ATTRIBUTE_COLUMNS]

# Typed profile: these columns are parsed; the rest stay text.
TYPED_INTEGER_COLUMNS = ["Model_Year", "Vehicle_Type_ID", "Body_Class_ID"]
TYPED_FLOAT_COLUMNS = ["Base_Price"]


def _fields(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


DECODE_LINES = _fields(
    [
        ("feed_file", T.StringType()),
        ("line_no", T.LongType()),
        ("received_at", T.TimestampType()),
        ("line", T.StringType()),
    ]
)

DECODE_FILES = _fields([("feed_file", T.StringType()), ("received_at", T.TimestampType()), ("content", T.BinaryType())])

VEHICLES_TEXT = _fields([(c, T.StringType()) for c in VEHICLE_COLUMNS])


def _typed_type(c: str) -> T.DataType:
    if c in TYPED_INTEGER_COLUMNS:
        return T.LongType()
    if c in TYPED_FLOAT_COLUMNS:
        return T.DoubleType()
    return T.StringType()


VEHICLES_TYPED = _fields([(c, _typed_type(c)) for c in VEHICLE_COLUMNS])

BODY_LOOKUP = _fields(
    [
        ("Vehicle_Type_ID", T.LongType()),
        ("Vehicle_Type", T.StringType()),
        ("Body_Class_ID", T.LongType()),
        ("Body_Class", T.StringType()),
        ("LX_BodyClass_lvl1", T.StringType()),
        ("LX_BodyClass_lvl2", T.StringType()),
        ("Incomplete_Chassis", T.BooleanType()),
    ]
)

BODY_CSV_LINES = _fields([("line_no", T.LongType()), ("line", T.StringType())])

VEHICLE_EXPORT_FILES = _fields(
    [
        ("export_file", T.StringType()),
        ("exported_at", T.TimestampType()),
        ("content", T.StringType()),
    ]
)

ACCOUNT_FETCHES = _fields(
    [
        ("fetch_id", T.LongType()),
        ("login_id", T.LongType()),
        ("fetched_at", T.TimestampType()),
        ("status_code", T.IntegerType()),
        ("body", T.StringType()),
    ]
)

BRONZE = _fields(
    [
        ("fetch_id", T.LongType()),
        ("snapshot", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("payload", T.StringType()),
    ]
)

# Fields of one account object in an accounts API payload, with their types.
ACCOUNT_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", T.StringType()),
    ("number", T.StringType()),
    ("status", T.StringType()),
    ("isPrimary", T.BooleanType()),
    ("isBilling", T.BooleanType()),
    ("clientAccountType", T.StringType()),
    ("accountId", T.StringType()),
    ("marketValueUSD", T.DoubleType()),
    ("currency", T.StringType()),
]
ACCOUNT_REQUIRED = ["number", "type", "status"]
AUDIT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("processed_at", T.TimestampType()),
    ("date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
]

SILVER = _fields(ACCOUNT_FIELDS + AUDIT_COLUMNS)
SILVER_BY_SNAPSHOT = _fields(
    [("fetch_id", T.LongType()), ("position", T.IntegerType())] + ACCOUNT_FIELDS + AUDIT_COLUMNS
)

MONEY = T.DecimalType(18, 2)
GOLD = _fields(
    [
        ("accountId", T.StringType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("total_market_value", T.DecimalType(28, 2)),
        ("total_market_value_usd_all_accounts", T.DecimalType(38, 2)),
        ("processed_at", T.TimestampType()),
    ]
)

# Bronze files: the bronze row plus the UTC fetch date that partitions the folder.
BRONZE_FILES = _fields([(f.name, f.dataType) for f in BRONZE.fields] + [("fetch_date", T.DateType())])

VEHICLE_EXPORT_ROWS = _fields(
    [("export_file", T.StringType()), ("position", T.LongType())] + [(c, T.StringType()) for c in VEHICLE_COLUMNS]
)
