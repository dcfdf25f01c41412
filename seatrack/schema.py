"""Column names, Spark types and constants of the report feed and the target tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 report columns in feed order: (our name, Spark type, header name in the CSV feed).
REPORT_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("ts_text", T.StringType(), "# Timestamp"),
    ("mobile_type", T.StringType(), "Type of mobile"),
    ("mmsi", T.LongType(), "MMSI"),
    ("latitude", T.DoubleType(), "Latitude"),
    ("longitude", T.DoubleType(), "Longitude"),
    ("nav_status", T.StringType(), "Navigational status"),
    ("rot", T.DoubleType(), "ROT"),
    ("sog", T.DoubleType(), "SOG"),
    ("cog", T.DoubleType(), "COG"),
    ("heading", T.DoubleType(), "Heading"),
    ("imo", T.StringType(), "IMO"),
    ("call_sign", T.StringType(), "Callsign"),
    ("name", T.StringType(), "Name"),
    ("ship_type", T.StringType(), "Ship type"),
    ("cargo_type", T.StringType(), "Cargo type"),
    ("width", T.DoubleType(), "Width"),
    ("length", T.DoubleType(), "Length"),
    ("position_fixing_device", T.StringType(), "Type of position fixing device"),
    ("draught", T.DoubleType(), "Draught"),
    ("destination", T.StringType(), "Destination"),
    ("eta_text", T.StringType(), "ETA"),
    ("data_source_type", T.StringType(), "Data source type"),
    ("to_bow", T.DoubleType(), "A"),
    ("to_stern", T.DoubleType(), "B"),
    ("to_port", T.DoubleType(), "C"),
    ("to_starboard", T.DoubleType(), "D"),
]

REPORT_COLUMNS: list[str] = [name for name, _, _ in REPORT_FIELDS]
REPORT_TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in REPORT_FIELDS}
HEADER_TO_COLUMN: dict[str, str] = {header: name for name, _, header in REPORT_FIELDS}
STRING_COLUMNS: list[str] = [n for n, t, _ in REPORT_FIELDS if isinstance(t, T.StringType)]
DOUBLE_COLUMNS: list[str] = [n for n, t, _ in REPORT_FIELDS if isinstance(t, T.DoubleType)]

# Raw reports as stored: file and 1-based data line, then the 26 report columns.
REPORTS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t, _ in REPORT_FIELDS]
)

# Texts that the feed's CSV reader treats as a missing value in any column (the pandas
# defaults), in the order pandas lists them.
MISSING_TOKENS: list[str] = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A batch is one file's rows cut into chunks of this many data lines, as the feed loader reads
# its CSV in chunks of one million rows.
CHUNK_ROWS = 1_000_000

# Static vessel fields consolidated per MMSI, in registry order.
STATIC_FIELDS: list[str] = [
    "name",
    "ship_type",
    "imo",
    "call_sign",
    "width",
    "length",
    "position_fixing_device",
    "to_bow",
    "to_stern",
    "to_port",
    "to_starboard",
]
SIZE_FIELDS: list[str] = ["width", "length", "to_bow", "to_stern", "to_port", "to_starboard"]

# The three name dictionaries: table name -> report column holding the name.
DICTIONARIES: dict[str, str] = {
    "ship_type": "ship_type",
    "mobile_type": "mobile_type",
    "nav_status": "nav_status",
}

# Spatial reference id of every line: WGS 84 longitude/latitude.
SRID = 4326

POINT_TYPE = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("m", T.DoubleType()),
    ]
)
LINE_TYPE = T.ArrayType(POINT_TYPE)

DICTIONARY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)
MID_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_short", T.StringType()),
    ]
)
VESSEL_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("ship_type_id", T.LongType()),
        T.StructField("imo", T.StringType()),
        T.StructField("call_sign", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("position_fixing_device", T.StringType()),
        T.StructField("to_bow", T.IntegerType()),
        T.StructField("to_stern", T.IntegerType()),
        T.StructField("to_port", T.IntegerType()),
        T.StructField("to_starboard", T.IntegerType()),
        T.StructField("country_id", T.LongType()),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("destination", T.StringType()),
        T.StructField("mobile_type_id", T.LongType()),
        T.StructField("nav_status_id", T.LongType()),
        T.StructField("data_source_type", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("rot", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("heading", T.IntegerType()),
        T.StructField("draught", T.DoubleType()),
        T.StructField("cargo_type", T.StringType()),
        T.StructField("eta", T.TimestampNTZType()),
        T.StructField("vessel_mmsi", T.LongType()),
    ]
)
MESSAGE_COLUMNS: list[str] = [f.name for f in MESSAGE_SCHEMA.fields]
TRACK_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("trajectory", LINE_TYPE),
    ]
)

# The seven target tables, in the order a load writes them.
TARGET_TABLES: list[str] = [
    "ship_type",
    "mobile_type",
    "nav_status",
    "mid",
    "vessel",
    "ais_message",
    "vessel_trajectory",
]
