"""Column names and types of the sales reports and of the received CSV files."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve report columns in file order, with the names used throughout the package.
REPORT_COLUMNS: list[str] = [
    "item_id",
    "item_weight",
    "fat_content",
    "visibility",
    "item_type",
    "mrp",
    "outlet_id",
    "opened_year",
    "outlet_size",
    "location_tier",
    "outlet_type",
    "sales",
]

# The landed sales table adds the reporting week and the delivery metadata.
SALES_COLUMNS: list[str] = REPORT_COLUMNS + ["week_start", "reported_at", "load_id", "source_file"]

# Business key of one weekly report line.
REPORT_KEY: list[str] = ["item_id", "outlet_id", "week_start"]

# Declared schema of a received CSV file: header name and type, in file order.
DECLARED_CSV_COLUMNS: list[tuple[str, str]] = [
    ("Item_Identifier", "string"),
    ("Item_Weight", "double"),
    ("Item_Fat_Content", "string"),
    ("Item_Visibility", "double"),
    ("Item_Type", "string"),
    ("Item_MRP", "double"),
    ("Outlet_Identifier", "string"),
    ("Outlet_Establishment_Year", "int"),
    ("Outlet_Size", "string"),
    ("Outlet_Location_Type", "string"),
    ("Outlet_Type", "string"),
    ("Item_Outlet_Sales", "double"),
]

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType()}

# Typed schema of the report columns, bound by position to the declared CSV columns.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, _SPARK_TYPES[kind], True)
        for name, (_, kind) in zip(REPORT_COLUMNS, DECLARED_CSV_COLUMNS)
    ]
)

# The same schema under the CSV header names, for reading real CSV files.
DECLARED_CSV_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in DECLARED_CSV_COLUMNS]
)

DECLARED_HEADER: str = ",".join(name for name, _ in DECLARED_CSV_COLUMNS)
