"""Declared schemas of the input tables and a reader that applies them.

Codes stay text (never inferred as numbers, which would drop leading zeros);
timestamps are instants in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {"string": StringType(), "int": IntegerType(), "long": LongType(),
             "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
             "binary": BinaryType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SIMULATION = _schema(
    "person_sn string, household_sn string, year int, coun_cd string, addr_city_cd string,"
    " addr_village_cd string, gender_cd int, birthday_date date, marriage_cd int,"
    " education_cd int, living_type_cd int, household_type_cd int,"
    " new_disability_category int, low_type_cd string, having_house_type_cd string,"
    " first_child_birthday date, child_cnt int")

# Village-year counts as published; measures keep the publisher's column numbers.
DEMOGRAPHIC_MEASURES = [
    ("column2", "long"), ("column7", "double"), ("column11", "double"),
    ("column33", "long"), ("column34", "long"), ("column35", "long"),
    ("column52", "long"), ("column59", "long"), ("column60", "long"),
    ("column62", "long"), ("column66", "long"), ("column67", "long"),
    ("column68", "long"), ("column69", "long"), ("column73", "double"),
    ("column82", "long"), ("column108", "long"), ("column109", "long"),
    ("column110", "long"), ("column111", "long"), ("column112", "long"),
    ("column113", "long"), ("column114", "long"),
]
DEMOGRAPHIC = _schema(
    "info_time string, county_id string, county string, town_id string, town string,"
    " village string, v_id string, "
    + ", ".join(f"{n} {k}" for n, k in DEMOGRAPHIC_MEASURES))

REAL_PRICE = _schema(
    "serial_no string, city string, township string, transaction_sign string,"
    " transaction_day string, total_price long, building_area double, unit_price double,"
    " reported_at timestamp, note string")

SCHOOL_PAGES = _schema("page_id long, url string, fetched_at timestamp, html string")

POSTAL_CODE = _schema("countyname string, townname string, zipcode int")

REPORT_CELLS = _schema(
    "file string, sheet_idx int, sheet string, row int, col int, value string")

REPORT_FILES = _schema("file string, content binary")

SCHEMAS: dict[str, StructType] = {
    "simulation": SIMULATION,
    "demographic": DEMOGRAPHIC,
    "real_price_immovables": REAL_PRICE,
    "school_pages": SCHOOL_PAGES,
    "postal_code": POSTAL_CODE,
    "report_cells": REPORT_CELLS,
    "report_files": REPORT_FILES,
}

# Columns that identify a row: rows equal on them are copies of each other,
# so de-duplicating on them equals de-duplicating on every column.
COPY_KEYS: dict[str, list[str]] = {
    "demographic": ["info_time", "v_id"],
    "real_price_immovables": ["serial_no", "reported_at"],
    "postal_code": ["countyname", "townname"],
    "report_cells": ["file", "sheet_idx", "row", "col"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, table: str | None = None) -> DataFrame:
    """Exact repeated rows once, using the table's copy key when it has one."""
    keys = COPY_KEYS.get(table or "")
    return df.dropDuplicates(keys) if keys else df.distinct()


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
