import datetime

from pyspark.sql import functions as F

from civicpanel.functions import (
    age_in_year, clean_place, parse_number, parse_quarter, postal_code_in, recode, roc_date,
    roc_year_of, town_code, village_code,
)
from civicpanel.functions.names import resolve_renamed_counties


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_place(spark):
    assert one(spark, clean_place, "台　北 市") == "臺北市"
    assert one(spark, lambda c: clean_place(c, fix_shi=True), " 台北巿 ") == "臺北市"
    assert one(spark, clean_place, None) is None


def test_codes(spark):
    assert one(spark, town_code, "9007010") == "09007010"
    assert one(spark, town_code, "63000010") == "63000010"
    assert one(spark, village_code, "9007010-001") == "09007010001"
    assert one(spark, village_code, "63000010-001") == "63000010001"
    assert one(spark, village_code, "9007010001") == "09007010001"


def test_periods_and_dates(spark):
    assert one(spark, roc_year_of, "108Y") == 108
    assert one(spark, roc_year_of, "108年") == 108
    assert one(spark, roc_year_of, "Y108") is None
    q = spark.createDataFrame([("108Q4",), ("bad",)], "p string").select(*parse_quarter("p")).collect()
    assert tuple(q[0]) == (108, 4) and tuple(q[1]) == (None, None)
    assert one(spark, roc_date, "1080101") == datetime.date(2019, 1, 1)
    assert one(spark, roc_date, "1080230") is None
    assert one(spark, roc_date, "10801") is None
    assert one(spark, roc_date, None) is None


def test_age_ignores_day(spark):
    df = spark.createDataFrame([(108, datetime.date(1993, 12, 31))], "y int, b date")
    assert df.select(age_in_year("y", "b")).first()[0] == 26


def test_postal_code(spark):
    assert one(spark, postal_code_in, "[300]Some Road") == 300
    assert one(spark, postal_code_in, "Some Road") is None


def test_numbers_and_recode(spark):
    assert one(spark, parse_number, "1,234.5") == 1234.5
    assert one(spark, parse_number, "-") is None
    assert one(spark, lambda c: parse_number(c, "bigint"), "22,850") == 22850
    m = {"L": 1, "M": 1, "N": 0}
    assert one(spark, lambda c: recode(c, m), "M") == 1
    assert one(spark, lambda c: recode(c, m), "7") == 7
    assert one(spark, lambda c: recode(c, m), None) is None


def test_renamed_county(spark):
    postal = spark.createDataFrame([("桃園市", "A", 1), ("新竹縣", "B", 2)], "countyname string, townname string, zipcode int")
    df = spark.createDataFrame([("桃園縣",), ("新竹縣",), ("別縣",)], "name string")
    got = sorted(r[0] for r in resolve_renamed_counties(df, "name", postal).collect())
    assert got == sorted(["桃園市", "新竹縣", "別縣"])
