"""Report ingest: statistical report cells to tidy ``(year, region)`` tables.

Each job picks its files by name, pivots the layout with declared columns,
cleans region names and parses numbers. The year comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.codes import parse_quarter, roc_year_of
from civicpanel.functions.names import clean_place, resolve_renamed_counties, strip_whitespace
from civicpanel.functions.numeric import parse_number, round_half_even
from civicpanel.sources.reports import (
    HEADER_ROW, indicator_table, period_positions, pick_files, region_table,
    valid_region_files, validate_region_reports,
)

# File names of each report, as published (year first).
UNEMPLOYMENT_FILES = r"^\d+年失業率\.xls$"
KINDERGARTEN_FILES = r"^\d+年幼兒園概況\.xls$"
CHILDCARE_FILES = r"^\d+托育統計\.xls$"
LABOUR_MARITAL_FILES = r"^\d+年勞動力參與率_婚姻\.xls$"
LABOUR_AGE_FILES = r"^\d+年勞動力參與率_年齡\.xls$"
BUDGET_FILES = r"^\d+年家庭收支調查\.xls$"
HOUSING_FILES = r"^\d+年住宅狀況\.xls$"
FERTILITY_FILE = "fertility_rates.xlsx"
PRICE_INCOME_FILE = "房價所得比.csv"
MORTGAGE_BURDEN_FILE = "貸款負擔率.csv"

# Header text -> output column, per report.
UNEMPLOYMENT_HEADERS = {"失業率": "total"}
KINDERGARTEN_HEADERS = {"總校數": "total_school_nums", "公立校數": "public_school_nums",
                        "總幼生數": "total_children", "公立幼生數": "public_children"}
CHILDCARE_HEADERS = {"托育人數": "total", "托嬰中心數": "totla_childcare_center",
                     "私立托嬰中心數": "private_childcare_center",
                     "公設民營托嬰中心數": "public_to_private_childcare_center"}
MARITAL_HEADERS = {
    "總計": "total", "男": "male", "女": "female",
    "未婚總計": "never_married_total", "未婚男": "never_married_male", "未婚女": "never_married_female",
    "有配偶總計": "married_total", "有配偶男": "married_male", "有配偶女": "married_female",
    "離婚總計": "divorced_total", "離婚男": "divorced_male", "離婚女": "divorced_female",
}
AGE_BANDS = [(15, 19), (20, 24), (25, 29), (30, 34), (35, 39), (40, 44)]
AGE_HEADERS = {f"{lo}-{hi}歲{sex}": f"age_{lo}_{hi}_{name}"
               for lo, hi in AGE_BANDS for sex, name in (("男", "male"), ("女", "female"))}
BUDGET_LABELS = {
    "戶數": "households", "樣本數": "numbers_of_samples",
    "平均每戶人數": "persons_per_household", "平均每戶成年人數": "adults_per_household",
    "平均每戶就業人數": "persons_employed_per_household",
    "平均每戶所得收入者人數": "income_recipients_per_household",
    "所得總額": "total_receipts", "非消費支出": "nonconsumption_expenditures",
    "可支配所得平均數": "disposable_income_mean", "可支配所得中位數": "disposable_income_median",
    "消費支出": "consumption_expenditures", "儲蓄": "saving",
    "經常性收入": "current_receipts", "可支配所得標準差": "disposable_income_sd",
}
BUDGET_COUNTS = {"households", "numbers_of_samples"}
HOME_OWNERSHIP_LABELS = {"自有住宅率": "home_ownership_rate"}
FERTILITY_AGE_COLUMNS = [f"age{lo}_{hi}_childbearing" for lo, hi in AGE_BANDS + [(45, 49)]]


def _region(df: DataFrame, raw: str, out: str, postal: DataFrame) -> DataFrame:
    df = df.withColumn(out, clean_place(raw))
    return resolve_renamed_counties(df, out, postal)


def unemployment_table(cells: DataFrame, postal: DataFrame) -> DataFrame:
    """Unemployment rate per year and area (the total row kept as ``總計``)."""
    t = region_table(pick_files(cells, UNEMPLOYMENT_FILES), UNEMPLOYMENT_HEADERS)
    t = _region(t, "label", "area", postal)
    return t.select(roc_year_of("file").alias("year"), "area", parse_number("total").alias("total"))


def kindergarten_table(cells: DataFrame, postal: DataFrame) -> DataFrame:
    """School and pupil counts, total and public, per year and county."""
    t = region_table(pick_files(cells, KINDERGARTEN_FILES), KINDERGARTEN_HEADERS, keep_total=False)
    t = _region(t, "label", "county", postal)
    return t.select(roc_year_of("file").alias("year"), "county",
                    *[parse_number(c, "bigint").alias(c) for c in KINDERGARTEN_HEADERS.values()])


def childcare_table(cells: DataFrame, postal: DataFrame) -> DataFrame:
    """Children in care and childcare centres per Gregorian year and city."""
    t = region_table(pick_files(cells, CHILDCARE_FILES), CHILDCARE_HEADERS, keep_total=False)
    t = _region(t, "label", "city", postal)
    return t.select(roc_year_of("file").alias("year"), "city",
                    *[parse_number(c, "bigint").alias(c) for c in CHILDCARE_HEADERS.values()])


def labour_table(cells: DataFrame, postal: DataFrame, expected_rows: int = 23) -> DataFrame:
    """Labour participation by marital status and by age, per year and area.

    Files without exactly ``expected_rows`` region rows are left out; the age
    report is left-joined to the marital one on (year, area).
    """
    valid = valid_region_files(cells, expected_rows)
    marital = region_table(pick_files(cells, LABOUR_MARITAL_FILES).join(valid, "file", "left_semi"),
                           MARITAL_HEADERS)
    age = region_table(pick_files(cells, LABOUR_AGE_FILES).join(valid, "file", "left_semi"),
                       AGE_HEADERS)
    marital = _region(marital, "label", "area", postal).select(
        roc_year_of("file").alias("year"), "area",
        *[parse_number(c).alias(c) for c in MARITAL_HEADERS.values()])
    age = _region(age, "label", "area", postal).select(
        roc_year_of("file").alias("year"), "area",
        *[parse_number(c).alias(c) for c in AGE_HEADERS.values()])
    return marital.join(age, ["year", "area"], "left")


def labour_violations(cells: DataFrame, expected_rows: int = 23) -> DataFrame:
    """Layout violations of the labour files, one row per file and rule."""
    files = cells.filter(F.col("file").rlike(LABOUR_MARITAL_FILES) | F.col("file").rlike(LABOUR_AGE_FILES))
    return validate_region_reports(files, expected_rows)


def kindergarten_violations(cells: DataFrame, expected_rows: int = 23) -> DataFrame:
    return validate_region_reports(cells.filter(F.col("file").rlike(KINDERGARTEN_FILES)), expected_rows)


def family_budget_table(cells: DataFrame, postal: DataFrame) -> DataFrame:
    """Fourteen household budget indicators per year and county."""
    t = indicator_table(pick_files(cells, BUDGET_FILES), BUDGET_LABELS)
    t = _region(t, "region", "county", postal)
    return t.select(roc_year_of("file").alias("year"), "county",
                    *[parse_number(c, "bigint" if c in BUDGET_COUNTS else "double").alias(c)
                      for c in BUDGET_LABELS.values()])


def home_ownership_table(cells: DataFrame, postal: DataFrame) -> DataFrame:
    """Home ownership rate per year and county."""
    t = indicator_table(pick_files(cells, HOUSING_FILES), HOME_OWNERSHIP_LABELS)
    t = _region(t, "region", "county", postal)
    return t.select(roc_year_of("file").alias("year"), "county",
                    parse_number("home_ownership_rate").alias("home_ownership_rate"))


def home_ownership_violations(cells: DataFrame) -> DataFrame:
    """Housing report files lacking the home ownership row."""
    files = pick_files(cells, HOUSING_FILES)
    has_row = (files.filter((F.col("col") == 0) & (strip_whitespace("value").isin(*HOME_OWNERSHIP_LABELS)))
               .select("file").distinct())
    return (files.select("file").distinct().join(has_row, "file", "left_anti")
            .select("file", F.lit("indicator_row").alias("rule"),
                    F.lit("no 自有住宅率 row").alias("detail")))


def fertility_table(cells: DataFrame, block_width: int = 7, first_year: int = 100,
                    missing: float | None = 0.0) -> DataFrame:
    """Seven age-specific fertility rates per year and county with both mean ages.

    Sheet 0 has a two-level header: the county named at column ``1 + w·k``
    owns columns ``1 + w·k .. w + w·k``, and the row below names each age
    band. Sheets 1 and 2 hold mean ages at birth and at first birth, years
    across and counties down. A missing rate becomes ``missing``.
    """
    f = cells.filter(F.col("file") == FERTILITY_FILE)
    s0 = f.filter(F.col("sheet_idx") == 0)
    block = F.floor((F.col("col") - 1) / block_width)
    counties = (s0.filter((F.col("row") == HEADER_ROW) & (F.col("col") >= 1))
                .select(block.alias("block"), clean_place("value").alias("county")))
    age_name = F.concat(F.lit("age"), F.regexp_replace(
        F.regexp_extract(strip_whitespace("value"), r"^(\d+-\d+)歲$", 1), "-", "_"), F.lit("_childbearing"))
    ages = (s0.filter((F.col("row") == HEADER_ROW + 1) & (F.col("col") >= 1))
            .select("col", age_name.alias("name")))
    years = (s0.filter((F.col("row") > HEADER_ROW + 1) & (F.col("col") == 0))
             .select("row", roc_year_of(strip_whitespace("value")).alias("year")))
    values = (s0.filter((F.col("row") > HEADER_ROW + 1) & (F.col("col") >= 1))
              .select("row", "col", block.alias("block"), "value"))
    # A year-county without any cell would have all seven rates null and be
    # dropped, so rows come from the value cells alone.
    rates = (values.join(years, "row").join(counties, "block").join(ages, "col", "left")
             .groupBy("year", "county").pivot("name", FERTILITY_AGE_COLUMNS)
             .agg(F.first(parse_number("value"))))
    means = []
    for idx, name in ((1, "mean_age_childbearing"), (2, "mean_age_first_childbearing")):
        s = f.filter(F.col("sheet_idx") == idx)
        hdr = (s.filter((F.col("row") == HEADER_ROW) & (F.col("col") >= 1))
               .select("col", roc_year_of(strip_whitespace("value")).alias("year")))
        cty = (s.filter((F.col("row") > HEADER_ROW) & (F.col("col") == 0))
               .select("row", clean_place("value").alias("county")))
        val = (s.filter((F.col("row") > HEADER_ROW) & (F.col("col") >= 1))
               .join(hdr, "col").join(cty, "row")
               .groupBy("year", "county").agg(F.first(parse_number("value")).alias(name)))
        means.append(val)
    out = (rates.filter(F.col("year") >= first_year)
           .na.drop(how="all", subset=FERTILITY_AGE_COLUMNS))
    if missing is not None:
        out = out.na.fill(missing, subset=FERTILITY_AGE_COLUMNS)
    for m in means:
        out = out.join(m, ["year", "county"], "left")
    return out.select("year", "county", *FERTILITY_AGE_COLUMNS,
                      "mean_age_childbearing", "mean_age_first_childbearing")


def quarterly_grid(cells: DataFrame, file: str, measure: str) -> DataFrame:
    """Melt a quarterly CSV grid (periods down, cities across) to long form.

    Cells reading ``---`` and absent cells give no row.
    """
    g = cells.filter(F.col("file") == file)
    cities = (g.filter((F.col("row") == 0) & (F.col("col") >= 1))
              .select("col", clean_place("value").alias("city")))
    periods = g.filter((F.col("row") >= 1) & (F.col("col") == 0)).select("row", F.col("value").alias("period"))
    year, season = parse_quarter(strip_whitespace("period"))
    vals = (g.filter((F.col("row") >= 1) & (F.col("col") >= 1) & (F.trim("value") != "---"))
            .join(cities, "col").join(periods, "row")
            .select(year.alias("year"), season.alias("season"), "city",
                    parse_number("value", missing=("---",)).alias(measure)))
    return vals.filter(F.col(measure).isNotNull())


def positional_change(df: DataFrame, measure: str, lag: int = 4) -> DataFrame:
    """Change of ``measure`` from the period ``lag`` places earlier in the list
    of periods observed in ``df`` (not the calendar), per city.

    The period list is tiny (one row per observed quarter), so it is numbered
    with a global window and broadcast back.
    """
    pos = F.broadcast(period_positions(df.select("year", "season"), ["year", "season"]))
    numbered = df.join(pos, ["year", "season"])
    earlier = numbered.select("city", (F.col("_pos") + lag).alias("_pos"),
                              F.col(measure).alias("_before"))
    return (numbered.join(earlier, ["city", "_pos"], "left")
            .withColumn(f"year_change_{measure}", round_half_even(F.col(measure) - F.col("_before"), 4))
            .drop("_pos", "_before"))


def calendar_change(df: DataFrame, measure: str) -> DataFrame:
    """Change of ``measure`` from the same quarter of the previous calendar year."""
    before = df.select("city", "season", (F.col("year") + 1).alias("year"), F.col(measure).alias("_before"))
    return (df.join(before, ["city", "year", "season"], "left")
            .withColumn(f"year_change_{measure}", round_half_even(F.col(measure) - F.col("_before"), 4))
            .drop("_before"))


def house_burden_table(cells: DataFrame, calendar: bool = False) -> DataFrame:
    """Price-to-income ratio and mortgage burden per quarter and city with yearly changes.

    By default the change compares with four observed periods back; with
    ``calendar=True`` it compares with the same quarter a year earlier.
    """
    change = calendar_change if calendar else positional_change
    pir = change(quarterly_grid(cells, PRICE_INCOME_FILE, "pir"), "pir")
    mbr = change(quarterly_grid(cells, MORTGAGE_BURDEN_FILE, "mbr"), "mbr")
    return (pir.join(mbr, ["year", "season", "city"])
            .select("year", "season", "city", "pir", "year_change_pir", "mbr", "year_change_mbr"))


def report_names(cells: DataFrame) -> DataFrame:
    """Distinct column-0 labels of region rows (note rows excluded)."""
    from civicpanel.sources.reports import region_file_names, region_labels
    return (region_labels(cells.join(region_file_names(cells), "file", "left_semi"))
            .filter(~F.col("is_note")).select(F.col("label").alias("raw_county")).distinct())
