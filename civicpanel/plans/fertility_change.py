"""Why fertility changes: other ages of the women, or other birth rates at the same age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.codes import age_in_year
from civicpanel.operators.joins import checked_broadcast
from civicpanel.plans import ingest
from civicpanel.plans.persons import MAX_COUNTY_ROWS

BANDS = range(len(ingest.FERTILITY_AGE_COLUMNS))
FIRST_AGE, BAND_YEARS = 15, 5


def fertility_change(simulation: DataFrame, demographic: DataFrame, cells: DataFrame) -> DataFrame:
    """General fertility per county and year, and its change split into an age and a rate effect.

    The general rate weighs each age band's published birth rate by the band's
    share of the women. The change from the year before is the sum of what
    moving shares did at mean rates and what moving rates did at mean shares.
    A figure is null if one of the seven rates that it needs is unknown.
    """
    band = F.floor((age_in_year("year", "birthday_date") - FIRST_AGE) / BAND_YEARS).cast("int")
    women = (simulation.filter("gender_cd = 2").select("coun_cd", "year", "person_sn", band.alias("band"))
             .filter(F.col("band").between(0, len(BANDS) - 1)).distinct()
             .groupBy("coun_cd", "year").agg(F.count("*").alias("women"),
                                             *[F.count_if(F.col("band") == b).alias(f"_n{b}") for b in BANDS]))
    names = checked_broadcast(demographic.select(F.col("county_id").alias("coun_cd"), "county").distinct(), MAX_COUNTY_ROWS)
    rates = ingest.fertility_table(cells, missing=None)
    years = (women.join(names, "coun_cd").join(checked_broadcast(rates, MAX_COUNTY_ROWS), ["year", "county"], "left")
             .select("year", "county", F.array(*[F.col(f"_n{b}") / F.col("women") for b in BANDS]).alias("s"),
                     F.array(*[F.col(c) for c in ingest.FERTILITY_AGE_COLUMNS]).alias("r")))
    before = years.select((F.col("year") + 1).alias("year"), "county", F.col("s").alias("s0"), F.col("r").alias("r0"))

    def total(term) -> Column:
        return sum(term(*[F.col(c)[b] for c in ("s", "r", "s0", "r0")]) for b in BANDS)

    return years.join(before, ["year", "county"]).select(
        "year", "county", total(lambda s, r, s0, r0: s * r).alias("general_rate"),
        (total(lambda s, r, s0, r0: s * r) - total(lambda s, r, s0, r0: s0 * r0)).alias("change"),
        total(lambda s, r, s0, r0: (s - s0) * (r + r0) / 2).alias("age_effect"),
        total(lambda s, r, s0, r0: (r - r0) * (s + s0) / 2).alias("rate_effect"))
