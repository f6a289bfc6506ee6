"""Public-health time-series reports: infection, death and vaccination rates.

"Countries" are rows whose continent is set; aggregate areas (World and
continent totals) carry a NULL continent and are excluded where noted.
Counts exported as text are read as numbers with non-numeric text ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from opsanalytics.functions.text import percent_of, to_number, to_whole_number
from opsanalytics.session import run_folder
from opsanalytics.sources.catalog import publish_view, stage_table
from opsanalytics.sources.tables import Tables


# Declared layout of the staged rolling-vaccination table.
ROLLING_VACCINATION_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("population", T.DoubleType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("new_vaccinations", T.StringType()),
    T.StructField("rolling_vaccinations", T.DoubleType()), T.StructField("vaccinations_rate", T.DoubleType()),
])


def _countries(df: DataFrame) -> DataFrame:
    return df.where(F.col("continent").isNotNull())


def location_infection_series(cases: DataFrame, location: str) -> DataFrame:
    """Daily counts for one area and cases as a percentage of population (2 decimals)."""
    return cases.where(F.col("location") == F.lit(location)).select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population",
        percent_of("total_cases", "population", 2).alias("percent_of_population"))


def peak_infection_rate(cases: DataFrame) -> DataFrame:
    """Highest case count and share infected (4 decimals) per area and population."""
    return cases.groupBy("location", "population").agg(
        F.max("total_cases").alias("infection_cases_sofar"),
        F.round(F.max(percent_of("total_cases", "population")), 4).alias("percent_infected"))


def deaths_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative deaths per country, compared as whole numbers."""
    return _countries(cases).groupBy("location").agg(
        F.max(to_whole_number("total_deaths")).alias("total_death_so_far"))


def deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Sum of new deaths per continent."""
    return _countries(cases).groupBy("continent").agg(
        F.sum(to_whole_number("new_deaths")).alias("total_death_so_far"))


def _case_death_sums():
    return (F.sum(F.col("new_cases").cast("bigint")), F.sum(to_whole_number("new_deaths")))


def daily_fatality_rate(cases: DataFrame) -> DataFrame:
    """New cases, new deaths and deaths as a percentage of cases, per day over countries."""
    new_cases, new_deaths = _case_death_sums()
    return (_countries(cases).groupBy("date")
            .agg(new_cases.alias("new_cases"), new_deaths.alias("new_deaths"))
            .withColumn("death_rate", percent_of("new_deaths", "new_cases")))


def overall_fatality_rate(cases: DataFrame) -> DataFrame:
    """Total cases, deaths and their percentage over all countries and days, as one row."""
    total_cases, total_deaths = _case_death_sums()
    return (_countries(cases).agg(total_cases.alias("total_cases"), total_deaths.alias("total_deaths"))
            .withColumn("death_rate", percent_of("total_deaths", "total_cases")))


def infection_by_date(cases: DataFrame) -> DataFrame:
    """Cases so far and unrounded share infected per country, population and date."""
    return _countries(cases).groupBy("location", "population", "date").agg(
        F.max("total_cases").alias("total_cases_so_far"),
        F.max(percent_of("total_cases", "population")).alias("percent_infection"))


def cases_with_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Pairs of case and vaccination rows on equal location and date (repeats multiply)."""
    c = cases.select("location", "date", "population")
    v = vaccinations.select("location", "date", F.col("continent").alias("v_continent"), "new_vaccinations",
                            "people_fully_vaccinated")
    return c.join(v, ["location", "date"], "inner")


def vaccination_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Highest fully vaccinated count and its share of population per country."""
    pairs = cases_with_vaccinations(cases, vaccinations).where(F.col("v_continent").isNotNull())
    return (pairs.groupBy("location", "population")
            .agg(F.max(to_number("people_fully_vaccinated")).alias("fully_vaccinated"))
            .withColumn("vaccination_rate", percent_of("fully_vaccinated", "population")))


def location_coverage_series(cases: DataFrame, vaccinations: DataFrame, location: str) -> DataFrame:
    """Daily fully vaccinated count and coverage for one area, newest day first."""
    pairs = cases_with_vaccinations(cases.where(F.col("location") == F.lit(location)),
                                    vaccinations.where(F.col("location") == F.lit(location)))
    return (pairs.select("date", "people_fully_vaccinated", "population",
                         percent_of(to_number("people_fully_vaccinated"), "population").alias("coverage_rate"))
            .orderBy(F.col("date").desc()))


def reported_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Country-days that report new vaccinations (empty text counts as reported)."""
    return (_countries(vaccinations).where(F.col("new_vaccinations").isNotNull())
            .select("date", "location", "new_vaccinations"))


def rolling_vaccination_rate(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running doses and share of population per country, on reporting days only.

    The running sum uses a RANGE frame, so pairs on one date share a total.
    Non-numeric text adds nothing.
    """
    pairs = (cases_with_vaccinations(cases, vaccinations)
             .where(F.col("v_continent").isNotNull() & F.col("new_vaccinations").isNotNull()))
    w = (Window.partitionBy("location").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    doses = F.coalesce(to_number("new_vaccinations"), F.lit(0.0))
    return (pairs.select("location", "population", "date", "new_vaccinations",
                         F.sum(doses).over(w).alias("rolling_vaccinations"))
            .withColumn("vaccinations_rate", percent_of("rolling_vaccinations", "population")))


# ---------------------------------------------------------------------- jobs

def location_infection_series_job(spark: SparkSession, base: str) -> DataFrame:
    return location_infection_series(Tables(spark, base).daily_cases, "Kakaka")


def peak_infection_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return peak_infection_rate(Tables(spark, base).daily_cases)


def deaths_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return deaths_by_country(Tables(spark, base).daily_cases)


def deaths_by_continent_job(spark: SparkSession, base: str) -> DataFrame:
    return deaths_by_continent(Tables(spark, base).daily_cases)


def daily_fatality_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_fatality_rate(Tables(spark, base).daily_cases)


def overall_fatality_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return overall_fatality_rate(Tables(spark, base).daily_cases)


def infection_by_date_job(spark: SparkSession, base: str) -> DataFrame:
    return infection_by_date(Tables(spark, base).daily_cases)


def vaccination_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vaccination_coverage(t.daily_cases, t.daily_vaccinations)


def location_coverage_series_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return location_coverage_series(t.daily_cases, t.daily_vaccinations, "World")


def reported_vaccinations_job(spark: SparkSession, base: str) -> DataFrame:
    return reported_vaccinations(Tables(spark, base).daily_vaccinations)


def rolling_vaccination_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the rate-less series as a view, stage the full result as a typed table, return it."""
    t = Tables(spark, base)
    result = rolling_vaccination_rate(t.daily_cases, t.daily_vaccinations)
    publish_view(result.drop("vaccinations_rate"), "rolling_vaccinations")
    return stage_table(result, "rolling_vaccination_rate", run_folder(spark, "rolling_vaccination_rate"),
                       ROLLING_VACCINATION_SCHEMA)
