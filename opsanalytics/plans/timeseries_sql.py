"""DuckDB reference queries for the public-health time-series reports."""

from opsanalytics.plans.sqlparts import percent

PAIRS_CTE = """pairs AS (
  SELECT c.location, c.population, c.date, v.continent AS v_continent, v.new_vaccinations,
         v.people_fully_vaccinated
  FROM daily_cases c JOIN daily_vaccinations v ON c.location = v.location AND c.date = v.date)"""

LOCATION_INFECTION_SERIES = f"""SELECT location, date, total_cases, new_cases, total_deaths, population,
       round({percent('total_cases', 'population')}, 2) AS percent_of_population
FROM daily_cases WHERE location = 'Kakaka'"""

PEAK_INFECTION_RATE = f"""SELECT location, population, max(total_cases) AS infection_cases_sofar,
       round(max({percent('total_cases', 'population')}), 4) AS percent_infected
FROM daily_cases GROUP BY location, population"""

DEATHS_BY_COUNTRY = """SELECT location, max(TRY_CAST(total_deaths AS BIGINT)) AS total_death_so_far
FROM daily_cases WHERE continent IS NOT NULL GROUP BY location"""

DEATHS_BY_CONTINENT = """SELECT continent, CAST(sum(TRY_CAST(new_deaths AS BIGINT)) AS BIGINT) AS total_death_so_far
FROM daily_cases WHERE continent IS NOT NULL GROUP BY continent"""

DAILY_FATALITY_RATE = f"""SELECT date, new_cases, new_deaths, {percent('new_deaths', 'new_cases')} AS death_rate
FROM (SELECT date, CAST(sum(CAST(trunc(new_cases) AS BIGINT)) AS BIGINT) AS new_cases,
             CAST(sum(TRY_CAST(new_deaths AS BIGINT)) AS BIGINT) AS new_deaths
      FROM daily_cases WHERE continent IS NOT NULL GROUP BY date)"""

OVERALL_FATALITY_RATE = f"""SELECT total_cases, total_deaths, {percent('total_deaths', 'total_cases')} AS death_rate
FROM (SELECT CAST(sum(CAST(trunc(new_cases) AS BIGINT)) AS BIGINT) AS total_cases,
             CAST(sum(TRY_CAST(new_deaths AS BIGINT)) AS BIGINT) AS total_deaths
      FROM daily_cases WHERE continent IS NOT NULL)"""

INFECTION_BY_DATE = f"""SELECT location, population, date, max(total_cases) AS total_cases_so_far,
       max({percent('total_cases', 'population')}) AS percent_infection
FROM daily_cases WHERE continent IS NOT NULL GROUP BY location, population, date"""

VACCINATION_COVERAGE = f"""WITH {PAIRS_CTE}
SELECT location, population, fully_vaccinated, {percent('fully_vaccinated', 'population')} AS vaccination_rate
FROM (SELECT location, population, max(TRY_CAST(people_fully_vaccinated AS DOUBLE)) AS fully_vaccinated
      FROM pairs WHERE v_continent IS NOT NULL GROUP BY location, population)"""

LOCATION_COVERAGE_SERIES = f"""WITH {PAIRS_CTE}
SELECT date, people_fully_vaccinated, population,
       {percent('TRY_CAST(people_fully_vaccinated AS DOUBLE)', 'population')} AS coverage_rate
FROM pairs WHERE location = 'World' ORDER BY date DESC"""

REPORTED_VACCINATIONS = """SELECT date, location, new_vaccinations FROM daily_vaccinations
WHERE new_vaccinations IS NOT NULL AND continent IS NOT NULL"""

ROLLING_VACCINATION_RATE = f"""WITH {PAIRS_CTE},
kept AS (SELECT * FROM pairs WHERE v_continent IS NOT NULL AND new_vaccinations IS NOT NULL),
rolled AS (SELECT location, population, date, new_vaccinations,
                  sum(coalesce(TRY_CAST(new_vaccinations AS DOUBLE), 0))
                      OVER (PARTITION BY location ORDER BY date) AS rolling_vaccinations
           FROM kept)
SELECT *, {percent('rolling_vaccinations', 'population')} AS vaccinations_rate FROM rolled"""
