"""DuckDB reference queries for the property-register jobs."""

from opsanalytics.plans.property import CATEGORY_COLUMNS, NUMERIC_COLUMNS

SALE_DAY = "CAST(coalesce(try_strptime(trim(sale_date), '%B %d, %Y'), try_strptime(trim(sale_date), '%Y-%m-%d')) AS DATE)"
PRICE = "TRY_CAST(replace(replace(sale_price, '$', ''), ',', '') AS DOUBLE)"
IMPUTED = ("coalesce(property_address, (SELECT min(p2.property_address) FROM property_sales p2 "
           "WHERE p2.parcel_id = p.parcel_id))")


def _first_comma(a: str) -> tuple[str, str]:
    pos = f"strpos({a}, ',')"
    street = f"trim(CASE WHEN {pos} > 0 THEN substr({a}, 1, {pos} - 1) ELSE {a} END)"
    city = f"(CASE WHEN {pos} > 0 THEN trim(substr({a}, {pos} + 1)) END)"
    return street, city


def _from_right(a: str, n: int) -> str:
    parts = f"string_split({a}, ',')"
    return f"(CASE WHEN len({parts}) >= {n} THEN trim({parts}[len({parts}) - {n - 1}]) END)"


def _recode(c: str) -> str:
    return f"(CASE WHEN {c} IN ('Y', 'Yeses') THEN 'Yes' WHEN {c} IN ('N', 'Noo') THEN 'No' ELSE {c} END)"


STANDARDIZE_SALE_DATE = f"SELECT unique_id, sale_date, {SALE_DAY} AS sale_day FROM property_sales"

IMPUTE_PROPERTY_ADDRESS = f"""SELECT unique_id, parcel_id, property_address, {IMPUTED} AS imputed_address
FROM property_sales p"""

_street, _city = _first_comma("property_address")
SPLIT_PROPERTY_ADDRESS = f"""SELECT unique_id, property_address, {_street} AS property_street,
       {_city} AS property_city FROM property_sales"""

SPLIT_OWNER_ADDRESS = f"""SELECT unique_id, owner_address, {_from_right('owner_address', 3)} AS owner_street,
       {_from_right('owner_address', 2)} AS owner_city, {_from_right('owner_address', 1)} AS owner_state
FROM property_sales"""

VACANCY_FLAG_COUNTS = """SELECT sold_as_vacant, count(sold_as_vacant) AS counting FROM property_sales
GROUP BY sold_as_vacant"""

RECODE_SOLD_AS_VACANT = f"""SELECT unique_id, sold_as_vacant AS original, {_recode('sold_as_vacant')} AS recoded
FROM property_sales"""

PROPERTY_DUPLICATES = """SELECT unique_id, parcel_id, property_address, row_num, kept_id FROM (
  SELECT unique_id, parcel_id, property_address,
         CAST(row_number() OVER (PARTITION BY parcel_id, property_address ORDER BY unique_id) AS INTEGER) AS row_num,
         min(unique_id) OVER (PARTITION BY parcel_id, property_address) AS kept_id
  FROM property_sales)
WHERE row_num > 1"""

_istreet, _icity = _first_comma("imputed")
CLEAN_PROPERTY_SALES = f"""WITH c AS (
  SELECT unique_id, parcel_id, land_use, {IMPUTED} AS imputed, {SALE_DAY} AS sale_day, sale_price,
         legal_reference, {_recode('sold_as_vacant')} AS vacant, owner_name, owner_address
  FROM property_sales p),
kept AS (SELECT min(unique_id) AS unique_id FROM c GROUP BY parcel_id, imputed)
SELECT unique_id, parcel_id, land_use, imputed AS property_address, {_istreet} AS property_street,
       {_icity} AS property_city, sale_day AS sale_date, sale_price, legal_reference, vacant AS sold_as_vacant,
       owner_name, owner_address, {_from_right('owner_address', 3)} AS owner_street,
       {_from_right('owner_address', 2)} AS owner_city, {_from_right('owner_address', 1)} AS owner_state
FROM c WHERE unique_id IN (SELECT unique_id FROM kept)"""

# Column names and Spark type names of the register, in table order.
REGISTER_COLUMNS = [
    ("unique_id", "bigint"), ("parcel_id", "string"), ("land_use", "string"), ("property_address", "string"),
    ("sale_date", "string"), ("sale_price", "string"), ("legal_reference", "string"), ("sold_as_vacant", "string"),
    ("owner_name", "string"), ("owner_address", "string"), ("acreage", "double"), ("tax_district", "string"),
    ("land_value", "bigint"), ("building_value", "bigint"), ("total_value", "bigint"), ("year_built", "bigint"),
    ("bedrooms", "bigint"), ("full_bath", "bigint"), ("half_bath", "bigint"),
]

PROPERTY_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM property_sales"
    for i, (c, t) in enumerate(REGISTER_COLUMNS, start=1))

PROPERTY_CATEGORY_CODES = "WITH " + ",\n".join(
    f"{c}_codes AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY {c}) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} FROM property_sales WHERE {c} IS NOT NULL))" for c in CATEGORY_COLUMNS
) + "\nSELECT p.unique_id, " + ", ".join(
    f"coalesce({c}_codes.code, -1) AS {c}_code" for c in CATEGORY_COLUMNS
) + "\nFROM property_sales p " + " ".join(
    f"LEFT JOIN {c}_codes ON p.{c} = {c}_codes.v" for c in CATEGORY_COLUMNS)

_NUMERIC = ", ".join([f"{PRICE} AS price", *[f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS[1:]]])


def _matrix(source: str) -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({a}) FILTER (WHERE {both}) > 0 "
                f"AND var_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) END AS r FROM {source}")
    return "\nUNION ALL\n".join(parts)


PROPERTY_PEARSON_MATRIX = f"WITH n AS (SELECT {_NUMERIC} FROM property_sales)\n" + _matrix("n")

_RANKS = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
                   for c in NUMERIC_COLUMNS)
PROPERTY_SPEARMAN_MATRIX = (
    f"WITH n AS (SELECT {_NUMERIC} FROM property_sales),\n"
    f"complete AS (SELECT * FROM n WHERE {' AND '.join(f'{c} IS NOT NULL' for c in NUMERIC_COLUMNS)}),\n"
    f"ranked AS (SELECT {_RANKS} FROM complete)\n" + _matrix("ranked"))

PROPERTY_PRICE_FIT = f"""SELECT land_use, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y))
            WHEN var_pop(x) > 0 THEN 1.0 END AS r2
FROM (SELECT land_use, CAST(total_value AS DOUBLE) AS x, {PRICE} AS y FROM property_sales
      WHERE total_value IS NOT NULL)
WHERE y IS NOT NULL GROUP BY land_use"""
