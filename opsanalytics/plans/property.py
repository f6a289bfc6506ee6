"""Property-sales register: cleaning, de-duplication, profiling and price analysis.

The cleaning steps run in the register's documented order (sale date,
address imputation, address splits, vacancy recode, de-duplication) as one
plan; the result is written as a new table, never over the one being read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from opsanalytics.functions.dates import parse_iso_or_month_name
from opsanalytics.functions.text import part_from_right, price_number, split_first
from opsanalytics.operators.ranking import encode_categories, number_within_groups
from opsanalytics.operators.relational import deduplicate, impute_from_peers, profile_columns, recode_values, value_counts
from opsanalytics.operators.stats import linear_fit, pearson_matrix, spearman_matrix
from opsanalytics.session import run_folder
from opsanalytics.sources.tables import Tables, write_table

# Sold-as-vacant spellings and their normal form; every other value is kept.
VACANCY_RECODE = {"Y": "Yes", "Yeses": "Yes", "N": "No", "Noo": "No"}
# Numeric columns compared by the correlation reports, in report order.
NUMERIC_COLUMNS = ["price", "acreage", "land_value", "building_value", "total_value", "year_built", "bedrooms",
                   "full_bath", "half_bath"]
CATEGORY_COLUMNS = ["land_use", "tax_district", "sold_as_vacant"]


def standardize_sale_date(sales: DataFrame) -> DataFrame:
    return sales.select("unique_id", "sale_date", parse_iso_or_month_name("sale_date").alias("sale_day"))


def impute_property_address(sales: DataFrame) -> DataFrame:
    """Fill a missing address with the smallest address among sales of the same parcel."""
    return (impute_from_peers(sales, "parcel_id", "property_address", "imputed_address")
            .select("unique_id", "parcel_id", "property_address", "imputed_address"))


def split_property_address(sales: DataFrame, col: str = "property_address") -> DataFrame:
    street, city = split_first(col)
    return sales.select("unique_id", col, street.alias("property_street"), city.alias("property_city"))


def owner_address_parts(col: str = "owner_address") -> dict[str, F.Column]:
    return {"owner_street": part_from_right(col, 3), "owner_city": part_from_right(col, 2),
            "owner_state": part_from_right(col, 1)}


def split_owner_address(sales: DataFrame) -> DataFrame:
    return sales.select("unique_id", "owner_address",
                        *[c.alias(n) for n, c in owner_address_parts().items()])


def vacancy_flag_counts(sales: DataFrame) -> DataFrame:
    return value_counts(sales, "sold_as_vacant", "counting")


def recode_sold_as_vacant(sales: DataFrame) -> DataFrame:
    return sales.select("unique_id", F.col("sold_as_vacant").alias("original"),
                        recode_values("sold_as_vacant", VACANCY_RECODE).alias("recoded"))


def property_duplicates(sales: DataFrame, address: str = "property_address") -> DataFrame:
    """Sales that de-duplication by parcel and address would delete, with the kept id.

    Groups are (parcel_id, address) with NULL addresses together; rows are
    numbered by unique_id with a distributed ranking (a parcel with a large
    share of all sales is split across tasks) and every row after the first
    is listed with the group's first id.
    """
    base = sales.select("unique_id", "parcel_id", F.col(address).alias("property_address"))
    return number_within_groups(base, ["parcel_id", "property_address"], "unique_id", first="kept_id").where("row_num > 1")


def clean_property_sales(sales: DataFrame) -> DataFrame:
    """The register cleaned in order and reduced to one sale per parcel and address.

    The survivor of each (parcel_id, imputed address) group is the lowest
    unique_id.  Every task keeps only its first row per group before the
    shuffle, so a parcel with many sales is never sorted whole.
    """
    street, city = split_first("property_address")
    cleaned = (impute_from_peers(sales, "parcel_id", "property_address")
               .withColumns({"sale_date": parse_iso_or_month_name("sale_date"),
                             "property_street": street, "property_city": city, **owner_address_parts(),
                             "sold_as_vacant": recode_values("sold_as_vacant", VACANCY_RECODE)}))
    return (deduplicate(cleaned, ["parcel_id", "property_address"], ["unique_id"])
            .select("unique_id", "parcel_id", "land_use", "property_address", "property_street", "property_city",
                    "sale_date", "sale_price", "legal_reference", "sold_as_vacant", "owner_name", "owner_address",
                    "owner_street", "owner_city", "owner_state"))


def property_column_profile(sales: DataFrame) -> DataFrame:
    return profile_columns(sales)


def property_category_codes(sales: DataFrame) -> DataFrame:
    coded = encode_categories(sales.select("unique_id", *CATEGORY_COLUMNS), CATEGORY_COLUMNS)
    return coded.select("unique_id", *[F.col(c + "_code").cast("int").alias(c + "_code") for c in CATEGORY_COLUMNS])


def with_price(sales: DataFrame) -> DataFrame:
    """Add ``price``: the sale price text read as a number, '$' and ',' removed."""
    return sales.withColumn("price", price_number("sale_price"))


def property_pearson_matrix(sales: DataFrame) -> DataFrame:
    return pearson_matrix(with_price(sales), NUMERIC_COLUMNS)


def property_spearman_matrix(sales: DataFrame) -> DataFrame:
    return spearman_matrix(with_price(sales), NUMERIC_COLUMNS)


def property_price_fit(sales: DataFrame) -> DataFrame:
    return linear_fit(with_price(sales), "total_value", "price", ["land_use"])


# ----------------------------------------------------------------- price model

MODEL_NUMERIC = ["acreage", "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath",
                 "half_bath", "sale_year"]


def price_features(sales: DataFrame) -> DataFrame:
    """Assessed sales with the model's inputs and the log-price label (NULL when unreadable)."""
    price = price_number("sale_price")
    return (sales.where(F.col("total_value").isNotNull())
            .withColumn("sale_year", F.year(parse_iso_or_month_name("sale_date")))
            .withColumn("label", F.when(price > 0, F.log(price)))
            .select("unique_id", "land_use", *[F.col(c).cast("double").alias(c) for c in MODEL_NUMERIC], "label"))


def fit_price_model(training: DataFrame, seed: int = 7):
    """Gradient-boosted trees on log price; missing numeric inputs pass through as NaN-free zeros."""
    indexer = StringIndexer(inputCol="land_use", outputCol="land_use_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["land_use_idx"], outputCols=["land_use_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{c}_f" for c in MODEL_NUMERIC], "land_use_vec"],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=25, maxDepth=5, stepSize=0.2, seed=seed)
    return Pipeline(stages=[indexer, onehot, assembler, gbt]).fit(_fill_features(training))


def _fill_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_f": F.coalesce(F.col(c), F.lit(-1.0)) for c in MODEL_NUMERIC})


def property_price_model(sales: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted sale price for every assessed sale, trained on ids not divisible by ``holdout_mod``."""
    feats = price_features(sales)
    training = feats.where((F.col("unique_id") % holdout_mod != 0) & F.col("label").isNotNull())
    model = fit_price_model(training)
    scored = model.transform(_fill_features(feats))
    return scored.select("unique_id", F.exp("prediction").alias("predicted_price"))


# ---------------------------------------------------------------------- jobs

def _sales(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).property_sales


def clean_property_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned register to a new table and return it."""
    return write_table(clean_property_sales(_sales(spark, base)), run_folder(spark, "property_sales_clean"))


def standardize_sale_date_job(spark, base):
    return standardize_sale_date(_sales(spark, base))


def impute_property_address_job(spark, base):
    return impute_property_address(_sales(spark, base))


def split_property_address_job(spark, base):
    return split_property_address(_sales(spark, base))


def split_owner_address_job(spark, base):
    return split_owner_address(_sales(spark, base))


def vacancy_flag_counts_job(spark, base):
    return vacancy_flag_counts(_sales(spark, base))


def recode_sold_as_vacant_job(spark, base):
    return recode_sold_as_vacant(_sales(spark, base))


def property_duplicates_job(spark, base):
    return property_duplicates(_sales(spark, base))


def property_column_profile_job(spark, base):
    return property_column_profile(_sales(spark, base))


def property_category_codes_job(spark, base):
    return property_category_codes(_sales(spark, base))


def property_pearson_matrix_job(spark, base):
    return property_pearson_matrix(_sales(spark, base))


def property_spearman_matrix_job(spark, base):
    return property_spearman_matrix(_sales(spark, base))


def property_price_fit_job(spark, base):
    return property_price_fit(_sales(spark, base))


def property_price_model_job(spark, base):
    return property_price_model(_sales(spark, base))
