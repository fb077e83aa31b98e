"""Predefined queries for feature tables, price models and model evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import splitting
from tillworks.operators.browsing import decimals_as_doubles, union_with_label
from tillworks.operators.encoding import fit_label_encoding
from tillworks.plans.pricing import features, jobs, models
from tillworks.plans.pricing.features import ALL_FEATURES, SHOPPER_FEATURES
from tillworks.plans.purchases.reports import DIMENSIONS
from tillworks.session import run_concurrently
from tillworks.sources.scratch import scratch_path
from tillworks.sources.warehouse import ParquetWarehouse, load_table

TEST_SHARE, SEED = 0.2, 0
FIRST_TEST_YEAR = 2024

ENCODED_COLUMNS = (
    "gender",
    "age",
    "category",
    "quantity",
    "price",
    "payment_method",
    "shopping_mall",
    "month",
    "year",
)
FEATURES_BY_TARGET = {
    "price": ("category", "shopping_mall", "month"),
    "quantity": tuple(name for name in ENCODED_COLUMNS if name != "quantity"),
}


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a label encoding for gender, category, payment method and mall."""
    return jobs.learn_purchase_codes(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "codes")
    )["codes"]


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase feature table: encode categories, drop identifiers and extract month and year."""
    purchases = _load_purchases(spark, data_dir)
    return decimals_as_doubles(
        features.build_feature_table(
            purchases, fit_label_encoding(purchases, DIMENSIONS)
        )
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric and encoded purchase columns, for feature selection."""
    release = jobs.correlate_purchases(
        ParquetWarehouse(spark, data_dir), scratch_path(spark, "correlations")
    )
    return release["correlations"]


def train_test_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each purchase to ``train`` or ``test`` using a reproducible random split with an exact test fraction."""
    return decimals_as_doubles(
        splitting.train_test_split(_load_purchases(spark, data_dir), test_share, seed)
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split purchases by year and standardize the features of both splits using training set statistics."""
    scaled = features.standardize_features(
        features.split_by_year(_load_purchases(spark, data_dir), FIRST_TEST_YEAR),
        ALL_FEATURES,
    )
    return scaled.selectExpr(
        "invoice_no",
        "split",
        "gender AS z_gender",
        "age AS z_age",
        "payment_method AS z_payment",
    )


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both price models on a random split; return one row each with coefficients and test metrics."""
    output = scratch_path(spark, "training")
    model_path = scratch_path(spark, "models")
    warehouse = ParquetWarehouse(spark, data_dir)
    return jobs.train_price_models(
        warehouse, output, model_path, test_share=TEST_SHARE, seed=SEED
    )["models"]


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload price and quantity models with fitted label encodings; return their scored purchases."""
    warehouse = ParquetWarehouse(spark, data_dir)

    def train_and_score(target: str) -> DataFrame:
        paths = scratch_path(spark, "training"), scratch_path(spark, "model")
        release = jobs.train_purchase_model(
            warehouse, *paths, FEATURES_BY_TARGET[target], target, TEST_SHARE, SEED
        )
        return release["scored"].select(
            "invoice_no", *ENCODED_COLUMNS, "split", "predicted"
        )

    tables = run_concurrently(
        spark, [partial(train_and_score, target) for target in FEATURES_BY_TARGET]
    )
    return decimals_as_doubles(
        union_with_label(dict(zip(FEATURES_BY_TARGET, tables, strict=True)), "target")
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both price models on earlier purchases and return their error metrics on later ones."""
    split_df = features.split_by_year(_load_purchases(spark, data_dir), FIRST_TEST_YEAR)
    fitted_models = models.fit_price_models(
        split_df.filter("split = 'train'"), [SHOPPER_FEATURES, ALL_FEATURES]
    )
    return models.evaluate_models(split_df.filter("split = 'test'"), fitted_models)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted price of every valid purchase, with its train/test assignment."""
    split_df = features.split_at_random(
        _load_purchases(spark, data_dir), ALL_FEATURES, TEST_SHARE, SEED
    )
    model = models.fit_price_model(split_df.filter("split = 'train'"))
    return decimals_as_doubles(split_df).withColumn(
        "predicted_price", model.prediction()
    )


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a purchase price for each registered mall customer from gender and age."""
    purchases, customers = ParquetWarehouse(spark, data_dir).tables(
        "purchasehistory", "mall_customer"
    )
    prediction = models.fit_price_model(purchases, SHOPPER_FEATURES).prediction()
    return customers.select(
        "id", *SHOPPER_FEATURES, prediction.alias("predicted_price")
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a price model, then score every purchase using only the saved artifacts."""
    model_path = scratch_path(spark, "model")
    models.fit_price_model(_load_purchases(spark, data_dir)).save(spark, model_path)
    warehouse = ParquetWarehouse(spark, data_dir)
    output = scratch_path(spark, "scored")
    return jobs.score_table(warehouse, output, model_path, keep=["invoice_no"])[
        "scored"
    ]


def price_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's mean error, MAE and RMSE for each product category."""
    purchases = _load_purchases(spark, data_dir)
    return models.error_metrics_by_group(
        purchases, "category", models.fit_price_model(purchases)
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "purchasehistory")
