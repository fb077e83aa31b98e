"""Training, scoring and evaluation of the price models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    raise_error,
    struct,
)

from tillworks.operators.browsing import union_with_label
from tillworks.operators.encoding import encode_known_value, encode
from tillworks.operators.grouping import drop_null_keys
from tillworks.operators.regression import LinearModel, error_metrics, fit_linear_models
from tillworks.plans.pricing.features import (
    ALL_FEATURES,
    LABELS,
    is_valid_purchase,
    with_date_parts,
)
from tillworks.session import create_local_dataframe
from tillworks.sources.releases import latest_release

EXAMPLE_AGE = 61


def model_name(features: Sequence[str]) -> str:
    """Build a model name from its features, e.g. ``gender_age_payment``."""
    return "_".join(feature.removesuffix("_method") for feature in features)


def fit_price_models(
    train_df: DataFrame, feature_sets: Sequence[Sequence[str]], target: str = "price"
) -> dict[str, LinearModel]:
    """Fit one model per feature set on the valid training rows and return the models keyed by name."""
    models = fit_linear_models(
        train_df.filter(is_valid_purchase()), feature_sets, target, LABELS
    )
    return {model_name(model.features): model for model in models}


def fit_price_model(
    train_df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> LinearModel:
    """Fit a price model for a single feature set on the valid training rows."""
    return fit_price_models(train_df, [features])[model_name(features)]


def score_with_saved_model(
    df: DataFrame, model_path: str, keep: Sequence[str], strict: bool = False
) -> DataFrame:
    """Score raw batch or streaming rows with a saved model, returning the ``keep`` columns and ``predicted_<target>``.

    Uses the model's saved label encoding. Unknown categories default to code 0, or raise an error if ``strict`` is set.
    """
    spark = df.sparkSession
    model = LinearModel.load(spark, model_path)
    release = latest_release(spark, model_path)
    input_df = with_date_parts(df.withColumn("_kept", struct(*keep)), model.features)
    if "codes" in release.tables:
        string_columns = [
            term.column
            for term in model.terms
            if not term.labels and (term.column, "string") in input_df.dtypes
        ]
        fallbacks = {
            name: raise_error(lit(f"unknown {name}")) if strict else lit(0)
            for name in string_columns
        }
        input_df = encode(input_df, release["codes"], string_columns)
        input_df = input_df.withColumns(
            {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
    return input_df.select(
        "_kept.*", model.prediction(strict).alias(f"predicted_{model.target}")
    )


def evaluate_models(test_df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one row per model with its train and test row counts and test metrics, computed in a single pass."""
    return (
        with_predictions(test_df, models)
        .agg(evaluation_metrics(models))
        .select(inline("models"))
    )


def evaluation_metrics(
    models: Mapping[str, LinearModel], with_coefficients: bool = False
) -> Column:
    """Build an aggregate over ``with_predictions`` output: a ``models`` array with one metrics struct per model."""
    features = list(
        dict.fromkeys(
            feature for model in models.values() for feature in model.features
        )
    )
    model_structs = []
    for name, model in models.items():
        metrics = error_metrics(target_column(model), f"predicted_{name}")
        model_struct = struct(
            lit(name).alias("model"),
            lit(model.training_rows).cast("long").alias("n_train"),
            count("*").alias("n_test"),
            *(_coefficient_columns(model, features) if with_coefficients else ()),
            *(metrics[metric].alias(metric) for metric in ("mae", "mse", "rmse", "r2")),
        )
        model_structs.append(model_struct)
    return array(*model_structs).alias("models")


def target_column(model: LinearModel) -> Column:
    """Return the model's target column, label-encoded if it is listed in ``LABELS``."""
    return (
        encode_known_value(model.target, LABELS[model.target])
        if model.target in LABELS
        else col(model.target)
    )


def with_predictions(
    purchases: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add a ``predicted_<name>`` column for each model."""
    return purchases.withColumns(
        {f"predicted_{name}": model.prediction() for name, model in models.items()}
    )


def error_metrics_by_group(
    purchases: DataFrame, key: str, model: LinearModel
) -> DataFrame:
    """Return the valid purchase count ``n`` and error metrics per group. A positive mean error is an underestimate."""
    scored = drop_null_keys(purchases.filter(is_valid_purchase()), [key]).withColumn(
        "predicted", model.prediction()
    )
    metrics = error_metrics("price", "predicted")
    aggregates = (
        metrics[metric].alias(metric) for metric in ("mean_error", "mae", "rmse")
    )
    return scored.groupBy(key).agg(count("*").alias("n"), *aggregates)


def example_predictions(
    spark: SparkSession, models: Mapping[str, LinearModel], age: int = EXAMPLE_AGE
) -> DataFrame:
    """Return each model's predictions for every gender and payment method at a fixed age, as a sanity check.

    Features that a model does not use are null. The prediction is null if the model requires additional features.
    """
    feature_grid = {**LABELS, "age": [age]}
    examples = {}
    for name, model in models.items():
        rows = product(
            *(
                feature_grid[feature] if feature in model.features else [None]
                for feature in ALL_FEATURES
            )
        )
        shoppers = create_local_dataframe(
            spark, rows, "gender string, age int, payment_method string"
        )
        prediction = (
            model.prediction()
            if set(model.features) <= set(feature_grid)
            else lit(None).cast("double")
        )
        examples[name] = shoppers.withColumn(f"predicted_{model.target}", prediction)
    return union_with_label(examples, "model")


def _coefficient_columns(model: LinearModel, features: Sequence[str]) -> list[Column]:
    coefficients = {
        f"coef_{model_name([feature])}": model.coefficients.get(feature)
        for feature in features
    }
    parameters = {"intercept": model.intercept, **coefficients}
    return [lit(value).cast("double").alias(name) for name, value in parameters.items()]
