"""Batch jobs that prepare, train and apply the price models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, array_contains, count, isnull

from tillworks.operators.correlation import correlations
from tillworks.operators.encoding import encode, fit_label_encoding
from tillworks.operators.regression import LinearModel, error_metrics, fit_linear_models
from tillworks.operators.splitting import train_test_split
from tillworks.plans.pricing.features import (
    ALL_FEATURES,
    SHOPPER_FEATURES,
    build_feature_table,
    is_valid_purchase,
    columns_to_encode,
    split_at_random,
    with_date_parts,
)
from tillworks.plans.pricing.models import (
    evaluation_metrics,
    example_predictions,
    fit_price_models,
    score_with_saved_model,
    with_predictions,
)
from tillworks.plans.purchases.reports import DIMENSIONS
from tillworks.session import run_concurrently, create_local_dataframe
from tillworks.sources.releases import Release, new_release, publish
from tillworks.sources.warehouse import Warehouse


def learn_purchase_codes(
    warehouse: Warehouse, output: str, table: str = "purchasehistory"
) -> Release:
    """Fit a label encoding on the categorical columns and publish it as ``codes`` for reuse on other tables."""
    return publish(
        output,
        {
            "codes": fit_label_encoding(
                warehouse.table(table, like="purchasehistory"), DIMENSIONS
            )
        },
    )


def correlate_purchases(
    warehouse: Warehouse,
    output: str,
    table: str = "purchasehistory",
    numeric_calendar: bool = False,
) -> Release:
    """Publish the ``correlations`` between all numeric and label-encoded purchase columns, and the ``codes`` used."""
    purchases_df = warehouse.table(table, like="purchasehistory")
    codes_df = fit_label_encoding(purchases_df, DIMENSIONS)
    correlations_df = correlations(
        build_feature_table(purchases_df, codes_df, numeric_calendar)
    )
    return publish(output, {"correlations": correlations_df, "codes": codes_df})


def train_price_models(
    warehouse: Warehouse,
    output: str,
    model_path: str,
    feature_sets: Sequence[Sequence[str]] = (SHOPPER_FEATURES, ALL_FEATURES),
    test_share: float = 0.2,
    seed: int = 0,
    table: str = "purchasehistory",
    target: str = "price",
) -> Release:
    """Fit one model per feature set on a shared random train/test split, and save each to ``<model_path>/<name>``.

    The features and target may be any columns, or the derived ``month`` and ``year``. String columns are
    label-encoded, and the encoding is saved with each model.
    Publishes ``models`` (coefficients and test metrics), ``test_rows`` (the test set with each model's
    predictions), ``examples`` (example predictions for spot checks) and ``unusable`` (invalid purchases).
    """
    spark = warehouse.spark
    input_cols = [*chain(*feature_sets), target]
    purchases_df = encoded_df = with_date_parts(
        warehouse.table(table, like="purchasehistory"), input_cols
    )
    artifacts = {}
    if categorical_cols := columns_to_encode(purchases_df, input_cols):
        artifacts["codes"] = fit_label_encoding(purchases_df, categorical_cols)
        encoded_df = encode(purchases_df, artifacts["codes"], categorical_cols)
    split_df = split_at_random(encoded_df, input_cols, test_share, seed)
    models = fit_price_models(split_df.filter("split = 'train'"), feature_sets, target)
    for name, model in models.items():
        model.save(spark, f"{model_path}/{name}", artifacts)

    with new_release(spark, output) as release:
        extra_tables = {
            "examples": example_predictions(spark, models),
            "unusable": purchases_df.filter(~is_valid_purchase(input_cols)),
        }
        test_df = split_df.filter("split = 'test'").drop("split")
        run_concurrently(
            spark,
            [
                partial(_write_predictions_and_metrics, release, test_df, models),
                partial(release.write_all, extra_tables),
            ],
        )
    return release


def train_purchase_model(
    warehouse: Warehouse,
    output: str,
    model_path: str,
    features: Sequence[str],
    target: str,
    test_share: float = 0.2,
    seed: int = 0,
    table: str = "purchasehistory",
) -> Release:
    """Fit a linear model that predicts any purchase column from any others, and save it with its label encoding.

    Publishes ``scored`` (encoded purchases with their ``split`` and the reloaded model's ``predicted`` value),
    ``errors`` (test set metrics) and ``unusable`` (purchases with a null feature or target).
    """
    spark = warehouse.spark
    input_cols = [*features, target]
    if not features or len(set(input_cols)) < len(input_cols):
        raise ValueError(
            "give at least one feature, and no column twice among the features and the target"
        )
    purchases_df = warehouse.table(table, like="purchasehistory")
    categorical_cols = [
        name
        for name, dtype in purchases_df.dtypes
        if dtype == "string" and name in (*DIMENSIONS, *input_cols)
    ]
    codes_df = fit_label_encoding(purchases_df, categorical_cols)
    dated_df = with_date_parts(purchases_df)
    has_null_input = array_contains(array(*map(isnull, input_cols)), True)
    split_df = train_test_split(
        dated_df.filter(~has_null_input).select(*purchases_df.columns), test_share, seed
    )

    train_df = encode(
        with_date_parts(split_df.filter("split = 'train'")),
        codes_df,
        [name for name in categorical_cols if name in input_cols],
    )
    (model,) = fit_linear_models(train_df, [features], target)
    model.save(spark, model_path, {"codes": codes_df})

    scored_df = score_with_saved_model(
        split_df, model_path, split_df.columns
    ).withColumnRenamed(f"predicted_{target}", "predicted")
    metric_exprs = (
        expr.alias(name) for name, expr in error_metrics(target, "predicted").items()
    )
    with new_release(spark, output) as release:
        release.write_all(
            {
                "scored": encode(
                    with_date_parts(scored_df), codes_df, categorical_cols
                ),
                "unusable": dated_df.filter(has_null_input),
            }
        )
        release.write(
            "errors",
            release["scored"]
            .filter("split = 'test'")
            .agg(count("*").alias("n_test"), *metric_exprs),
        )
    return release


def score_table(
    warehouse: Warehouse,
    output: str,
    model_path: str,
    table: str = "purchasehistory",
    keep: Sequence[str] | None = None,
    strict: bool = False,
) -> Release:
    """Add a saved model's ``predicted_<target>`` to every row of a table and publish the result as ``scored``.

    Only the model's feature columns are required. ``keep`` limits which other columns are passed through.
    Unseen categories fall back to the first known category, or fail the job if ``strict`` is set.
    """
    features = LinearModel.load(warehouse.spark, model_path).features
    passthrough_cols = (
        ["*"] if keep is None else list(dict.fromkeys([*keep, *features]))
    )
    input_df = with_date_parts(warehouse.read(table), features)
    return publish(
        output,
        {
            "scored": score_with_saved_model(
                input_df, model_path, passthrough_cols, strict
            )
        },
    )


def _write_predictions_and_metrics(
    release: Release, test: DataFrame, models: Mapping[str, LinearModel]
) -> None:
    """Write the test predictions and evaluation metrics, using an ``Observation`` to compute both in one pass."""
    scored_df = with_predictions(test, models)
    metrics_expr = evaluation_metrics(models, with_coefficients=True)
    observation = Observation()
    release.write("test_rows", scored_df.observe(observation, metrics_expr))
    schema = scored_df.agg(metrics_expr).schema["models"].dataType.elementType
    release.write(
        "models",
        create_local_dataframe(test.sparkSession, observation.get["models"], schema),
    )
