"""Tests for label encoding, train/test splitting, scaling, regression and the pricing jobs."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name, lit

from tests.support import (
    LARGE_DATA_CONFIG,
    MemoryWarehouse,
    assert_rows,
    create_business_table,
    executed_plan,
    settings,
    task_metrics,
)
from tillworks.operators import encoding, splitting
from tillworks.operators.regression import LinearModel, fit_linear_models
from tillworks.operators.scaling import compute_moments
from tillworks.plans.pricing import features, jobs, models, queries
from tillworks.plans.pricing.features import ALL_FEATURES, LABELS
from tillworks.session import create_local_dataframe
from tillworks.sources.warehouse import ParquetWarehouse


def design_matrix(pdf, feature_cols):
    columns = [
        pdf[name].map(LABELS[name].index) if name in LABELS else pdf[name]
        for name in feature_cols
    ]
    return np.column_stack([np.ones(len(pdf)), *columns])


@pytest.fixture
def planted(spark):
    """Return synthetic purchases with price = 5 + 3 * gender + 2 * age + 7 * payment, plus three invalid rows."""
    rows = [
        {
            "gender": gender,
            "age": age,
            "payment_method": payment,
            "price": Decimal(5 + 3 * g + 2 * age + 7 * p),
        }
        for g, gender in enumerate(LABELS["gender"])
        for p, payment in enumerate(LABELS["payment_method"])
        for age in range(20, 29)
    ]
    invalid_rows = [
        {**rows[0], "gender": "female"},
        {**rows[0], "price": None},
        {**rows[0], "payment_method": None},
    ]
    return create_business_table(
        spark,
        "purchasehistory",
        [{"invoice_no": "I", **row} for row in rows + invalid_rows],
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_label_encoding_uses_code_point_order_and_applies_to_new_data(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = ["", "B", "a", "a ", "Ａ", "\U0001f393"]
    train_df = create_local_dataframe(
        spark, [(value,) for value in [None, *values[::-1], "a"]], "x string"
    )
    new_df = create_local_dataframe(
        spark, [("a", 1), ("new", 2), (None, 3)], "x string, n int"
    )
    with settings(spark, LARGE_DATA_CONFIG):
        codes_df = encoding.fit_label_encoding(train_df, ["x"])
        encoded_df = encoding.encode(new_df, codes_df, ["x"])
        assert_rows(codes_df, [("x", value, code) for code, value in enumerate(values)])
        assert_rows(encoded_df, [(2, 1), (None, 2), (None, 3)])
        assert ("SortMergeJoin" in executed_plan(encoded_df)) == (broadcast_bytes == 0)


def test_numeric_calendar_adds_month_and_year_to_correlations(
    spark, small_data_dir, output
):
    release = jobs.correlate_purchases(
        ParquetWarehouse(spark, small_data_dir), output, numeric_calendar=True
    )
    assert release["correlations"].count() == 81


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [(11, 0.2, 3), (15, 0.2, 3), (100, 0.07, 7), (5, 0, 0), (5, 1, 5), (0, 0.2, 0)],
)
def test_holdout_size_is_exact_and_rounded_up(spark, rows, share, held_out):
    split_df = splitting.train_test_split(spark.range(rows), share)
    assert sorted(row.id for row in split_df.collect()) == list(range(rows))
    assert split_df.where("split = 'test'").count() == held_out


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 15000 AS id")
    baseline_df = splitting.train_test_split(df.coalesce(1))
    assert_rows(
        splitting.train_test_split(df.repartition(7).sortWithinPartitions(desc("id"))),
        baseline_df,
    )
    assert splitting.train_test_split(df, seed=1).exceptAll(baseline_df).count() > 1000


def test_duplicate_rows_are_split_proportionally_across_multiple_tasks(spark):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    split_df = splitting.train_test_split(df)
    duplicates_df = split_df.where("id IS NULL")
    assert (
        split_df.count(),
        split_df.where("split = 'test'").count(),
        duplicates_df.count(),
    ) == (150_000, 30_000, 50_000)
    assert duplicates_df.where("split = 'test'").count() == pytest.approx(
        10_000, abs=5 * math.sqrt(50_000 * 0.16)
    )
    assert duplicates_df.select(input_file_name()).distinct().count() > 2


def test_split_task_memory_does_not_grow_with_input_size(spark):
    def measure_peak_memory(rows_per_core):
        df = spark.range(
            rows_per_core * spark.sparkContext.defaultParallelism, numPartitions=1
        )
        tasks = task_metrics(spark, lambda: splitting.train_test_split(df))
        return max(task.peakExecutionMemory() for task in tasks)

    assert measure_peak_memory(500_000) < 1.2 * measure_peak_memory(250_000)


def test_scaling_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = spark.range(196, numPartitions=4).selectExpr(
        "id % 4 + 1 AS x", "1 AS constant"
    )
    moments = compute_moments(df, ["x", "constant"])
    assert moments.scale("x").deviation == pytest.approx(1.118034)
    assert (moments.scale("constant").mean, moments.scale("constant").deviation) == (
        1,
        1,
    )


def test_regression_recovers_known_coefficients(planted):
    model = models.fit_price_model(planted)
    assert model.training_rows == 54
    assert model.intercept == pytest.approx(5)
    assert model.coefficients == pytest.approx(
        {"gender": 3, "age": 2, "payment_method": 7}
    )


def test_regression_handles_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id AS twice", "0.1D AS constant", "4 + 3 * id AS y"
    )
    (model,) = fit_linear_models(df, [["a", "twice", "constant"]], "y")
    assert df.agg(F.max(F.abs(model.prediction() - col("y")))).first()[0] < 1e-9


def test_saved_model_scores_without_training_data(spark, planted, tmp_path, output):
    model = models.fit_price_model(planted)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model

    rows = [("Male", 61, "Debit Card"), (None, 61, "Voucher"), ("Male", None, "Cash")]
    shoppers_df = create_local_dataframe(
        spark, rows, "gender string, age int, payment_method string"
    )
    warehouse = MemoryWarehouse(spark, {"new": shoppers_df})
    scored_df = jobs.score_table(warehouse, output, str(tmp_path / "model"), "new")[
        "scored"
    ]
    assert_rows(
        scored_df,
        [(*row, price) for row, price in zip(rows, [144.0, 127.0, None], strict=True)],
    )
    with pytest.raises(PySparkException, match="unknown gender"):
        jobs.score_table(warehouse, output, str(tmp_path / "model"), "new", strict=True)


def test_training_publishes_all_outputs(spark, planted, tmp_path, output):
    release = jobs.train_price_models(
        MemoryWarehouse(spark, {"purchasehistory": planted}), output, str(tmp_path)
    )
    metrics = release["models"].where("model = 'gender_age_payment'").first()
    assert (metrics.n_train, metrics.n_test, metrics.mae, metrics.r2) == (
        43,
        11,
        pytest.approx(0, abs=1e-9),
        pytest.approx(1),
    )
    assert release["models"].where("model = 'gender_age'").first().coef_payment is None
    assert (release["unusable"].count(), release["test_rows"].count()) == (3, 11)
    examples_df = release["examples"].where(
        "gender = 'Male' AND model = 'gender_age_payment'"
    )
    assert_rows(
        examples_df.select("age", "predicted_price"),
        [(61, 130.0), (61, 137.0), (61, 144.0)],
    )
    assert release["examples"].where("model = 'gender_age'").count() == 2
    assert LinearModel.load(spark, str(tmp_path / "gender_age")).features == [
        "gender",
        "age",
    ]


@pytest.mark.parametrize(
    ("day", "sizes"), [("1/1/2024", (0, 54)), ("31/12/2023", (54, 0))]
)
def test_metrics_are_null_for_empty_train_or_test_set(planted, day, sizes):
    split_df = features.split_by_year(
        planted.withColumn("invoice_date", lit(day)), 2024
    )
    fitted_models = models.fit_price_models(
        split_df.where("split = 'train'"), [ALL_FEATURES]
    )
    metrics_df = models.evaluate_models(split_df.where("split = 'test'"), fitted_models)
    assert_rows(metrics_df, [("gender_age_payment", *sizes, None, None, None, None)])


def test_standardized_features_are_null_for_empty_train_set(planted):
    split_df = features.split_by_year(
        planted.withColumn("invoice_date", lit("1/1/2024")), 2024
    )
    assert_rows(
        features.standardize_features(split_df, ALL_FEATURES)
        .select(*ALL_FEATURES)
        .distinct(),
        [(None, None, None)],
    )


def test_trained_models_match_numpy_least_squares_on_same_split(spark, data_dir):
    pdf = queries.actual_vs_predicted(spark, data_dir).toPandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(pdf) / 5)
    expected = []
    for feature_cols in (features.SHOPPER_FEATURES, ALL_FEATURES):
        weights = np.linalg.lstsq(
            design_matrix(train_pdf, feature_cols), train_pdf.price
        )[0]
        residuals = test_pdf.price - design_matrix(test_pdf, feature_cols) @ weights
        mse = float((residuals**2).mean())
        metrics = [
            float(residuals.abs().mean()),
            mse,
            math.sqrt(mse),
            1 - mse / float(test_pdf.price.var(ddof=0)),
        ]
        expected.append(
            (
                models.model_name(feature_cols),
                len(train_pdf),
                len(test_pdf),
                *[*weights.tolist(), None][:4],
                *metrics,
            )
        )
    np.testing.assert_allclose(
        pdf.predicted_price, design_matrix(pdf, ALL_FEATURES) @ weights
    )
    assert_rows(queries.train_price_model(spark, data_dir), expected)


def test_purchase_split_preserves_all_rows_and_is_unbiased(spark, data_dir):
    split_df = queries.train_test_split(spark, data_dir)
    source_df = spark.read.parquet(f"{data_dir}/purchasehistory.parquet")
    assert_rows(
        split_df.drop("split"),
        source_df.withColumn("price", col("price").cast("double")),
    )
    split_pdf = split_df.toPandas().assign(held_out=lambda pdf: pdf.split == "test")
    assert split_pdf.held_out.sum() == math.ceil(len(split_pdf) / 5)
    for key in ("gender", "category", "shopping_mall"):
        group_stats = (
            split_pdf.groupby(key).held_out.agg(["mean", "size"]).query("size >= 1000")
        )
        assert (
            (group_stats["mean"] - 0.2).abs() < 5 * np.sqrt(0.16 / group_stats["size"])
        ).all()
