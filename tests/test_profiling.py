"""Tests for summary statistics, histograms and density curves against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import LARGE_DATA_CONFIG, assert_rows, connect_duckdb, settings
from tillworks.operators import distributions, profiling
from tillworks.operators.correlation import correlations
from tillworks.plans.purchases import queries, sql
from tillworks.session import create_local_dataframe


def column(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def exact_density(values, grid_points):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = (
        np.exp(-0.5 * ((x - values) / bandwidth) ** 2).mean() for x in grid_points
    )
    return np.fromiter(kernel_means, float) / (bandwidth * math.sqrt(2 * math.pi))


@pytest.fixture(scope="module")
def purchases(data_dir):
    numeric_pdf = pd.read_parquet(f"{data_dir}/purchasehistory.parquet")[
        ["age", "quantity", "price"]
    ].astype(float)
    return numeric_pdf.assign(
        sales_amount=(numeric_pdf.quantity * numeric_pdf.price).round(2)
    )


def test_describe_interpolates_quartiles_and_skips_null_and_non_finite_values(spark):
    stats_df = profiling.describe(column(spark, [4, 1, None, 3, math.nan, 2, math.inf]))
    assert_rows(stats_df, [("x", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)])


def test_describe_handles_single_value_and_all_null_columns(spark):
    df = create_local_dataframe(
        spark, [(7, None, "text")], "`one value` int, none double, other string"
    )
    expected = [("one value", 1, 7.0, None, *[7.0] * 5), ("none", 0, *[None] * 7)]
    assert_rows(profiling.describe(df), expected)


def test_percentiles_are_exact_across_partitions_with_skewed_data(spark):
    values = np.concatenate(
        [np.random.default_rng(0).normal(1e9, 3, 2001), np.full(1000, 1e9)]
    )
    with settings(spark, LARGE_DATA_CONFIG):
        stats = profiling.describe(
            column(spark, values.tolist()), percents=(0, 10, 50, 99)
        ).first()
    assert stats.std == pytest.approx(values.std(ddof=1), rel=1e-6)
    assert stats[5:9] == pytest.approx(np.percentile(values, (0, 10, 50, 99)), abs=1e-6)


def test_column_info_handles_empty_table(spark):
    info_df = profiling.column_info(
        create_local_dataframe(spark, [], "name string, price decimal(12,2)")
    )
    assert_rows(
        info_df, [("name", 0, "string", 0, 0), ("price", 1, "decimal(12,2)", 0, 0)]
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(147, 3)), columns=["a", "b", "c"]).assign(
        constant=0.1, none=np.nan
    )
    pdf["b"] += pdf.a + 1e6
    pdf.loc[::3, "a"] = pdf.loc[::4, "c"] = np.nan
    pdf["constant_beside_a"] = np.where(pdf.a.isna(), 5.0, 0.1)
    corr_pdf = correlations(spark.createDataFrame(pdf).repartition(3)).toPandas()
    actual = corr_pdf.pivot(index="col_a", columns="col_b").reindex(pdf.columns)
    np.testing.assert_allclose(
        actual["corr"][pdf.columns].astype(float), pdf.corr(), atol=1e-9
    )
    np.testing.assert_array_equal(
        actual["n"][pdf.columns], pdf.notna().T.astype(int) @ pdf.notna()
    )


def test_histogram_counts_and_edges_match_numpy(spark):
    values = [tenths / 10 for tenths in range(33)] + [0.3] * 5
    bins_pdf = (
        distributions.histogram(column(spark, values), ["x"]).orderBy("bin").toPandas()
    )
    counts, edges = np.histogram(values, 32)
    np.testing.assert_array_equal(bins_pdf["count"], counts)
    np.testing.assert_array_equal([*bins_pdf.lo, bins_pdf.hi.iloc[-1]], edges)
    assert (bins_pdf.density * (bins_pdf.hi - bins_pdf.lo)).sum() == pytest.approx(1)


def test_constant_column_has_histogram_but_no_density_curve(spark):
    constant_df = column(spark, [3, 3, None])
    assert_rows(
        distributions.histogram(constant_df, ["x"], 2),
        [("x", 0, 2.5, 3.0, 0, 0.0), ("x", 1, 3.0, 3.5, 2, 2.0)],
    )
    assert_rows(distributions.density_curve(constant_df, ["x"]), [])
    assert_rows(distributions.histogram(column(spark, [None]), ["x"]), [])


@pytest.mark.parametrize(("cells", "error"), [(None, 1e-9), (32, 1e-3)])
def test_density_curve_is_accurate_with_extreme_outlier(spark, cells, error):
    values = np.append(np.random.default_rng(2).gamma(2, 10, 3000), 5000)
    curve = distributions.density_curve(
        column(spark, values.tolist()), ["x"], cells_per_bandwidth=cells
    ).toPandas()
    expected = exact_density(values, curve.x)
    assert sorted(curve.point) == list(range(200))
    np.testing.assert_allclose(curve.density, expected, atol=error * expected.max())


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir, purchases):
    curve = queries.approx_density_curve(spark, data_dir).orderBy("point").toPandas()
    prices = purchases.price.dropna().to_numpy()
    margin = 3 * prices.std(ddof=1) * len(prices) ** -0.2
    np.testing.assert_allclose(
        curve.x, np.linspace(prices.min() - margin, prices.max() + margin, 200)
    )
    expected = exact_density(prices, curve.x)
    np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, purchases):
    estimates = queries.approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for name, percent, n, value in estimates:
        values = purchases[name].dropna()
        assert n == len(values) and (values == value).any()
        assert (values < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (percent / 100 - 0.001) * n - 1


def test_approx_percentiles_are_null_for_all_null_column(spark):
    assert_rows(
        profiling.approx_percentiles(column(spark, [None]), ["x"], [50]),
        [("x", 50, 0, None)],
    )


def test_approx_distinct_customer_counts_are_within_tolerance(spark, data_dir):
    select_list = "dimension, value, count(*), count(DISTINCT customer_id)"
    statement = f"SELECT {select_list} FROM {sql.DIMENSION_VALUES} GROUP BY ALL"
    exact_counts = sorted(connect_duckdb(data_dir).sql(statement).fetchall())
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert (
        sorted(map(tuple, queries.approx_distinct_customers(spark, data_dir).collect()))
        == expected
    )
