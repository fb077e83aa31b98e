"""DuckDB SQL equivalents of the pricing queries, each named after its query function."""

from tillworks.plans.purchases.sql import DATED_PURCHASES, DIMENSION_VALUES

LABEL_ENCODE = f"""
    SELECT dimension AS column_name, value,
           (row_number() OVER (PARTITION BY dimension ORDER BY value) - 1)::INT AS code
    FROM {DIMENSION_VALUES} GROUP BY dimension, value"""

_LABEL_CODE_TEMPLATE = "CASE WHEN {0} IS NOT NULL THEN (dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)::INT END AS {0}"

PURCHASE_FEATURES = f"""
    SELECT {_LABEL_CODE_TEMPLATE.format("gender")}, age, {_LABEL_CODE_TEMPLATE.format("category")}, quantity, price::DOUBLE AS price,
           {_LABEL_CODE_TEMPLATE.format("payment_method")}, {_LABEL_CODE_TEMPLATE.format("shopping_mall")},
           string_split(invoice_date, '/')[2] AS month, string_split(invoice_date, '/')[3] AS year
    FROM purchasehistory"""

CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED (
        SELECT * FROM (SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (month, year))::DOUBLE
                       FROM ({PURCHASE_FEATURES}))
        UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line)))))
    SELECT a.name AS col_a, b.name AS col_b, count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'NaN') AS corr
    FROM cells a JOIN cells b USING (line) GROUP BY 1, 2"""

# Purchases with the feature encoding used for scoring and a flag for rows that are valid for training.
_ENCODED_PURCHASES = f"""(
    SELECT *, price::DOUBLE AS y, coalesce(gender = 'Male', false)::INT AS g,
           CASE payment_method WHEN 'Credit Card' THEN 1 WHEN 'Debit Card' THEN 2 ELSE 0 END AS p,
           age IS NOT NULL AND price IS NOT NULL AND gender IN ('Female', 'Male')
               AND payment_method IN ('Cash', 'Credit Card', 'Debit Card') AS usable,
           CASE WHEN year(invoice_day) < 2024 THEN 'train' WHEN year(invoice_day) >= 2024 THEN 'test' END AS split
    FROM {DATED_PURCHASES})"""

# Fit both linear models on the rows matching a condition, using Cramer's rule on the covariances. The
# two-feature model reuses the three-feature formula, giving the payment code unit variance and zero covariances.
_MODEL_FIT_TEMPLATE = """(
    WITH moments AS (
        SELECT count(*) AS n_train, avg(g) AS mg, avg(age) AS ma, avg(p) AS mp, avg(y) AS my,
               var_pop(g) AS gg, var_pop(age) AS aa, var_pop(p) AS pp,
               covar_pop(g, age) AS ga, covar_pop(g, p) AS gp, covar_pop(age, p) AS ap,
               covar_pop(g, y) AS gy, covar_pop(age, y) AS ay, covar_pop(p, y) AS py
        FROM {coded} WHERE {condition}),
    variants AS (
        SELECT 'gender_age_payment' AS model, * FROM moments
        UNION ALL SELECT 'gender_age', * REPLACE (1 AS pp, 0 AS gp, 0 AS ap, 0 AS py) FROM moments)
    SELECT model, n_train,
           gg * (aa * pp - ap * ap) - ga * (ga * pp - ap * gp) + gp * (ga * ap - aa * gp) AS det,
           (gy * (aa * pp - ap * ap) - ga * (ay * pp - ap * py) + gp * (ay * ap - aa * py)) / det AS wg,
           (gg * (ay * pp - ap * py) - gy * (ga * pp - ap * gp) + gp * (ga * py - ay * gp)) / det AS wa,
           (gg * (aa * py - ay * ap) - ga * (ga * py - ay * gp) + gy * (ga * ap - aa * gp)) / det AS wp,
           my - wg * mg - wa * ma - wp * mp AS w0
    FROM variants)"""

_FITTED_ON_ALL = _MODEL_FIT_TEMPLATE.format(
    coded=_ENCODED_PURCHASES, condition="usable"
)
_FITTED_ON_TRAIN = _MODEL_FIT_TEMPLATE.format(
    coded=_ENCODED_PURCHASES, condition="usable AND split = 'train'"
)

SCORED_PURCHASES = f"""(
    SELECT *, w0 + wg * g + wa * age + wp * p AS predicted_price
    FROM {_ENCODED_PURCHASES} JOIN {_FITTED_ON_ALL} ON model = 'gender_age_payment')"""

_Z_SCORE_TEMPLATE = """({0} - avg({0}) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1)"""

STANDARDIZE = f"""
    SELECT invoice_no, split, {_Z_SCORE_TEMPLATE.format("g")} AS z_gender, {_Z_SCORE_TEMPLATE.format("age")} AS z_age,
           {_Z_SCORE_TEMPLATE.format("p")} AS z_payment
    FROM {_ENCODED_PURCHASES} WHERE usable AND split IS NOT NULL"""

EVALUATE_MODEL = f"""
    SELECT model, n_train, count(y) AS n_test, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
           sqrt(avg(miss * miss)) AS rmse, 1 - avg(miss * miss) / nullif(var_pop(y), 0) AS r2
    FROM (SELECT *, y - (w0 + wg * g + wa * age + wp * p) AS miss
          FROM {_FITTED_ON_TRAIN} LEFT JOIN {_ENCODED_PURCHASES} ON usable AND split = 'test')
    GROUP BY model, n_train"""

PREDICT_PRICE = f"""
    SELECT id, gender, age, w0 + wg * coalesce(gender = 'Male', false)::INT + wa * age AS predicted_price
    FROM mall_customer JOIN {_FITTED_ON_ALL} ON model = 'gender_age'"""

SCORE_SAVED_MODEL = f"SELECT invoice_no, gender, age, payment_method, predicted_price FROM {SCORED_PURCHASES}"

PRICE_ERROR_BY_CATEGORY = f"""
    SELECT category, count(*) AS n, avg(y - predicted_price) AS mean_error, avg(abs(y - predicted_price)) AS mae,
           sqrt(avg(pow(y - predicted_price, 2))) AS rmse
    FROM {SCORED_PURCHASES} WHERE usable AND category IS NOT NULL GROUP BY category"""
