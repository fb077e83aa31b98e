"""DuckDB SQL equivalents of the segment queries that need no model fitting, each named after its query function."""

from tillworks.plans.purchases.sql import COLUMN_STATISTICS
from tillworks.plans.rentals.sql import CATEGORY_RENTALS, CUSTOMER_FEATURES

CUSTOMER_SCORES_DISTINCT = """
    SELECT DISTINCT customer_id, age, if(isfinite(annual_income), annual_income, NULL) AS annual_income,
           if(isfinite(spending_score), spending_score, NULL) AS spending_score
    FROM mall_customer JOIN customer_spend_score USING (customer_id)"""

CUSTOMER_PROFILES = """
    SELECT id, customer_id, name, gender, age, annual_income, spending_score
    FROM mall_customer JOIN customer_spend_score USING (customer_id)"""

DESCRIBE_SCORES = " UNION ALL ".join(
    COLUMN_STATISTICS.format(column=column, table=f"({CUSTOMER_SCORES_DISTINCT})")
    for column in ("age", "annual_income", "spending_score")
)

SAFE_RATIO = """
    SELECT *, if(isfinite(spending_score / annual_income), spending_score / annual_income, 0) AS score_per_income
    FROM customer_spend_score"""

_FEATURE_VALUES = f"""(
    SELECT * FROM (SELECT age::DOUBLE AS age, annual_income, spending_score FROM ({CUSTOMER_SCORES_DISTINCT}))
    UNPIVOT (v FOR column_name IN (age, annual_income, spending_score)))"""

HISTOGRAM = f"""
    WITH ranges AS (
        SELECT column_name, count(*) AS n, min(v) - 0.5 * (min(v) = max(v))::INT AS a,
               max(v) + 0.5 * (min(v) = max(v))::INT AS b, (b - a) / 32 AS w
        FROM {_FEATURE_VALUES} GROUP BY column_name),
    bins AS (
        SELECT *, a + bin * w AS lo, if(bin = 31, b, a + (bin + 1) * w) AS hi
        FROM (SELECT *, unnest(range(32))::INT AS bin FROM ranges))
    SELECT bins.column_name, bin, lo, hi, count(v) AS count, count(v) / (n * w) AS density
    FROM bins LEFT JOIN {_FEATURE_VALUES} f ON f.column_name = bins.column_name AND v >= lo AND (v < hi OR bin = 31)
    GROUP BY bins.column_name, bin, lo, hi, n, w"""

DENSITY_CURVE = f"""
    WITH spreads AS (
        SELECT column_name, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high
        FROM {_FEATURE_VALUES} GROUP BY column_name HAVING min(v) < max(v)),
    grid AS (
        SELECT *, low - 3 * h + point * (high - low + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM spreads))
    SELECT column_name, point, x, if(mean < 1e-12, 0, mean) AS density
    FROM (SELECT column_name, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
          FROM grid JOIN {_FEATURE_VALUES} USING (column_name) GROUP BY ALL)"""

_SEGMENT_ASSIGNMENTS = f"""(
    SELECT *, (list_position(distances, list_min(distances)) - 1)::INT AS cluster
    FROM (SELECT *, [pow(total_rentals - c[1], 2) + pow(unique_films - c[2], 2) + pow(avg_rental_rate - c[3], 2)
                     + pow(repeat_ratio - c[4], 2)
                     FOR c IN [[4, 4, 2.8, 1], [25, 22, 2.9, 1.2], [81, 64, 3, 1.3], [500, 300, 3, 2]]] AS distances
          FROM ({CUSTOMER_FEATURES})))"""

_ROUNDED_MEAN_TEMPLATE = "round_even(100 * sum({0}) / count(*), 0) / 100 AS {0}"

CLUSTER_SUMMARY = f"""
    SELECT cluster, count(*) AS customers, {_ROUNDED_MEAN_TEMPLATE.format("total_rentals")}, {_ROUNDED_MEAN_TEMPLATE.format("unique_films")},
           {_ROUNDED_MEAN_TEMPLATE.format("avg_rental_rate")}, {_ROUNDED_MEAN_TEMPLATE.format("repeat_ratio")}
    FROM {_SEGMENT_ASSIGNMENTS} GROUP BY cluster"""

TOP_MEMBERS_PER_CLUSTER = f"""
    SELECT cluster, row_number() OVER activity::INT AS position, customer_id, customer_name, total_rentals,
           unique_films, repeat_ratio
    FROM {_SEGMENT_ASSIGNMENTS}
    WINDOW activity AS (PARTITION BY cluster ORDER BY total_rentals DESC, unique_films DESC, customer_id)
    QUALIFY position <= 20"""

SEGMENT_CATEGORY_MIX = f"""
    SELECT cluster, category, count(*) AS rentals, count(DISTINCT customer_id) AS customers,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS percent
    FROM {_SEGMENT_ASSIGNMENTS} JOIN {CATEGORY_RENTALS} USING (customer_id) GROUP BY cluster, category"""
