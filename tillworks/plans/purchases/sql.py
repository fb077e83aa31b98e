"""DuckDB SQL equivalents of the purchase queries, each named after its query function."""

# Purchases with the parsed invoice date as invoice_day, which is null if the date is invalid.
DATED_PURCHASES = """(
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    AND invoice_date NOT LIKE '%/0000'
                   THEN try_strptime(invoice_date, '%d/%m/%Y')::DATE END AS invoice_day
    FROM purchasehistory)"""

DIMENSION_VALUES = """(
    SELECT customer_id, dimension, value
    FROM purchasehistory UNPIVOT (value FOR dimension IN (gender, category, payment_method, shopping_mall)))"""

_RANKED_COUNTS = """
    SELECT {key}, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, {key})::INT AS position
    FROM purchasehistory WHERE {key} IS NOT NULL GROUP BY {key}"""

GENDER_DISTRIBUTION = _RANKED_COUNTS.format(key="gender")
CATEGORY_DISTRIBUTION = _RANKED_COUNTS.format(key="category")
PAYMENT_DISTRIBUTION = _RANKED_COUNTS.format(key="payment_method")
MALL_DISTRIBUTION = _RANKED_COUNTS.format(key="shopping_mall")

AGE_DISTRIBUTION = "SELECT age, count(*) AS count FROM purchasehistory WHERE age BETWEEN 30 AND 50 GROUP BY age"

GENDER_CATEGORY_COUNTS = """
    SELECT gender, category, count(*) AS count FROM purchasehistory
    WHERE gender IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

AGE_GENDER_FREQUENCY = """
    SELECT age, gender, count(*) AS count FROM purchasehistory
    WHERE age IS NOT NULL AND gender IS NOT NULL GROUP BY ALL"""

CATEGORY_SPENDING = """
    SELECT category, coalesce(sum(price), 0)::DOUBLE AS price FROM purchasehistory
    WHERE category IS NOT NULL GROUP BY category"""

GENDER_CATEGORY_SPENDING = """
    SELECT gender, category, coalesce(sum(price), 0)::DOUBLE AS price FROM purchasehistory
    WHERE gender IS NOT NULL AND category IS NOT NULL GROUP BY gender, category"""

MONTHLY_SALES = f"""
    SELECT month(invoice_day)::INT AS month, coalesce(sum(quantity * price), 0)::DOUBLE AS sales_amount
    FROM {DATED_PURCHASES} WHERE invoice_day IS NOT NULL GROUP BY 1"""

YEAR_MONTH_SALES = f"""
    SELECT year(invoice_day)::INT AS year, month(invoice_day)::INT AS month,
           coalesce(sum(quantity * price), 0)::DOUBLE AS sales_amount
    FROM {DATED_PURCHASES} WHERE invoice_day IS NOT NULL GROUP BY 1, 2"""

PURCHASE_REPORT_SUITE = f"""
    SELECT 'gender_distribution' AS report, gender AS key1, '' AS key2, count::DOUBLE AS value
        FROM ({GENDER_DISTRIBUTION})
    UNION ALL SELECT 'age_distribution', age::TEXT, '', count FROM ({AGE_DISTRIBUTION})
    UNION ALL SELECT 'category_distribution', category, '', count FROM ({CATEGORY_DISTRIBUTION})
    UNION ALL SELECT 'category_spending', category, '', price FROM ({CATEGORY_SPENDING})
    UNION ALL SELECT 'gender_category_counts', gender, category, count FROM ({GENDER_CATEGORY_COUNTS})
    UNION ALL SELECT 'payment_distribution', payment_method, '', count FROM ({PAYMENT_DISTRIBUTION})
    UNION ALL SELECT 'mall_distribution', shopping_mall, '', count FROM ({MALL_DISTRIBUTION})
    UNION ALL SELECT 'gender_category_spending', gender, category, price FROM ({GENDER_CATEGORY_SPENDING})
    UNION ALL SELECT 'age_gender_frequency', age::TEXT, gender, count FROM ({AGE_GENDER_FREQUENCY})
    UNION ALL SELECT 'monthly_sales', month::TEXT, '', sales_amount FROM ({MONTHLY_SALES})
    UNION ALL SELECT 'year_month_sales', year::TEXT, month::TEXT, sales_amount FROM ({YEAR_MONTH_SALES})"""

LOAD_PURCHASE_HISTORY = f"""
    SELECT invoice_no, customer_id, gender, age, category, quantity, price::DOUBLE AS price, payment_method,
           invoice_day AS invoice_date, shopping_mall, year(invoice_day)::INT AS year,
           month(invoice_day)::INT AS month, (quantity * price)::DOUBLE AS sales_amount
    FROM {DATED_PURCHASES} WHERE invoice_day IS NOT NULL"""

CATEGORY_SHARES = f"""
    SELECT dimension, value, count(*) AS count,
           round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY dimension), 0) / 100 AS percent
    FROM {DIMENSION_VALUES} GROUP BY dimension, value"""

ROW_COUNT = "SELECT count(*) AS total_rows FROM purchasehistory"

COLUMN_INFO = """
    SELECT column_name, (ordinal_position - 1)::INT AS position,
           replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           non_null, (SELECT count(*) FROM purchasehistory) AS total_rows
    FROM information_schema.columns
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM purchasehistory) ON COLUMNS(*)
          INTO NAME column_name VALUE non_null) USING (column_name)
    WHERE table_name = 'purchasehistory'"""

# Summary statistics for the non-null values of a single column.
COLUMN_STATISTICS = """
    SELECT '{column}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max
    FROM (SELECT {column}::DOUBLE AS x FROM {table})"""

DESCRIBE_NUMERIC = " UNION ALL ".join(
    COLUMN_STATISTICS.format(column=column, table="purchasehistory")
    for column in ("age", "quantity", "price")
)

_NUMBERED_PURCHASES = """(
    SELECT row_number() OVER (ORDER BY invoice_no, customer_id, gender, age, category, quantity, price,
                                       payment_method, invoice_date, shopping_mall)::INT AS position,
           * REPLACE (price::DOUBLE AS price)
    FROM purchasehistory)"""

HEAD_ROWS = f"SELECT * FROM {_NUMBERED_PURCHASES} WHERE position <= 5"

TAIL_ROWS = f"""
    SELECT * REPLACE (row_number() OVER (ORDER BY position)::INT AS position)
    FROM (SELECT * FROM {_NUMBERED_PURCHASES} ORDER BY position DESC LIMIT 5)"""

HEAD_TAIL_ROWS = f"SELECT 'head' AS side, * FROM ({HEAD_ROWS}) UNION ALL SELECT 'tail', * FROM ({TAIL_ROWS})"

SALES_AMOUNT = """
    SELECT * REPLACE (price::DOUBLE AS price), (quantity * price)::DOUBLE AS sales_amount FROM purchasehistory"""

PARSE_INVOICE_DATE = f"""
    SELECT invoice_no, invoice_date AS date_text, invoice_day AS invoice_date, year(invoice_day)::INT AS year,
           month(invoice_day)::INT AS month
    FROM {DATED_PURCHASES}"""

SPLIT_DATE_PARTS = """
    SELECT invoice_no, invoice_date, pieces[1] AS day, pieces[2] AS month, pieces[3] AS year
    FROM (SELECT *, string_split(invoice_date, '/') AS pieces FROM purchasehistory)"""
