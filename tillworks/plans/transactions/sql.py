"""DuckDB SQL versions of the order line queries, each named after the corresponding function."""

_DELIMITED_RECORDS_TEMPLATE = r"""(
    WITH lines AS (
        SELECT file_path, modified_at, unnest(regexp_split_to_array(decode(content), '\r?\n')[2:]) AS line
        FROM source_files WHERE file_path LIKE 'transactions/%.{ending}'),
    cut AS (
        SELECT *, regexp_extract_all(line || '{sep}', '("(?:[^"]|"")*"|[^{sep}]*){sep}', 1) AS cells
        FROM lines WHERE trim(line) <> ''),
    unquoted AS (
        SELECT *, [nullif(if(cell LIKE '"%', replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"'),
                             cell), '') FOR cell IN cells] AS fields
        FROM cut WHERE len(cells) <= 5)
    SELECT file_path, modified_at, fields[1] AS order_id, fields[2] AS product_id, fields[3] AS unit_price,
           fields[4] AS quantity, fields[5] AS discount
    FROM unquoted)"""

_CSV_RECORDS = _DELIMITED_RECORDS_TEMPLATE.format(ending="csv", sep=",")
_TSV_RECORDS = _DELIMITED_RECORDS_TEMPLATE.format(ending="txt", sep="\t")

_TYPE_CHECK_TEMPLATE = r"""(coalesce(trim({0}), '') = '' OR regexp_full_match(trim({0}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND try_cast({0} AS {1}) = try_cast({0} AS DECIMAL(38, 18)))"""

VALID_CSV_LINES = f"""(
    SELECT file_path, modified_at, try_cast(order_id AS BIGINT) AS order_id,
           try_cast(product_id AS BIGINT) AS product_id, try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price,
           try_cast(quantity AS INT) AS quantity, try_cast(discount AS DECIMAL(4, 2)) AS discount
    FROM {_CSV_RECORDS}
    WHERE {_TYPE_CHECK_TEMPLATE.format("order_id", "BIGINT")} AND {_TYPE_CHECK_TEMPLATE.format("product_id", "BIGINT")}
      AND {_TYPE_CHECK_TEMPLATE.format("unit_price", "DECIMAL(12, 2)")} AND {_TYPE_CHECK_TEMPLATE.format("quantity", "INT")}
      AND {_TYPE_CHECK_TEMPLATE.format("discount", "DECIMAL(4, 2)")})"""

_NET_AMOUNT = "unit_price::DECIMAL(24, 2) * quantity * (1 - discount)"
LINE_COLUMNS = "order_id, product_id, unit_price::DOUBLE AS unit_price, quantity, discount::DOUBLE AS discount"

READ_CSV = f"SELECT * EXCLUDE (modified_at) FROM {_CSV_RECORDS}"
READ_TSV = f"SELECT * EXCLUDE (modified_at) FROM {_TSV_RECORDS}"

INFER_CSV_TYPES = rf"""
    SELECT file_path, column_name,
           CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL)
                     FILTER (v IS NOT NULL) THEN 'bigint'
                WHEN NOT bool_and(regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                     THEN 'string'
                ELSE 'double' END AS inferred_type,
           count(v) AS n_values
    FROM (SELECT file_path, unnest(['OrderID', 'ProductID', 'UnitPrice', 'Quantity', 'Discount']) AS column_name,
                 nullif(trim(unnest([order_id, product_id, unit_price, quantity, discount])), '') AS v
          FROM {_CSV_RECORDS})
    GROUP BY file_path, column_name"""

TOP_PRODUCTS_TEMPLATE = f"""
    SELECT row_number() OVER (ORDER BY exact DESC, product_id)::INT AS position, product_id, exact::DOUBLE AS total
    FROM (SELECT product_id, coalesce(sum({_NET_AMOUNT}), 0) AS exact FROM {{lines}}
          WHERE product_id IS NOT NULL GROUP BY product_id)
    ORDER BY position LIMIT 3"""

ORDERS_WITHIN_RANGE_TEMPLATE = f"""
    SELECT order_id, sum({_NET_AMOUNT})::DOUBLE AS total FROM {{lines}} WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING sum({_NET_AMOUNT}) BETWEEN 500 AND 1000"""

TOP_PRODUCTS = TOP_PRODUCTS_TEMPLATE.format(lines=VALID_CSV_LINES)
ORDERS_WITHIN_RANGE = ORDERS_WITHIN_RANGE_TEMPLATE.format(lines=VALID_CSV_LINES)

MERGE_TRANSACTION_FILES = f"""
    WITH delivered AS (
        SELECT * FROM {VALID_CSV_LINES} WHERE order_id IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY order_id ORDER BY modified_at DESC, file_path DESC) = 1)
    SELECT {LINE_COLUMNS}, file_path FROM delivered
    UNION ALL
    SELECT {LINE_COLUMNS}, NULL FROM sales_transactions ANTI JOIN delivered USING (order_id)"""

NET_LINE_TOTAL = f"SELECT {LINE_COLUMNS}, ({_NET_AMOUNT})::DOUBLE AS net_amount FROM sales_transactions"

ORDER_TOTALS = f"""
    SELECT order_id, count(*) AS n_lines, coalesce(sum({_NET_AMOUNT}), 0)::DOUBLE AS total
    FROM sales_transactions WHERE order_id IS NOT NULL GROUP BY order_id"""

ORDER_LINES_WITHIN_RANGE = f"""
    SELECT {LINE_COLUMNS}, ({_NET_AMOUNT})::DOUBLE AS net_amount, (sum({_NET_AMOUNT}) OVER whole_order)::DOUBLE AS order_total
    FROM sales_transactions WHERE order_id IS NOT NULL
    WINDOW whole_order AS (PARTITION BY order_id) QUALIFY sum({_NET_AMOUNT}) OVER whole_order BETWEEN 500 AND 1000"""

DISTINCT_VALUES = "SELECT DISTINCT order_id, product_id FROM sales_transactions"
