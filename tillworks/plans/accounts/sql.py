"""DuckDB reference SQL for the account queries. Each constant is named after its query function."""

MATCH_ACCOUNTS = """
    SELECT id, account_type,
           min(id) FILTER (account_type = 'customer' AND filled) OVER pair AS customer_match_id,
           min(id) FILTER (account_type = 'employee' AND filled) OVER pair AS employee_match_id,
           coalesce(customer_match_id, employee_match_id) IS NOT NULL AS matched
    FROM (SELECT *, email IS NOT NULL AND password_hash IS NOT NULL AS filled FROM retail_account)
    WINDOW pair AS (PARTITION BY email, password_hash)"""

TOP_CUSTOMERS = """
    SELECT row_number() OVER (ORDER BY spent DESC NULLS LAST, c_custkey)::INT AS position,
           c_custkey AS customer_id, c_name AS name, n_name AS country, spent::DOUBLE AS total_spent
    FROM (SELECT o_custkey, sum(try_cast(o_totalprice::TEXT AS DECIMAL(28, 2))) AS spent
          FROM orders GROUP BY o_custkey)
    JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
    ORDER BY position LIMIT 10"""
