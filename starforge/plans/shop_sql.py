"""Reference SQL (DuckDB dialect) for the record-shop queries."""

ALBUM_ROWS_SQL = """
SELECT transaction_id, customer_name, cashier_name, year, CAST(i - 1 AS INTEGER) AS pos,
       albums_purchased[i] AS album_name
FROM shop_transactions, range(1, len(albums_purchased) + 1) t(i)
WHERE albums_purchased IS NOT NULL
"""

TRANSACTION_HEADERS_SQL = """
SELECT DISTINCT transaction_id, customer_name, cashier_name, year FROM shop_transactions
"""

TRANSACTIONS_WITH_CASHIER_KEYS_SQL = """
WITH c AS (SELECT cashier_name, CAST(row_number() OVER (ORDER BY cashier_name) AS INTEGER) AS cashier_id
           FROM (SELECT DISTINCT cashier_name FROM shop_transactions WHERE cashier_name IS NOT NULL))
SELECT DISTINCT t.transaction_id, t.customer_name, c.cashier_id, t.year
FROM shop_transactions t LEFT JOIN c ON t.cashier_name = c.cashier_name
"""

SALES_ALBUM_ROWS_SQL = """
WITH u AS (SELECT DISTINCT * FROM shop_transactions)
SELECT transaction_id, customer_name, cashier_name, year, unnest(albums_purchased) AS album_name, amount_spent
FROM u
"""

TOTAL_PER_CASHIER_SQL = """
SELECT cashier_name, CAST(sum(amount_spent) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM shop_transactions) GROUP BY cashier_name
"""

PURCHASES_OVER_THIRTY_SQL = """
SELECT customer_name, store_id, unnest(albums_purchased) AS album_name, amount_spent
FROM (SELECT DISTINCT * FROM shop_transactions) WHERE amount_spent > 30
"""

ONE_CUSTOMERS_TOTAL_SQL = """
SELECT 'Vela Ormand' AS customer_name, CAST(sum(amount_spent) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM shop_transactions) WHERE customer_name = 'Vela Ormand'
"""
