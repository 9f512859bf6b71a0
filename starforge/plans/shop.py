"""Record-shop sales taken through first, second and third normal form and
back to a denormalised table, plus the sales questions asked of them.

The normal forms are derived from the data (the nested album lists), not
typed in by hand.  Repeated transactions are exact copies, so questions about
money first collapse them with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import dense_rank_key, with_sequence_key

HEADER_COLUMNS = ["transaction_id", "customer_name", "cashier_name", "year"]


def albums_first_normal_form(shop: DataFrame) -> DataFrame:
    """One row per purchased album with its position in the list."""
    return shop.select(*HEADER_COLUMNS, F.posexplode("albums_purchased").alias("pos", "album_name"))


def transaction_headers(shop: DataFrame) -> DataFrame:
    return shop.select(*HEADER_COLUMNS).distinct()


def transaction_lines(shop: DataFrame) -> DataFrame:
    """The distinct numbered album lines, keyed by a dense ``album_id``."""
    lines = albums_first_normal_form(shop).select("transaction_id", "pos", "album_name").distinct()
    keyed = with_sequence_key(lines, "album_id", ["transaction_id", "pos", "album_name"])
    return keyed.select("album_id", "transaction_id", "pos", "album_name")


def transactions_second_normal_form(shop: DataFrame, out: str | None = None) -> DataFrame:
    """Headers (returned) separated from their numbered album lines (written)."""
    if out is not None:
        transaction_lines(shop).write.mode("overwrite").parquet(f"{out}/transaction_lines")
    return transaction_headers(shop)


def cashier_table(shop: DataFrame) -> DataFrame:
    """Distinct cashiers numbered 1..n in ascending name order."""
    return dense_rank_key(shop, "cashier_name", "cashier_id").select("cashier_id", "cashier_name")


def cashier_third_normal_form(shop: DataFrame, out: str | None = None) -> DataFrame:
    """Transactions referencing cashiers by integer key."""
    cashiers = cashier_table(shop)
    if out is not None:
        cashiers.write.mode("overwrite").parquet(f"{out}/cashiers")
        cashiers = shop.sparkSession.read.parquet(f"{out}/cashiers")
    headers = transaction_headers(shop)
    joined = headers.join(cashiers, "cashier_name", "left")
    return joined.select("transaction_id", "customer_name", "cashier_id", "year").distinct()


def unique_sales(shop: DataFrame) -> DataFrame:
    return shop.distinct()


def shop_sales_denormalized(shop: DataFrame, out: str | None = None) -> DataFrame:
    """Transactions, albums and amounts as one table that reads need no join for."""
    rows = unique_sales(shop).select(*HEADER_COLUMNS, F.explode("albums_purchased").alias("album_name"),
                                     "amount_spent")
    if out is not None:
        rows.write.mode("overwrite").parquet(f"{out}/sales_denormalized")
        return shop.sparkSession.read.parquet(f"{out}/sales_denormalized")
    return rows


def sales_by_cashier(shop: DataFrame) -> DataFrame:
    return (unique_sales(shop).groupBy("cashier_name")
            .agg(F.sum("amount_spent").cast("bigint").alias("total")))


def purchases_above(shop: DataFrame, amount: int = 30) -> DataFrame:
    """Purchases over ``amount`` with customer, store and each album."""
    kept = unique_sales(shop).where(F.col("amount_spent") > amount)
    return kept.select("customer_name", "store_id", F.explode("albums_purchased").alias("album_name"),
                       "amount_spent")


def customer_spend(shop: DataFrame, customer: str = "Vela Ormand") -> DataFrame:
    """One customer's total spend (NULL when they bought nothing)."""
    mine = unique_sales(shop).where(F.col("customer_name") == customer)
    return mine.agg(F.lit(customer).alias("customer_name"),
                    F.sum("amount_spent").cast("bigint").alias("total"))
