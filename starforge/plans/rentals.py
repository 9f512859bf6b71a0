"""Film rentals: queries over the normalised (3NF) tables, and the star schema
built from them (date, customer, movie and store dimensions and a sales fact).

The normalised model the functions take:

- ``payment``  (customer_id, film_id, store_id, amount decimal(18,2), payment_date)
- ``film``     (film_id, title, rating, length, rental_rate, language_id, original_language_id)
- ``language`` (language_id, name)
- ``customer`` (customer_id, name, segment, address_id)
- ``address``  (address_id, district, city_id)
- ``city``     (city_id, city, country_id)
- ``country``  (country_id, country)
- ``store``    (store_id, manager_staff_id, address_id)
- ``staff``    (staff_id, name)

Every join is an equi-join on a key.  The dimensions are small next to the
payments but are not broadcast by hint: adaptive execution broadcasts them at
run time when their measured size allows, and keeps a shuffle join otherwise.
Money is summed as decimal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import date_key, is_weekend
from starforge.operators.keys import with_sequence_key
from starforge.operators.quality import ForeignKey, check_foreign_keys, check_has_rows, union_reports
from starforge.operators.relational import olap_cube, olap_dice, olap_slice

DEFAULT_AS_OF = dt.date(2020, 1, 1)

STAR_DDL = {
    "dim_date": "date_key int, date date, year int, quarter int, month int, day int, week int, is_weekend boolean",
    "dim_customer": "customer_key bigint, name string, city string, country string, segment string, "
                    "start_date date, end_date date",
    "dim_movie": "movie_key bigint, title string, rating string, length int, rental_rate double, "
                 "language string, original_language string",
    "dim_store": "store_key bigint, manager string, city string, country string, start_date date, end_date date",
    "fact_sales": "sales_key bigint, date_key int, customer_key bigint, movie_key bigint, store_key bigint, "
                  "sales_amount decimal(18,2)",
}


def _revenue(col: str = "amount") -> Column:
    return F.sum(col).cast("decimal(28,2)").alias("revenue")


def customer_cities(customer: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """customer_id with the name of its city (customer -> address -> city)."""
    return (customer.select("customer_id", "address_id")
            .join(address.select("address_id", "city_id"), "address_id")
            .join(city.select("city_id", "city"), "city_id")
            .select("customer_id", "city"))


def payment_details(payment: DataFrame, film: DataFrame, customer: DataFrame, address: DataFrame,
                    city: DataFrame) -> DataFrame:
    """Each payment with its film title, customer city, month and amount."""
    p = payment.join(film.select("film_id", "title"), "film_id")
    p = p.join(customer_cities(customer, address, city), "customer_id")
    return p.select("title", "city", F.month("payment_date").alias("month"), "amount")


def top_grossing_titles(payment: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """Film titles by revenue (titles shared by several films merge)."""
    per_film = payment.groupBy("film_id").agg(F.sum("amount").alias("_r"))
    joined = per_film.join(film.select("film_id", "title"), "film_id")
    revenue = joined.groupBy("title").agg(_revenue("_r"))
    return revenue.orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc()).limit(k)


def top_grossing_cities(payment: DataFrame, customer: DataFrame, address: DataFrame, city: DataFrame,
                        k: int = 10) -> DataFrame:
    """Customer city names by revenue; cities sharing a name merge."""
    per_customer = payment.groupBy("customer_id").agg(F.sum("amount").alias("_r"))
    joined = per_customer.join(customer_cities(customer, address, city), "customer_id")
    revenue = joined.groupBy("city").agg(_revenue("_r"))
    return revenue.orderBy(F.col("revenue").desc_nulls_last(), F.col("city").asc()).limit(k)


def revenue_by_month(payment: DataFrame) -> DataFrame:
    """Revenue per month number, years merged."""
    dated = payment.where(F.col("payment_date").isNotNull())
    return dated.groupBy(F.month("payment_date").alias("month")).agg(_revenue())


def revenue_3nf(payment: DataFrame, film: DataFrame, customer: DataFrame, address: DataFrame,
                city: DataFrame) -> DataFrame:
    """Revenue by title, month and city straight from the normalised tables."""
    details = payment_details(payment, film, customer, address, city)
    return details.groupBy("title", "month", "city").agg(_revenue())


def payment_date_span(payment: DataFrame) -> DataFrame:
    return payment.agg(F.min("payment_date").alias("first_payment"),
                       F.max("payment_date").alias("last_payment"))


def addresses_by_district(address: DataFrame, k: int = 10) -> DataFrame:
    """Districts with the most addresses."""
    counts = (address.where(F.col("district").isNotNull()).groupBy("district")
              .agg(F.count(F.lit(1)).alias("n_addresses")))
    return counts.orderBy(F.col("n_addresses").desc(), F.col("district").asc()).limit(k)


# ---------------------------------------------------------------- star schema

def dim_date(payment: DataFrame) -> DataFrame:
    """One row per payment date with integer key, calendar parts and weekend flag."""
    dates = payment.where(F.col("payment_date").isNotNull()).select(
        F.to_date("payment_date").alias("date")).distinct()
    d = F.col("date")
    return dates.select(date_key(d).alias("date_key"), d, F.year(d).alias("year"),
                        F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                        F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("week"),
                        is_weekend(d).alias("is_weekend"))


def _geography(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    return (address.select("address_id", "city_id")
            .join(city.select("city_id", "city", "country_id"), "city_id")
            .join(country.select("country_id", "country"), "country_id")
            .select("address_id", "city", "country"))


def dim_customer(customer: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with flattened geography, valid from and to the load date."""
    joined = customer.join(_geography(address, city, country), "address_id")
    return joined.select(F.col("customer_id").alias("customer_key"), "name", "city", "country", "segment",
                         F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def dim_movie(film: DataFrame, language: DataFrame) -> DataFrame:
    """Films with their language and optional original language: one lookup
    table joined under two roles, both as lookups that keep every film."""
    lang = language.select(F.col("language_id").alias("_lid"), F.col("name").alias("language"))
    orig = language.select(F.col("language_id").alias("_oid"), F.col("name").alias("original_language"))
    joined = (film.join(lang, film["language_id"] == lang["_lid"], "left")
              .join(orig, film["original_language_id"] == orig["_oid"], "left"))
    return joined.select(F.col("film_id").alias("movie_key"), "title", "rating", "length", "rental_rate",
                         "language", "original_language")


def dim_store(store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame,
              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stores with their manager's name and flattened geography."""
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"), F.col("name").alias("manager"))
    joined = store.join(managers, "manager_staff_id").join(_geography(address, city, country), "address_id")
    return joined.select(F.col("store_id").alias("store_key"), "manager", "city", "country",
                         F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def fact_sales(payment: DataFrame) -> DataFrame:
    """One row per payment with its four dimension keys, keyed by a dense sequence."""
    rows = payment.select(date_key("payment_date").alias("date_key"),
                          F.col("customer_id").alias("customer_key"),
                          F.col("film_id").alias("movie_key"),
                          F.col("store_id").alias("store_key"),
                          F.col("amount").alias("sales_amount"))
    keyed = with_sequence_key(rows, "sales_key", list(rows.columns))
    return keyed.select("sales_key", *rows.columns)


def star_payments(payment: DataFrame, film: DataFrame, store: DataFrame) -> DataFrame:
    """Payments whose film and store exist."""
    return (payment.join(film.select("film_id"), "film_id", "left_semi")
            .join(store.select("store_id"), "store_id", "left_semi"))


def build_rental_star(tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four dimensions and the fact of the rental star (not yet written)."""
    t = tables
    return {
        "dim_date": dim_date(t["payment"]),
        "dim_customer": dim_customer(t["customer"], t["address"], t["city"], t["country"], as_of),
        "dim_movie": dim_movie(t["film"], t["language"]),
        "dim_store": dim_store(t["store"], t["staff"], t["address"], t["city"], t["country"], as_of),
        "fact_sales": fact_sales(star_payments(t["payment"], t["film"], t["store"])),
    }


def star_key_report(star: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every star table and fact keys without a dimension row."""
    fact = star["fact_sales"]
    return union_reports([
        check_has_rows(star),
        check_foreign_keys(fact, "fact_sales", [
            ForeignKey("date_key", star["dim_date"], "date_key"),
            ForeignKey("customer_key", star["dim_customer"], "customer_key"),
            ForeignKey("movie_key", star["dim_movie"], "movie_key"),
            ForeignKey("store_key", star["dim_store"], "store_key"),
        ]),
    ])


def rental_star_build(tables: dict[str, DataFrame], out: str, as_of: dt.date = DEFAULT_AS_OF
                      ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Create the star tables empty, write the dimensions and the fact, fail
    when a table is empty, and return the tables read back with the key report."""
    from starforge.operators.quality import raise_on_failure

    spark = next(iter(tables.values())).sparkSession
    for name, ddl in STAR_DDL.items():
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{out}/{name}")
    for name, df in build_rental_star(tables, as_of).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {name: spark.read.schema(ddl).parquet(f"{out}/{name}") for name, ddl in STAR_DDL.items()}
    report = star_key_report(written)
    raise_on_failure(report.where(F.col("check") == "has_rows"))
    return written, report


def star_orphans(star: dict[str, DataFrame]) -> DataFrame:
    """Fact keys without a dimension row, with the number of sales that carry each.

    The sales are counted per key first, so a busy key costs one row in the join.
    A NULL key has no dimension row either.
    """
    missing = []
    for dim in ("date", "customer", "movie", "store"):
        key = f"{dim}_key"
        used = star["fact_sales"].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows"))
        known = star[f"dim_{dim}"].select(F.col(key).alias("key_value"))
        missing.append(used.join(known, "key_value", "left_anti").select(
            F.lit(key).alias("column_name"), F.col("key_value").cast("bigint").alias("key_value"), "fact_rows"))
    return missing[0].unionByName(missing[1]).unionByName(missing[2]).unionByName(missing[3])


def revenue_star(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue by title, month and city read from the star."""
    fact = star["fact_sales"]
    per_key = fact.groupBy("movie_key", "date_key", "customer_key").agg(F.sum("sales_amount").alias("_r"))
    joined = (per_key.join(star["dim_movie"].select("movie_key", "title"), "movie_key")
              .join(star["dim_date"].select("date_key", "month"), "date_key")
              .join(star["dim_customer"].select("customer_key", "city"), "customer_key"))
    return joined.groupBy("title", "month", "city").agg(_revenue("_r"))


# ---------------------------------------------------------------- cube, slice, dice

CUBE_DIMENSIONS = ("day", "rating", "city")


def sales_view(payment: DataFrame, film: DataFrame, customer: DataFrame, address: DataFrame,
               city: DataFrame) -> DataFrame:
    """Payments with day of month, movie rating and customer city."""
    p = payment.join(film.select("film_id", "rating"), "film_id")
    p = p.join(customer_cities(customer, address, city), "customer_id")
    return p.select(F.dayofmonth("payment_date").alias("day"), "rating", "city", "amount")


def _money_cube(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))


def sales_cube(view: DataFrame) -> DataFrame:
    return _money_cube(olap_cube(view, CUBE_DIMENSIONS, "amount")).orderBy(F.col("revenue").desc())


def sales_slice(view: DataFrame, rating: str = "PROMO") -> DataFrame:
    return _money_cube(olap_slice(view, CUBE_DIMENSIONS, "amount", "rating", rating))


def sales_dice(view: DataFrame, ratings: Sequence[str] = ("PROMO", "STANDARD"),
               cities: Sequence[str] = ("NATION_1", "NATION_2"), days: Sequence[int] = (1, 15, 30)) -> DataFrame:
    members = {"rating": list(ratings), "city": list(cities), "day": list(days)}
    return _money_cube(olap_dice(view, CUBE_DIMENSIONS, "amount", members))
