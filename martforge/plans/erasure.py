"""Erasing the personal data of customers who have not been seen for long.

Their rows leave the shoppers and the customer dimension, and their sales stay without a
customer. All changed tables are published together as one version, so readers see everybody
in all of them or erased from all of them, also after a run that stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.customers import AS_OF, LOAD_TIME, add_customer_key
from martforge.plans.mart import build_mart, load_dim_customer
from martforge.session import new_work_dir
from martforge.sources.storage import VersionedTables, new_version
from martforge.sources.tables import Catalog, read_table

MONTHS = 12


def inactive_customers(sales: DataFrame, shoppers: DataFrame, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Shoppers who neither registered nor bought in the last ``months``, with their last sale and number of sales.

    Every sale counts, whatever was sold; those who never bought have no last sale.
    """
    cutoff = F.add_months(F.lit(as_of), -months)
    seen = (sales.where("customer_id IS NOT NULL").groupBy("customer_id")
            .agg(F.max("sale_date").alias("last_sale_date"), F.count_distinct("id").alias("sales")))
    old = shoppers.where(F.col("registration_date").isNull() | (F.col("registration_date") <= cutoff))
    return (old.select(F.col("id").alias("customer_id")).join(seen, "customer_id", "left")
            .where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= cutoff)).fillna(0, ["sales"]))


def without_customers(sales: DataFrame, erased: DataFrame) -> DataFrame:
    """All rows of ``sales``, with no customer where ``erased`` (customer_id) has them."""
    gone = erased.select("customer_id", F.lit(True).alias("_gone"))
    # Guests stay out of the join, where they would all meet in one task.
    named = sales.where("customer_id IS NOT NULL").join(gone, "customer_id", "left")
    named = named.withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id")))
    return sales.where("customer_id IS NULL").unionByName(named.select(*sales.columns))


def erase_inactive_customers(catalog: Catalog, shoppers: DataFrame, root: str, as_of: dt.date = AS_OF, months: int = MONTHS,
                             run_id: str | None = None) -> DataFrame:
    """Publish shoppers, sales and the mart's customers and fact without inactive customers; return who was erased.

    The tables are published below ``root``. Name a run to resume it after a stop; a finished
    run returns its customers again and changes nothing.
    """
    spark = shoppers.sparkSession
    tables, run_id = VersionedTables(spark, root), run_id or new_version()

    def stored(name: str, build) -> DataFrame:
        tables.write(run_id, name, build)
        return tables.read(name, run_id)

    erased = stored("erased_customers", lambda: inactive_customers(catalog.sales, shoppers, as_of, months))
    if not tables.was_published(run_id):
        people = stored("shoppers", lambda: shoppers.join(erased.select(F.col("customer_id").alias("id")), "id", "left_anti").select(*shoppers.columns))
        sales = stored("sales_transactions", lambda: without_customers(catalog.sales, erased))
        customers = stored("dim_customer", lambda: load_dim_customer(people, LOAD_TIME))
        stored("fact_sales", lambda: add_customer_key(build_mart(spark, catalog.replace(sales=sales))[0].fact_sales, customers))
        tables.publish(run_id)
    return erased


def erase_inactive_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erase_inactive_customers(Catalog.load(spark, tables_dir), read_table(spark, tables_dir, "shoppers"), new_work_dir(spark, "erasure"))


ERASE_INACTIVE_CUSTOMERS_SQL = """
select p.id, max(t.sale_date), count(distinct t.id)
from shoppers p left join sales_transactions t on t.customer_id = p.id
where p.registration_date is null or p.registration_date <= '2025-12-31'
group by p.id having max(t.sale_date) is null or max(t.sale_date) <= '2025-12-31'
"""
