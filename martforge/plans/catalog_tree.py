"""Category tree jobs: ancestor pairs, root paths, subtree revenue and subtree deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.hierarchy import descendants, paths
from martforge.plans.mart import Mart, report_mart
from martforge.session import new_work_dir
from martforge.sources.storage import write_table
from martforge.sources.tables import read_table

D38_2 = T.DecimalType(38, 2)


def category_descendants(categories: DataFrame) -> DataFrame:
    return descendants(categories).select("ancestor_id", "descendant_id", F.col("depth").cast("int"))


def category_paths(categories: DataFrame) -> DataFrame:
    """Root, depth and name path of each category, with a check of the stored level."""
    walked = paths(categories)
    return (walked.join(categories.select(F.col("id").alias("category_id"), F.col("level").alias("stored_level")),
                        "category_id")
            .select("category_id", "root_id", F.col("depth").cast("int"), "path", "stored_level",
                    F.coalesce(F.col("stored_level") == F.col("depth"), F.lit(False)).alias("level_matches")))


def category_subtree_revenue(categories: DataFrame, mart: Mart) -> DataFrame:
    """Revenue of each category alone and with all its descendants (0 when none)."""
    direct = (mart.fact_sales.groupBy("category_key").agg(F.sum("total_amount").alias("_rev"))
              .join(mart.dim_category.select("category_key", "category_id"), "category_key")
              .select("category_id", "_rev"))
    pairs = descendants(categories)
    below = (pairs.join(direct.withColumnRenamed("category_id", "descendant_id"), "descendant_id")
             .groupBy(F.col("ancestor_id").alias("category_id")).agg(F.sum("_rev").alias("_below")))
    zero = F.lit(0).cast(D38_2)
    return (categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
            .join(direct, "category_id", "left").join(below, "category_id", "left")
            .select("category_id", "category_name",
                    F.coalesce(F.col("_rev").cast(D38_2), zero).alias("direct_revenue"),
                    (F.coalesce(F.col("_rev").cast(D38_2), zero) + F.coalesce(F.col("_below").cast(D38_2), zero))
                    .cast(D38_2).alias("subtree_revenue")))


def category_subtree(categories: DataFrame, category_id: int) -> DataFrame:
    """(category_id, depth): the category at depth 0 and every descendant below it."""
    top = categories.filter(F.col("id") == category_id).select(F.col("id").alias("category_id"),
                                                               F.lit(0).alias("depth")).limit(1)
    below = (descendants(categories).filter(F.col("ancestor_id") == category_id)
             .select(F.col("descendant_id").alias("category_id"), "depth"))
    # Descendants exist only below a known category, so an unknown id yields no rows.
    return top.unionByName(below)


def delete_category_subtree(categories: DataFrame, products: DataFrame, category_id: int,
                            out_path: str | None = None) -> DataFrame:
    """Delete a category and its descendants unless a product still uses one of them.

    Returns one row per subtree category with its product count and whether the delete
    happened; when it did and ``out_path`` is given, the categories without the subtree
    are written there.
    """
    subtree = category_subtree(categories, category_id).checkpoint()
    using = products.groupBy(F.col("category_id")).agg(F.count(F.lit(1)).alias("products_using"))
    rows = (subtree.join(using, "category_id", "left")
            .select("category_id", F.col("depth").cast("int"),
                    F.coalesce(F.col("products_using"), F.lit(0)).cast("long").alias("products_using")))
    blocked = rows.agg(F.coalesce(F.max("products_using"), F.lit(0)).alias("_m")).first()[0] > 0
    result = rows.withColumn("deleted", F.lit(not blocked))
    if not blocked and out_path is not None and not subtree.isEmpty():
        remaining = categories.join(subtree.select(F.col("category_id").alias("id")), "id", "left_anti")
        write_table(remaining, out_path)
    return result


def category_descendants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_descendants(read_table(spark, tables_dir, "categories"))


def category_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_paths(read_table(spark, tables_dir, "categories"))


def category_subtree_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_subtree_revenue(read_table(spark, tables_dir, "categories"), report_mart(spark, tables_dir))


def delete_category_subtree_job(spark: SparkSession, tables_dir: str, category_id: int | None = None) -> DataFrame:
    """Try to delete a subtree; without an id, the root category with the lowest id."""
    categories = read_table(spark, tables_dir, "categories")
    if category_id is None:
        category_id = categories.filter(F.col("parent_id").isNull()).agg(F.min("id")).first()[0]
    out = f"{new_work_dir(spark, 'categories')}/categories"
    return delete_category_subtree(categories, read_table(spark, tables_dir, "products"), category_id, out)


CATEGORY_DESCENDANTS_SQL = """
with recursive walk(ancestor_id, descendant_id, depth) as (
  select p.id, c.id, 1 from categories c join categories p on c.parent_id = p.id
  union
  select p.id, w.descendant_id, w.depth + 1
  from walk w join categories a on a.id = w.ancestor_id join categories p on a.parent_id = p.id
  where w.depth < (select count(*) from categories)
)
select ancestor_id, descendant_id, min(depth) from walk where ancestor_id <> descendant_id
group by ancestor_id, descendant_id
"""

CATEGORY_PATHS_SQL = """
with recursive walk(category_id, root_id, depth, path) as (
  select id, id, 1, name from categories c
  where parent_id is null or parent_id not in (select id from categories)
  union all
  select c.id, w.root_id, w.depth + 1, w.path || ' > ' || c.name
  from walk w join categories c on c.parent_id = w.category_id
  where w.depth < (select count(*) from categories)
)
select w.category_id, root_id, depth, path, c.level, coalesce(c.level = depth, false)
from walk w join categories c on c.id = w.category_id
"""

DELETE_CATEGORY_SUBTREE_SQL = """
with recursive sub(category_id, depth) as (
  select id, 0 from categories where id = (select min(id) from categories where parent_id is null)
  union
  select c.id, s.depth + 1 from categories c join sub s on c.parent_id = s.category_id
  where s.depth < (select count(*) from categories)
), d as (
  select category_id, min(depth) as depth from sub group by category_id
), u as (
  select d.category_id, d.depth, (select count(*) from products p where p.category_id = d.category_id) as n from d
)
select category_id, depth, n, (select max(n) from u) = 0 from u
"""
