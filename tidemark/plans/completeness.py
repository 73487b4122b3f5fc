"""How complete each order date is, judged by how late earlier orders reached the feed.

Orders of recent dates are still on their way.  For every lag of j days, the
older dates show which share of the orders known after j days was there a day
earlier.  The product of these shares over all lags that a date has yet to live
through estimates how much of it has arrived.

The feed is reduced to one row per pair of age and lag in days; everything after
that works on one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.staging import stage_table
from tidemark.sources.tables import read_table

COMPLETENESS = "order_date date, orders long, complete double, expected double"


def estimate_completeness(feed: DataFrame) -> DataFrame:
    """Per order date: orders so far, the share of it that has arrived, and orders to expect in the end.

    An order is a distinct key and date; its first arrival counts, so resends
    change nothing.  Dates outside the feed's load period are left out.  A date
    of which nothing is known to arrive this early expects NULL orders.
    """
    spark = feed.sparkSession
    first, last = feed.agg(F.to_date(F.min("load_ts")), F.to_date(F.max("load_ts"))).first()
    if last is None:
        return spark.createDataFrame([], COMPLETENESS)
    arrivals = (feed.where(F.col("order_date").between(first, last)
                           & F.col("order_key").isNotNull() & F.col("load_ts").isNotNull())
                .groupBy("order_key", "order_date").agg(F.to_date(F.min("load_ts")).alias("arrived")))
    seen = stage_table(
        arrivals.groupBy(F.date_diff(F.lit(last), "order_date").alias("age"),
                         F.greatest(F.date_diff("arrived", "order_date"), F.lit(0)).alias("lag"))
        .agg(F.count("*").alias("n")), "arrivals")

    def per_day(column: str, name: str) -> DataFrame:
        return seen.groupBy(F.col(column).cast("long").alias("day")).agg(F.sum("n").alias(name))

    days = (spark.range((last - first).days + 1).toDF("day")
            .join(per_day("lag", "arriving"), "day", "left").join(per_day("age", "orders"), "day", "left")
            .na.fill(0, ["arriving", "orders"]))
    # Windows over one row a day.  No order has a lag above its age, so those known after j
    # days, of dates at least j days old, are all with a lag up to j less all younger ones.
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    younger = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.sum("arriving").over(up_to) - F.coalesce(F.sum("orders").over(younger), F.lit(0))
    still_to_come = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("known", known)
            .withColumn("there_before", F.when(F.col("known") == 0, 1.0)
                        .otherwise(1 - F.col("arriving") / F.when(F.col("known") != 0, F.col("known"))))
            .withColumn("complete", F.coalesce(F.product("there_before").over(still_to_come), F.lit(1.0)))
            .where("orders > 0")
            .select(F.date_sub(F.lit(last), F.col("day").cast("int")).alias("order_date"), "orders", "complete",
                    F.when(F.col("complete") > 0, F.col("orders") / F.when(F.col("complete") > 0, F.col("complete")))
                    .alias("expected")))


def order_date_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of every order date of the feed."""
    return estimate_completeness(read_table(spark, base_dir, "order_feed"))


# ------------------------------------ expected results as SQL (DuckDB)

COMPLETENESS_SQL = """
WITH bounds AS (
  SELECT min(load_ts)::DATE AS first, max(load_ts)::DATE AS last FROM order_feed
), arrivals AS (
  SELECT order_key, order_date, greatest(min(load_ts)::DATE - order_date, 0) AS lag
  FROM order_feed, bounds
  WHERE order_key IS NOT NULL AND load_ts IS NOT NULL AND order_date BETWEEN first AND last
  GROUP BY order_key, order_date
), factors AS (
  SELECT j, CASE WHEN count(a.lag) = 0 THEN 1.0::DOUBLE
                 ELSE 1 - count(a.lag) FILTER (a.lag = j) / count(a.lag)::DOUBLE END AS f
  FROM (SELECT unnest(range(1, last - first + 1)) AS j, last FROM bounds) lags
  LEFT JOIN arrivals a ON a.order_date <= lags.last - j::INTEGER AND a.lag <= j
  GROUP BY j
), dates AS (
  SELECT order_date, count(*) AS orders, any_value(last - order_date) AS age
  FROM arrivals, bounds GROUP BY order_date
), estimated AS (
  SELECT order_date, orders,
         coalesce((SELECT product(f) FROM factors WHERE j > age), 1.0)::DOUBLE AS complete
  FROM dates
)
SELECT order_date, orders, complete, CASE WHEN complete > 0 THEN orders / complete END AS expected
FROM estimated
"""
