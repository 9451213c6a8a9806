"""Orders across days: what was paid, what each course earned, and which courses go together.

The order-detail table joins payments of the cart line's own day. These reports follow an
order over all days instead. Log lines that repeat count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.operators.ranking import top_n_per_group
from tutorlake.plans import detail
from tutorlake.plans.detail import DETAIL_SQL
from tutorlake.plans.reference import compose

ORDER = ["orderid", "dn"]
TOTAL = "decimal(20,4)"
COMPANIONS = 3


def _of_orders(rows: DataFrame) -> DataFrame:
    """Each different row that belongs to an order."""
    return rows.dropna(subset=ORDER).distinct()


# ---------------------------------------------------------------- settlement

def build_order_settlement(cart: DataFrame, pays: DataFrame) -> DataFrame:
    """One row per order in either log: its rows, sums and first day on both sides, and whether it is settled.

    Both logs are stacked and grouped once, instead of joined.
    """
    none = F.lit(None).cast(TOTAL)
    lines = [
        _of_orders(cart).select(*ORDER, F.lit("cart").alias("_side"), F.col("sellmoney").cast(TOTAL).alias("sellmoney"), none.alias("paymoney"), "dt"),
        _of_orders(pays).select(*ORDER, F.lit("pay").alias("_side"), none.alias("sellmoney"), F.col("paymoney").cast(TOTAL).alias("paymoney"), "dt"),
    ]
    in_cart, in_pays = F.col("_side") == "cart", F.col("_side") == "pay"
    orders = lines[0].unionByName(lines[1]).groupBy(*ORDER).agg(
        F.count_if(in_cart).alias("cart_rows"), F.count_if(in_pays).alias("payments"),
        F.sum("sellmoney").cast(TOTAL).alias("sellmoney"), F.sum("paymoney").cast(TOTAL).alias("paymoney"),
        F.min(F.when(in_cart, F.col("dt"))).alias("cart_dt"), F.min(F.when(in_pays, F.col("dt"))).alias("pay_dt"))
    status = (F.when(F.col("payments") == 0, "unpaid").when(F.col("cart_rows") == 0, "no cart")
              .when(F.col("pay_dt") > F.col("cart_dt"), "paid later").otherwise("paid"))
    return orders.withColumn("status", status)


def order_settlement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_order_settlement(detail.dwd_course_shopping_cart(spark, raw_dir), detail.dwd_course_pay(spark, raw_dir))


# ---------------------------------------------------------------- revenue

def build_course_revenue(cart: DataFrame, pays: DataFrame) -> DataFrame:
    """What each course earned per day and tenant: every order's payments, shared by the prices of its cart rows.

    An order without prices is shared evenly. Cart rows are summed per order, course and day before
    they meet their order's totals.
    """
    price = F.coalesce(F.greatest(F.col("sellmoney"), F.lit(0)), F.lit(0)).cast(TOTAL)
    parts = _of_orders(cart).groupBy(*ORDER, "courseid", "dt").agg(F.sum(price).alias("_price"), F.count(F.lit(1)).alias("_rows"))
    whole = parts.groupBy(*ORDER).agg(F.sum("_price").alias("_prices"), F.sum("_rows").alias("_all_rows"))
    paid = _of_orders(pays).groupBy(*ORDER).agg(F.coalesce(F.sum("paymoney"), F.lit(0)).cast("double").alias("_amount"))
    share = F.when(F.col("_prices") > 0, F.col("_price").cast("double") / F.col("_prices").cast("double")).otherwise(
        F.col("_rows") / F.col("_all_rows"))
    shared = parts.join(whole.join(paid, ORDER, "left"), ORDER).withColumn("_share", share * F.coalesce("_amount", F.lit(0.0)))
    return shared.groupBy("courseid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_amount").alias("paid_orders"), F.sum("_share").alias("revenue"),
    ).select("courseid", "orders", "paid_orders", "revenue", "dt", "dn")


def course_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_course_revenue(detail.dwd_course_shopping_cart(spark, raw_dir), detail.dwd_course_pay(spark, raw_dir))


# ---------------------------------------------------------------- companions

def build_course_companions(cart: DataFrame, n: int = COMPANIONS) -> DataFrame:
    """For each course the ``n`` others that share most orders with it, in terms of the orders with either.

    An order's courses meet in a join of the orders with themselves, so the pairs of a very large
    order are made by several tasks (a skewed join partition is split), and they are counted
    where they are made. Each pair is made once and then read from both sides.
    """
    held = cart.where(F.col("courseid") != 0).dropna(subset=ORDER).select("dn", "orderid", "courseid").distinct()
    both = held.join(held.withColumnRenamed("courseid", "companionid"), ["dn", "orderid"]).where("courseid < companionid")
    pairs = both.groupBy("dn", "courseid", "companionid").agg(F.count(F.lit(1)).alias("orders"))
    sides = pairs.select("dn", "orders", F.inline(F.array(
        F.struct("courseid", "companionid"), F.struct(F.col("companionid").alias("courseid"), F.col("courseid").alias("companionid")))))
    alone = held.groupBy("dn", "courseid").agg(F.count(F.lit(1)).alias("_own"))
    counted = sides.join(alone, ["dn", "courseid"]).join(
        alone.select("dn", F.col("courseid").alias("companionid"), F.col("_own").alias("_other")), ["dn", "companionid"])
    overlap = F.col("orders") / (F.col("_own") + F.col("_other") - F.col("orders"))
    ranked = top_n_per_group(counted.withColumn("overlap", overlap), ["courseid", "dn"],
                             [F.col("overlap").desc(), F.col("companionid").asc()], n, "rownum")
    return ranked.select("courseid", "dn", "rownum", "companionid", "orders", "overlap")


def course_companions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_course_companions(detail.dwd_course_shopping_cart(spark, raw_dir))


# ---------------------------------------------------------------- reference SQL

_INPUTS = tuple((n, DETAIL_SQL[n]) for n in ("dwd_course_shopping_cart", "dwd_course_pay")) + (
    ("cart", "SELECT DISTINCT * FROM dwd_course_shopping_cart WHERE orderid IS NOT NULL AND dn IS NOT NULL"),
    ("pay", "SELECT DISTINCT * FROM dwd_course_pay WHERE orderid IS NOT NULL AND dn IS NOT NULL"),
)

ORDER_SETTLEMENT_SQL = compose("""
SELECT orderid, dn, coalesce(cart_rows, 0) AS cart_rows, coalesce(payments, 0) AS payments,
  sellmoney::DECIMAL(20,4) AS sellmoney, paymoney::DECIMAL(20,4) AS paymoney, cart_dt, pay_dt,
  CASE WHEN payments IS NULL THEN 'unpaid' WHEN cart_rows IS NULL THEN 'no cart'
       WHEN pay_dt > cart_dt THEN 'paid later' ELSE 'paid' END AS status
FROM (SELECT orderid, dn, COUNT(*) AS cart_rows, SUM(sellmoney) AS sellmoney, MIN(dt) AS cart_dt FROM cart GROUP BY ALL)
FULL JOIN (SELECT orderid, dn, COUNT(*) AS payments, SUM(paymoney) AS paymoney, MIN(dt) AS pay_dt FROM pay GROUP BY ALL)
USING (orderid, dn)
""", *_INPUTS)

COURSE_REVENUE_SQL = compose("""
WITH priced AS (
  SELECT c.*, greatest(coalesce(sellmoney, 0), 0)::DOUBLE AS price, p.amount
  FROM cart c LEFT JOIN (SELECT orderid, dn, coalesce(SUM(paymoney), 0)::DOUBLE AS amount FROM pay GROUP BY ALL) p
    ON c.orderid = p.orderid AND c.dn = p.dn),
shares AS (
  SELECT *, coalesce(amount, 0) * CASE WHEN SUM(price) OVER o > 0 THEN price / SUM(price) OVER o ELSE 1.0 / COUNT(*) OVER o END AS part
  FROM priced WINDOW o AS (PARTITION BY orderid, dn))
SELECT courseid, COUNT(DISTINCT orderid) AS orders, COUNT(DISTINCT orderid) FILTER (WHERE amount IS NOT NULL) AS paid_orders,
  SUM(part) AS revenue, dt, dn
FROM shares GROUP BY courseid, dt, dn
""", *_INPUTS)

COURSE_COMPANIONS_SQL = compose("""
WITH held AS (SELECT DISTINCT dn, orderid, courseid FROM cart WHERE courseid <> 0),
own AS (SELECT dn, courseid, COUNT(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.dn, a.courseid, b.courseid AS companionid, COUNT(*) AS orders
          FROM held a JOIN held b ON a.dn = b.dn AND a.orderid = b.orderid AND a.courseid <> b.courseid GROUP BY ALL),
ranked AS (SELECT p.*, orders / (x.n + y.n - orders) AS overlap
           FROM pairs p JOIN own x ON x.dn = p.dn AND x.courseid = p.courseid JOIN own y ON y.dn = p.dn AND y.courseid = p.companionid)
SELECT courseid, dn, row_number() OVER (PARTITION BY courseid, dn ORDER BY overlap DESC, companionid)::INTEGER AS rownum,
  companionid, orders, overlap
FROM ranked QUALIFY rownum <= 3
""", *_INPUTS)
