"""Product recommendations, learned from what customers view, put into carts and buy.

Views, cart actions and purchases of a product add up to how sure it is that the
customer wants it.  Spark ML factorises these weights (alternating least squares for
implicit feedback); a customer is offered the products with the highest predicted
preference among those not bought yet.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.operators.ranking import value_ranks
from shoplake.plans import decode, star
from shoplake.session import materialise

#: What one view, cart action and bought line weigh.
WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 5.0}


def interactions(views: DataFrame, carts: DataFrame, bought: DataFrame) -> DataFrame:
    """(customer_id, product_id, weight): each input has one row per event, with both ids."""
    weighed = [df.select("customer_id", "product_id", F.lit(WEIGHTS[kind]).alias("w"))
               for kind, df in (("view", views), ("cart", carts), ("purchase", bought))]
    return (weighed[0].unionByName(weighed[1]).unionByName(weighed[2]).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("customer_id", "product_id").agg(F.log1p(F.sum("w")).alias("weight")))


def recommend(weights: DataFrame, bought: DataFrame, k: int = 5, rank: int = 8, seed: int = 7) -> DataFrame:
    """(customer_id, rank, product_id, score): the ``k`` products offered to each customer of ``weights``.

    ``bought`` has (customer_id, product_id); none of it is offered again.  Customers
    are asked for in groups by how much they bought, each for as many products as
    leave ``k`` after the bought ones are taken out.
    """
    numbered = {}
    for column in ("customer_id", "product_id"):
        numbered[column] = materialise(value_ranks(weights.select(column).distinct(), column, out=f"{column}_no"))
    rated = materialise(weights.join(numbered["customer_id"], "customer_id").join(numbered["product_id"], "product_id"))
    if rated.isEmpty():
        return weights.sparkSession.createDataFrame([], "customer_id string, rank int, product_id string, score double")
    model = ALS(rank=rank, maxIter=8, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=seed, userCol="customer_id_no",
                itemCol="product_id_no", ratingCol="weight").fit(rated)
    bought = bought.select("customer_id", "product_id").distinct()
    counts = materialise(numbered["customer_id"].join(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), "customer_id", "left")
                         .select("customer_id", "customer_id_no", F.coalesce("n", F.lit(0)).alias("n")))
    most = counts.agg(F.max("n")).first()[0]
    low, high, offers = -1, k, None
    while low < most:
        group = counts.where((F.col("n") > low) & (F.col("n") <= high))
        found = model.recommendForUserSubset(group, k + high).select("customer_id_no", F.inline("recommendations"))
        offers = found if offers is None else offers.unionByName(found)
        low, high = high, high * 4
    named = offers.join(numbered["product_id"], "product_id_no").join(counts.drop("n"), "customer_id_no") \
        .join(bought, ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.col("rating").desc(), "product_id")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five current products for each customer, none of which they have bought."""
    lines = star.fact_purchase_line(spark, base_dir).join(star.fact_purchase(spark, base_dir), "purchase_id").select(
        "customer_id", "product_id")
    events = [df.select(F.col("user_id").alias("customer_id"), "product_id")
              for df in (decode.event_view_item(spark, base_dir), decode.event_add_to_cart(spark, base_dir))]
    products = star.dim_product(spark, base_dir)
    weights = interactions(*events, lines).join(products.select("product_id"), "product_id", "left_semi")
    return recommend(weights, lines).join(products.select("product_id", "name"), "product_id").select(
        "customer_id", "rank", "product_id", "name", "score")
