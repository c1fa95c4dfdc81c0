"""What is bought together, and recommendations learned from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.staging import materialize
from vitrine.plans.sales import sales_rows

BLOCK = 256


def pair_counts(items: DataFrame, basket: str, item: str, block: int = BLOCK) -> DataFrame:
    """In how many baskets each two items meet: ``(a, b, together)`` with ``a`` the smaller one.

    ``items`` has distinct rows and is read twice, so store it first. A basket of
    more than ``block`` items is cut into blocks, and every two of its blocks are
    joined on their own: one giant basket spreads over many tasks.
    """
    large = items.groupBy(F.col(basket).alias("__large")).agg(
        F.ceil(F.count(F.lit(1)) / block).alias("__blocks")).filter("__blocks > 1")
    cut = items.join(large, F.col(basket) == F.col("__large"), "left").select(
        F.col(basket).alias("basket"), F.col(item).alias("item"), F.coalesce("__blocks", F.lit(1)).alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("own")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    parts = cut.select("basket", "item", own, every)
    a = parts.select("basket", F.col("item").alias("a"), F.col("own").alias("x"), F.col("other").alias("y"))
    b = parts.select("basket", F.col("item").alias("b"), F.col("other").alias("x"), F.col("own").alias("y"))
    return a.join(b, ["basket", "x", "y"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(items: DataFrame) -> DataFrame:
    """Products bought in the same order, with how much more often than by chance (``lift``)."""
    bought = materialize(sales_rows(items).select("order_id", "product_id").distinct())
    single = materialize(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    baskets = bought.select(F.count_distinct("order_id").alias("baskets"))
    side = lambda letter: single.select(F.col("product_id").alias(letter), F.col("orders").alias(f"orders_{letter}"))
    pairs = pair_counts(bought, "order_id", "product_id").join(side("a"), "a").join(side("b"), "b").withColumn(
        "baskets", baskets.scalar())
    together = F.col("together").cast("double")
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"),
        "orders_a", "orders_b", (together / F.col("baskets")).alias("support"),
        (together / F.col("orders_a")).alias("confidence_a_to_b"), (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


NEIGHBOURS = 50
#: Buyers of a product count as much as so many buyers of any product when its next purchases are estimated.
PRIOR_BUYERS = 50


def train_recommendations(bought: DataFrame, folder: str) -> None:
    """Learn from ``(user_id, product_id)`` rows and store the model's two tables below ``folder``.

    ``products`` ranks all products by buyers, with the ``chance`` that any buyer
    takes one; ``neighbours`` has, for each product, those its buyers took most often.
    """
    buyers = bought.select(F.count_distinct("user_id").cast("double").alias("n"))
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    order = [F.col("buyers").desc(), F.col("product_id")]
    (counts.select("product_id", "buyers", F.row_number().over(Window.orderBy(*order)).alias("rank"))
     .withColumn("chance", F.col("buyers") / buyers.scalar()).write.parquet(f"{folder}/products"))
    pairs = materialize(pair_counts(bought, "user_id", "product_id"))
    both = pairs.select("a", "b", "together").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "together"))
    nearest = Window.partitionBy("a").orderBy(F.col("together").desc(), "b")
    (both.withColumn("near", F.row_number().over(nearest)).filter(F.col("near") <= NEIGHBOURS)
     .select("a", "b", "together").write.parquet(f"{folder}/neighbours"))


def recommend(bought: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products each buyer is likeliest to take next: ``(user_id, rank, product_id, score)``.

    A product's score adds up, over what the buyer has, the estimated chance that
    buyers of that take it. Candidates are the neighbours of bought products and as
    many of the best sellers as surely leave ``k`` new ones, so their number grows
    with the purchases and never with buyers times products.
    """
    spark = bought.sparkSession
    products, neighbours = (spark.read.parquet(f"{folder}/{name}") for name in ("products", "neighbours"))
    weight = lambda count: count / (F.col("buyers") + PRIOR_BUYERS)
    owned = materialize(bought.join(products.select("product_id", "buyers"), "product_id")
                        .select("user_id", F.col("product_id").alias("a"), "buyers"))
    users = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("has"), F.sum(weight(F.lit(float(PRIOR_BUYERS)))).alias("open"))
    near = owned.join(neighbours, "a").select("user_id", F.col("b").alias("product_id"), weight(F.col("together")).alias("score"))
    best = users.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("has") + k).cast("int"))).alias("rank")).join(
        products.select("rank", "product_id"), "rank").select("user_id", "product_id", F.lit(0.0).alias("score"))
    scored = (near.unionByName(best).groupBy("user_id", "product_id").agg(F.sum("score").alias("score"))
              .join(owned.select("user_id", F.col("a").alias("product_id")), ["user_id", "product_id"], "left_anti")
              .join(users, "user_id").join(products.select("product_id", "chance"), "product_id")
              .select("user_id", "product_id", (F.col("score") + F.col("open") * F.col("chance")).alias("score")))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "score"))
