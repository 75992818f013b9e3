"""Products that the same customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: Products of a customer up to which all pairs of them are listed.
LARGE_BASKET = 200


def _best(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The first ``count`` rows of each ``key``: most customers first, then the smaller ``other``."""
    order = Window.partitionBy(key).orderBy(F.desc("customers"), "other")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _shared_customers(baskets: DataFrame) -> DataFrame:
    """(item, other, customers) for all items with a common customer, both ways round; an item also meets itself."""
    others = baskets.select("user_id", F.col("item").alias("other"))
    counts = baskets.join(others, "user_id").where("item <= other").groupBy("item", "other").agg(F.count("user_id").alias("customers"))
    ways = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counts.select("customers", F.inline(F.array_distinct(ways)))


def also_bought(orders: DataFrame, top: int = 10, large_basket: int = LARGE_BASKET) -> DataFrame:
    """The ``top`` other products that most customers of a product also bought: product_id, rank, other_product_id, customers.

    A customer counts once for a pair of products, however many orders name them. Ties go to the smaller
    product id. Orders without a customer or a product take no part.

    Pairs are listed for customers of up to ``large_basket`` products. The few customers beyond that, such as
    resellers, would give a pair for nearly any two products. For them, products that the same large customers
    bought form one set, and sets are paired. Of what a product shares with large customers only, no more than
    the best ``top`` can matter, and these are the same for all products of its set.
    """
    named = orders.where("user_id IS NOT NULL AND product_id IS NOT NULL")
    bought = materialize(named.select("user_id", F.col("product_id").alias("item")).distinct(), "bought")
    large = bought.groupBy("user_id").agg(F.count("item").alias("items")).where(F.col("items") > large_basket).select("user_id")
    listed = _shared_customers(bought.join(large, "user_id", "left_anti")).where("item <> other")

    # Customers are summed up as hashes, so that no list of them is ever gathered.
    by_large = bought.join(large, "user_id", "left_semi")
    hashes = [F.sum(F.xxhash64(F.lit(seed), "user_id").cast("decimal(38,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    buyers = by_large.groupBy("item").agg(F.count("user_id").alias("buyers"), *hashes)
    alike = ["buyers", "hash1", "hash2"]
    sets = buyers.groupBy(*alike).agg(F.min("item").alias("set"))
    members = materialize(buyers.join(sets, alike).select("item", "set"), "product-sets")
    heads = members.where("item = set").select("item")
    pairs = materialize(_shared_customers(by_large.join(heads, "item", "left_semi")), "set-pairs").toDF("customers", "set", "other_set")

    # One more than wanted, since a product is among the best of its own set.
    first = F.row_number().over(Window.partitionBy("set").orderBy("item"))
    firsts = members.withColumn("place", first).where(F.col("place") <= top + 1).select(F.col("set").alias("other_set"), F.col("item").alias("other"))
    by_set = _best(pairs.join(firsts, "other_set"), "set", top + 1)
    from_sets = members.join(by_set, "set").where("item <> other").select("item", "other", "customers")

    totals = (
        listed.join(members, "item", "left")
        .join(members.toDF("other", "other_set"), "other", "left")
        .join(pairs.withColumnRenamed("customers", "more"), ["set", "other_set"], "left")
        .select("item", "other", (F.col("customers") + F.coalesce("more", F.lit(0))).alias("customers"))
    )
    # A pair may come from both; the total is the larger.
    found = _best(totals.unionByName(from_sets), "item", 2 * top).groupBy("item", "other").agg(F.max("customers").alias("customers"))
    return _best(found, "item", top).select(
        F.col("item").alias("product_id"), "rank", F.col("other").alias("other_product_id"), "customers"
    )
