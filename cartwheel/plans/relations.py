"""Who and what belongs together: customer ids of one person, products of one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.functions.calendar import month_start
from cartwheel.functions.privacy import is_email
from cartwheel.operators.components import components
from cartwheel.plans import silver
from cartwheel.plans.erasure import plain_id
from cartwheel.session import use_utc
from cartwheel.sources import tables

#: Products of a basket that one task pairs with as many others.
BLOCK = 256


def customer_identity_groups(crm: DataFrame) -> DataFrame:
    """Every customer id with its person: the smallest id that shares an id's spelling or an email with it.

    Ids link with the spellings and emails that they come with, not with each other, so a value shared
    by very many ids costs one link for each. Links carry over, however long the chain.
    """
    rows = crm.filter("customer_id is not null").select("customer_id", F.trim("email").alias("email"))
    keys = F.array(F.concat(F.lit("id "), plain_id("customer_id")),
                   F.when(is_email("email"), F.concat(F.lit("email "), F.lower("email"))))
    links = rows.select(F.concat(F.lit("customer "), "customer_id").alias("a"), F.explode(keys).alias("b")).distinct()
    groups = components(links).filter(F.col("id").startswith("customer ")).select(
        F.expr("substring(id, length('customer ') + 1)").alias("customer_id"), "label")
    persons = groups.groupBy("label").agg(F.min("customer_id").alias("person_id"), F.count("*").alias("group_size"))
    return groups.join(persons, "label").select("customer_id", "person_id", "group_size")


def product_affinity_pairs(current: DataFrame) -> DataFrame:
    """In how many monthly baskets, and for how many customers, two products come together.

    The products of a basket are dealt to blocks, and each pair of blocks is a join key of its own, so
    several tasks share the pairs of a very large basket.
    """
    items = current.select("customer_id", "product_id", month_start("created_at").alias("month")).dropna().distinct()
    blocks = items.groupBy("customer_id", "month").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = items.join(blocks, ["customer_id", "month"]).withColumn(
        "block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "customer_id", "month", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "product_id")
    one = met.withColumnsRenamed({"product_id": "product_a", "block": "block_a"})
    two = met.withColumnsRenamed({"product_id": "product_b", "block": "block_b"})
    # Blocks that meet themselves hold each pair once; of two different ones, only pairs across count.
    across = (F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b"))
    pairs = one.join(two, ["customer_id", "month", "low", "high"]).filter((F.col("product_a") < F.col("product_b")) & across)
    return pairs.groupBy("product_a", "product_b", "customer_id").agg(F.count("*").alias("months")).groupBy(
        "product_a", "product_b").agg(F.sum("months").alias("baskets"), F.count("*").alias("customers"))


def customer_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_groups(tables.crm_exports(spark, data_dir))


def product_affinity_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return product_affinity_pairs(silver.current_orders(tables.order_changes(spark, data_dir)))
