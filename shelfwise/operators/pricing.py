"""How unit sales respond to the price that customers pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_response(clean: DataFrame) -> DataFrame:
    """Price elasticity of unit sales per category, from price changes within products.

    A regression of log units on log net price (after discount) in which every product has its own
    level, so a dear product that sells slowly says nothing about price.  Only rows with sales and a
    positive net price count.  Elasticity and its standard error are NULL if no product of the category
    had two prices, the error also if too few rows are left to estimate it.

    Variances and covariances are built up per product in each task and merged, so a product with most
    of the rows is spread over all tasks."""
    # Exact decimals tell whether a product had two prices; a constant factor makes no difference below.
    net = F.col("price") * (F.lit(100) - F.col("discount"))
    sales = clean.where(F.col("product_id").isNotNull() & (F.col("units_sold") > 0) & (net > 0))
    logs = sales.select(
        "category", "product_id", net.alias("net"), F.ln(net.cast("double")).alias("x"), F.ln("units_sold").alias("y")
    )
    products = logs.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("xx"),
        F.covar_pop("x", "y").alias("xy"),
        F.var_pop("y").alias("yy"),
        (F.min("net") < F.max("net")).alias("repriced"),
    )
    categories = products.groupBy("category").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("products"),
        F.max("repriced").alias("repriced"),
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("xx", "xy", "yy")],
    )
    elasticity = F.when(F.col("repriced"), F.col("xy") / F.nullif(F.col("xx"), F.lit(0.0)))
    free = F.col("rows") - F.col("products") - 1
    unexplained = F.greatest(F.col("yy") - F.col("elasticity") * F.col("xy"), F.lit(0.0))
    error = F.when(free >= 1, F.sqrt(unexplained / F.nullif(free, F.lit(0)) / F.nullif(F.col("xx"), F.lit(0.0))))
    return categories.withColumn("elasticity", elasticity).select(
        "category", "rows", "products", "elasticity", F.when(F.col("repriced"), error).alias("std_error")
    )
