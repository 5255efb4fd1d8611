"""Demand smoothing and a learned daily demand model."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_start
from shelfwise.sources.tables import checkpoint_root


def smoothed_weekly_demand(clean: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly units per (store, product), over the weeks present.

    Rows are first summed per week (map-side partial aggregation), so each
    store-product series holds at most one value per calendar week; the
    recurrence ``s = alpha * x + (1 - alpha) * s_prev`` then runs JVM-side as
    a fold over that week-sorted series and is exploded back to rows."""
    weekly = (
        clean.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id", week_start(F.col("sale_date")).alias("sales_week"))
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    series = weekly.groupBy("store_id", "product_id").agg(
        F.array_sort(F.collect_list(F.struct("sales_week", "units_sold"))).alias("weeks")
    )
    a = F.lit(float(alpha))

    def step(acc, w):
        x = w["units_sold"].cast("double")
        nxt = F.when(F.size(acc) == 0, x).otherwise(a * x + (F.lit(1.0) - a) * F.element_at(acc, -1))
        return F.concat(acc, F.array(nxt))

    smoothed = F.aggregate("weeks", F.array().cast("array<double>"), step)
    return (
        series.select("store_id", "product_id", F.arrays_zip(F.col("weeks"), smoothed.alias("s")).alias("z"))
        .select("store_id", "product_id", F.explode("z").alias("z"))
        .select(
            "store_id",
            "product_id",
            F.col("z.weeks.sales_week").alias("sales_week"),
            F.col("z.weeks.units_sold").alias("units_sold"),
            F.col("z.s").alias("smoothed"),
        )
    )


_NUMERIC_FEATURES = ["units_ordered", "demand_forecast", "inventory_level", "is_promotion", "discount", "price", "competitor_price"]


def _with_means(rows: DataFrame, store_means: DataFrame, overall_mean: float) -> DataFrame:
    """Rows with the store-product training mean of daily units (target encoding)."""
    return rows.join(store_means.select("store_id", "product_id", "sp_mean"), ["store_id", "product_id"], "left").withColumn(
        "sp_mean", F.coalesce(F.col("sp_mean"), F.lit(overall_mean))
    )


def _features(rows: DataFrame) -> DataFrame:
    """Numeric features with NULLs as 0 plus a presence flag."""
    out = rows
    for c in _NUMERIC_FEATURES:
        out = out.withColumn(f"f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0))).withColumn(
            f"has_{c}", F.col(c).isNotNull().cast("double")
        )
    return out


def demand_forecast_model(clean: DataFrame, holdout_days: int = 56) -> DataFrame:
    """Learn daily units sold per store-product and score the last ``holdout_days``.

    Training rows are all days before the holdout window, which ends at the
    greatest sale date.  Features exclude units sold and every metric derived
    from it.  A distributed linear regression (MLlib) is fitted per row on
    the order, forecast, stock, promotion and price columns plus the
    store-product's training mean of daily units; row predictions are summed
    per (store, product, date) and floored at 0.  Without any day before the
    window there is nothing to learn from, and every prediction is 0.

    Fitting reads its rows several times.  They are joined with their means once and kept on the
    executors' disks meanwhile, with no other columns than the model needs."""
    keyed = clean.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "store_id", "product_id", "sale_date", "units_sold", *_NUMERIC_FEATURES
    )
    latest = clean.agg(F.max("sale_date").alias("d")).first()["d"]
    if latest is None:
        latest = _dt.date(1970, 1, 1)
    cutoff = F.date_sub(F.lit(latest).cast("date"), holdout_days - 1)
    train = keyed.where(F.col("sale_date") < cutoff)
    holdout = keyed.where(F.col("sale_date") >= cutoff)

    daily = train.groupBy("store_id", "product_id", "sale_date").agg(F.sum("units_sold").alias("units"))
    store_means = daily.groupBy("store_id", "product_id").agg(
        F.avg("units").alias("sp_mean"), F.sum("units").alias("units"), F.count("units").alias("days")
    )
    checkpoint_root(clean.sparkSession)
    store_means = store_means.checkpoint()
    overall = store_means.agg((F.sum("units").cast("double") / F.nullif(F.sum("days"), F.lit(0))).alias("m")).first()["m"]
    if overall is None:
        return holdout.groupBy("store_id", "product_id", "sale_date").agg(
            F.sum("units_sold").alias("actual_units"), F.lit(0.0).alias("predicted_units")
        )

    cols = ["sp_mean"] + [f"f_{c}" for c in _NUMERIC_FEATURES] + [f"has_{c}" for c in _NUMERIC_FEATURES]
    learner = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=50),
        ]
    )
    learned = _with_means(train, store_means, overall).select("sp_mean", "units_sold", *_NUMERIC_FEATURES)
    learned.persist(StorageLevel.DISK_ONLY)
    try:
        model = learner.fit(_features(learned).withColumn("label", F.col("units_sold").cast("double")))
    finally:
        learned.unpersist()

    scored = model.transform(_features(_with_means(holdout, store_means, overall)))
    return scored.groupBy("store_id", "product_id", "sale_date").agg(
        F.sum("units_sold").alias("actual_units"),
        F.greatest(F.sum("prediction"), F.lit(0.0)).alias("predicted_units"),
    )


def baseline_mae(clean: DataFrame, holdout_days: int = 56) -> float:
    """Mean absolute error of predicting each store-product's training mean
    of daily units (the overall mean when unseen) on the holdout days."""
    keyed = clean.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    latest = clean.agg(F.max("sale_date").alias("d")).first()["d"]
    cutoff = F.date_sub(F.lit(latest).cast("date"), holdout_days - 1)
    daily = keyed.groupBy("store_id", "product_id", "sale_date").agg(F.sum("units_sold").alias("units"))
    train = daily.where(F.col("sale_date") < cutoff)
    means = train.groupBy("store_id", "product_id").agg(F.avg("units").alias("m"))
    overall = train.agg(F.avg("units").alias("m")).first()["m"] or 0.0
    scored = daily.where(F.col("sale_date") >= cutoff).join(means, ["store_id", "product_id"], "left")
    err = F.abs(F.col("units") - F.coalesce(F.col("m"), F.lit(overall)))
    return scored.agg(F.avg(err).alias("e")).first()["e"]
