"""Models fitted on trip reports: a fare model, a tip classifier and a demand forecast.

Fitting never moves rows to Spark's driver. The fare model needs only the
sufficient statistics of least squares (means, variances and covariances of
distance, duration and fare), which one distributed aggregate computes;
only those ten numbers reach the driver, whatever the row count. The tip
classifier uses Spark ML's distributed logistic regression. The forecast
reduces trips to one row per borough and day before fitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.functions.parsing import minutes_between
from refinery.operators.trips import local_ts_sql, with_trip_times
from refinery.sources.tables import TAXI_ZONES, TRIP_RECORDS_RAW, read_table

FARE_TERMS = ("intercept", "trip_distance", "duration_minutes")


def plausible_fare_rows(raw: DataFrame) -> DataFrame:
    """Training rows: both times readable, 0 < duration <= 180 min, 0 < distance <= 100, 0 < fare <= 500."""
    timed = with_trip_times(raw).withColumn("duration_minutes", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")))
    return timed.filter(
        F.col("duration_minutes").isNotNull()
        & (F.col("duration_minutes") > 0) & (F.col("duration_minutes") <= 180)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
        & (F.col("fare_amount") > 0) & (F.col("fare_amount") <= 500)
    )


def trip_fare_model(raw: DataFrame) -> DataFrame:
    """Least-squares fit of fare = a + b * distance + c * duration_minutes.

    Returns three rows (term, coefficient, n_rows). The fit needs only the
    means and the (co)variances of the three columns; Spark's ``var_pop``
    and ``covar_pop`` merge central moments across tasks, which stays
    accurate over billions of rows where raw sums of squares would not.
    The 2x2 system for the slopes is solved on Spark's driver.
    """
    rows = plausible_fare_rows(raw)
    x, z, y = "trip_distance", "duration_minutes", "fare_amount"
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"), F.avg(z).alias("mz"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vxx"), F.var_pop(z).alias("vzz"), F.covar_pop(x, z).alias("cxz"),
        F.covar_pop(x, y).alias("cxy"), F.covar_pop(z, y).alias("czy"),
    ).first()
    n = s["n"]
    spark = raw.sparkSession
    schema = "term string, coefficient double, n_rows bigint"
    if n < 3:
        return spark.createDataFrame([(t, None, n) for t in FARE_TERMS], schema)
    cov = np.array([[s["vxx"], s["cxz"]], [s["cxz"], s["vzz"]]], dtype=float)
    slopes = np.linalg.lstsq(cov, np.array([s["cxy"], s["czy"]], dtype=float), rcond=None)[0]
    intercept = s["my"] - slopes[0] * s["mx"] - slopes[1] * s["mz"]
    coef = [intercept, slopes[0], slopes[1]]
    return spark.createDataFrame([(t, float(c), n) for t, c in zip(FARE_TERMS, coef)], schema)


# ---------------------------------------------------------------- tip classifier

def tip_training_rows(raw: DataFrame) -> DataFrame:
    """Card-paid trips with readable pickup time, zone, distance and fare; label 1 when tipped."""
    timed = with_trip_times(raw)
    return timed.filter(
        (F.col("payment_type") == 1)
        & F.col("pickup_ts").isNotNull()
        & F.col("trip_distance").isNotNull()
        & F.col("fare_amount").isNotNull()
        & F.col("tip_amount").isNotNull()
    ).select(
        *raw.columns,
        F.hour("pickup_ts").alias("pickup_hour"),
        (F.col("tip_amount") > 0).cast("double").alias("tipped"),
    )


def holdout_flag(df: DataFrame, percent: int = 20) -> DataFrame:
    """Mark about ``percent`` % of rows as held out, by a hash of the row without its arrival time.

    The split depends only on row content, so it is the same on every run
    and every partitioning; a trip sent again falls on the same side.
    """
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c != "received_at"]), F.lit(100))
    return df.withColumn("held_out", h < percent)


def trip_tip_classifier(raw: DataFrame, holdout_percent: int = 20, max_iter: int = 1000) -> DataFrame:
    """Fit a logistic model of tipping on card trips and score the held-out trips.

    Features: pickup zone (one-hot), pickup hour (one-hot), distance and
    fare. Returns one row per held-out trip: its zone, hour, distance, fare,
    the observed label and the predicted probability of a tip. Raises if the
    fit has not converged after ``max_iter`` iterations.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = holdout_flag(tip_training_rows(raw), holdout_percent)
    train = rows.filter(~F.col("held_out"))
    test = rows.filter(F.col("held_out"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["pu_location_id", "pickup_hour"], outputCols=["zone_ix", "hour_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["zone_ix", "hour_ix"], outputCols=["zone_vec", "hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["zone_vec", "hour_vec", "trip_distance", "fare_amount"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="tipped", maxIter=max_iter, regParam=1e-4),
    ])
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        raise RuntimeError(f"the tip model has not converged after {max_iter} iterations")
    scored = model.transform(test)
    return scored.select(
        "pu_location_id", "pickup_hour", "trip_distance", "fare_amount",
        F.col("tipped").cast("int").alias("tipped"),
        vector_to_array("probability")[1].alias("tip_probability"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of held-out scores."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(
        rawPredictionCol="tip_probability", labelCol="tipped", metricName="areaUnderROC"
    ).evaluate(scored.withColumn("tipped", F.col("tipped").cast("double")))


# ---------------------------------------------------------------- forecast

def observed_borough_days(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per borough and pickup date, for every readable date; a borough has no row on a date without trips."""
    per_zone = (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    named = per_zone.join(zones.select(F.col("location_id").alias("pu_location_id"), "borough"), "pu_location_id", "left")
    return named.groupBy(F.coalesce("borough", F.lit("Unknown")).alias("borough"), "pickup_date").agg(F.sum("trips").cast("double").alias("trips"))


def daily_trip_forecast(
    raw: DataFrame,
    zones: DataFrame,
    horizon_days: int = 7,
    train_until=None,
    half_life_days: float = 14.0,
    shrink_days: float = 4.0,
    begun: float = 0.01,
) -> DataFrame:
    """Forecast daily trips per pickup borough for the days after the last observed day.

    That is the last day with ``begun`` times the trips of the busiest one or
    more: clock errors put single trips years ahead. All days count, also those.
    A day's weight halves with every ``half_life_days`` between it and the last
    observed day and is in proportion to the trips seen on it, so stray dates
    hardly matter. Per borough the forecast is a
    level, the weighted mean of its daily trips, times a day-of-week factor:
    the weekday's mean relative to the level, shrunk toward 1 as if
    ``shrink_days`` extra days at the level had been seen. With ``train_until``
    (a date) only the days up to it are used, so a forecast can be checked
    against the days that followed.

    Returns borough, forecast_date, forecast_trips, level and weekday_factor.
    Runs a job: the trips per borough and day go to the checkpoint folder once.
    """
    days = observed_borough_days(raw, zones)
    if train_until is not None:
        days = days.filter(F.col("pickup_date") <= F.lit(train_until))
    days = cut_lineage(days)
    dates = Window.partitionBy()  # over one row per date
    weights = (
        days.groupBy("pickup_date").agg(F.sum("trips").alias("day_trips"))
        .withColumn("busiest", F.max("day_trips").over(dates))
        .withColumn("last_day", F.max(F.when(F.col("day_trips") >= begun * F.col("busiest"), F.col("pickup_date"))).over(dates))
        .withColumn("weight", F.pow(F.lit(0.5), F.abs(F.date_diff("last_day", "pickup_date")) / half_life_days) * F.col("day_trips") / F.col("busiest"))
        .withColumns({"total": F.sum("weight").over(dates), "dow": F.dayofweek("pickup_date")})
    )
    weighted = days.join(weights, "pickup_date").withColumn("weighted_trips", F.col("trips") * F.col("weight"))
    level = weighted.groupBy("borough").agg((F.sum("weighted_trips") / F.max("total")).alias("level"), F.max("last_day").alias("last_day"))
    own_weekday = weighted.groupBy("borough", "dow").agg(F.sum("weighted_trips").alias("dow_trips"))
    weekday = weights.groupBy("dow").agg(F.sum("weight").alias("dow_weight"))
    future = level.select(
        "borough", "level",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    shrink = F.lit(shrink_days)
    factor = (F.coalesce("dow_trips", F.lit(0.0)) + shrink * F.col("level")) / ((F.coalesce("dow_weight", F.lit(0.0)) + shrink) * F.col("level"))
    return (
        future.join(own_weekday, ["borough", "dow"], "left").join(weekday, "dow", "left")
        .withColumn("weekday_factor", factor)
        .select("borough", "forecast_date", (F.col("level") * F.col("weekday_factor")).alias("forecast_trips"), "level", "weekday_factor")
    )


# ---------------------------------------------------------------- queries

def trip_fare_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_fare_model(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def trip_tip_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_tip_classifier(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def daily_trip_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_forecast(read_table(spark, tables_dir, TRIP_RECORDS_RAW), read_table(spark, tables_dir, TAXI_ZONES))


_P = local_ts_sql("lpep_pickup_datetime")
_D = local_ts_sql("lpep_dropoff_datetime")

# The fare model from means and (co)variances, slopes by Cramer's rule.
TRIP_FARE_MODEL_SQL = f"""
WITH t AS (
  SELECT trip_distance AS x, epoch_us({_D} - {_P}) / 60e6 AS z, fare_amount AS y FROM trip_records_raw),
f AS (SELECT * FROM t WHERE z > 0 AND z <= 180 AND x > 0 AND x <= 100 AND y > 0 AND y <= 500),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(z) AS mz, avg(y) AS my,
        var_pop(x) AS vxx, var_pop(z) AS vzz, covar_pop(x, z) AS cxz,
        covar_pop(x, y) AS cxy, covar_pop(z, y) AS czy FROM f),
d AS (SELECT *, (cxy * vzz - cxz * czy) / (vxx * vzz - cxz * cxz) AS b,
        (vxx * czy - cxz * cxy) / (vxx * vzz - cxz * cxz) AS c FROM s)
SELECT 'intercept' AS term, my - b * mx - c * mz AS coefficient, n AS n_rows FROM d
UNION ALL SELECT 'trip_distance', b, n FROM d
UNION ALL SELECT 'duration_minutes', c, n FROM d
"""
