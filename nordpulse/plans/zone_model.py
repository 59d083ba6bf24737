"""A price model on zone weather: how good it is, and the prices it forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.daily import write_training_table
from nordpulse.plans.forecasts import station_samples, zone_samples
from nordpulse.plans.model import LABEL, least_squares, load_model, save_model
from nordpulse.schemas import HOME_ZONES
from nordpulse.session import work_dir
from nordpulse.sources.tables import read_table

FEATURES = ["temp_dry", "cloud_cover", "wind_speed"]
TEST_FROM = "2024-12-01 00:00:00"


def _training_rows(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """The stored training table's rows that have every feature and a price."""
    rows = write_training_table(spark, base, f"{folder}/training").withColumnRenamed("price_eur", LABEL)
    return rows.dropna(subset=[*FEATURES, LABEL]).select("zone", "hour_utc", *FEATURES, LABEL)


def evaluation(rows: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Per zone, the errors of a model fitted on the hours before ``test_from`` on those after.

    ``baseline_mae`` is the error of the zone's mean price.  Without any
    earlier hour there is no model, and the errors are null.
    """
    is_test = F.col("hour_utc") >= F.lit(test_from).cast("timestamp")
    train, test = rows.where(~is_test), rows.where(is_test)
    if train.isEmpty():
        predicted = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predicted = least_squares(FEATURES).fit(train).transform(test)
    means = train.groupBy("zone").agg(F.count("*").alias("n_train"), F.avg(LABEL).alias("mean_price"))
    error = F.col("prediction") - F.col(LABEL)
    return (predicted.join(broadcast_if_small(means), "zone", "left")
            .groupBy("zone").agg(
                F.coalesce(F.max("n_train"), F.lit(0)).alias("n_train"), F.count("*").alias("n_test"),
                F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                F.avg(error).alias("bias"),
                F.avg(F.abs(F.col("mean_price") - F.col(LABEL))).alias("baseline_mae")))


def price_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """The weather-based price model tested on later hours, beside a plain zone mean."""
    return evaluation(_training_rows(spark, base, work_dir(spark, "price_model_evaluation")))


def newest_forecasts(zone_rows: DataFrame) -> DataFrame:
    """Per zone and valid time, the forecast of the newest run that has one."""
    newest = F.max_by(F.struct("model_run", "lead_hours", *FEATURES), "model_run").alias("_newest")
    return zone_rows.groupBy("zone", "valid_time").agg(newest).select("zone", "valid_time", "_newest.*")


def zone_price_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Hourly prices of the home zones, predicted from the newest forecast runs.

    Fits the model on observed weather and prices, saves it, predicts with the
    reloaded model and returns the written forecast table.  Without training
    rows there is no forecast.
    """
    folder = work_dir(spark, "zone_price_forecast")
    train = _training_rows(spark, base, folder)
    n_train = train.count()
    stations = read_table(spark, base, "stations")
    samples = station_samples(read_table(spark, base, "run_grids"), stations)
    weather = newest_forecasts(zone_samples(samples, stations.where(F.col("zone").isin(list(HOME_ZONES)))))
    if n_train:
        save_model(least_squares(FEATURES).fit(train), f"{folder}/model")
        priced = load_model(f"{folder}/model").transform(weather)
    else:
        priced = weather.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    priced.select("zone", "valid_time", "model_run", "lead_hours", *FEATURES,
                  F.lit(n_train).cast("long").alias("n_train"),
                  F.col("prediction").alias("price_eur")).write.parquet(f"{folder}/forecast")
    return spark.read.parquet(f"{folder}/forecast")
