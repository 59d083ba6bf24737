"""The linear price model: decimal-comma features, least-squares fit, scoring.

Features are Temperature, Wind, Sunshine and Rain in that order; the label is
``price``.  The fit is ordinary least squares with an intercept and no
regularisation (MLlib's ``LinearRegression`` with the normal-equation solver),
saved as a ``PipelineModel`` so the feature order travels with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.text import parse_decimal_comma
from nordpulse.session import work_dir
from nordpulse.sources.tables import read_table

FEATURES = ["Temperature", "Wind", "Sunshine", "Rain"]
LABEL = "price"


def numeric_features(training: DataFrame, features=FEATURES) -> DataFrame:
    """Decimal-comma feature text converted to doubles (lower-case names) and ``usable``."""
    out = training.select("sample_id", *[parse_decimal_comma(f).alias(f.lower()) for f in features],
                          F.col(LABEL).cast("double").alias(LABEL))
    usable = F.col(LABEL).isNotNull()
    for f in features:
        usable = usable & F.col(f.lower()).isNotNull()
    return out.withColumn("usable", usable)


def decimal_comma_features(spark: SparkSession, base: str) -> DataFrame:
    """The training table's weather text as numbers, flagged when usable for training."""
    return numeric_features(read_table(spark, base, "price_training")).select(
        "sample_id", "temperature", "wind", "sunshine", "rain", F.col(LABEL).alias("price"),
        "usable")


def least_squares(features=FEATURES) -> Pipeline:
    """Unregularised least squares of ``price`` on the lower-case feature columns."""
    cols = [f.lower() for f in features]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, fitIntercept=True,
                          regParam=0.0, elasticNetParam=0.0, standardization=False,
                          solver="normal")
    return Pipeline(stages=[assembler, lr])


def fit(training: DataFrame, features=FEATURES) -> PipelineModel:
    """Least-squares fit on the rows with every feature and the label present."""
    rows = numeric_features(training, features).where(F.col("usable"))
    return least_squares(features).fit(rows)


def coefficients(spark: SparkSession, model: PipelineModel, n_rows: int,
                 features=FEATURES) -> DataFrame:
    """One row per term: the intercept and each feature's coefficient."""
    lr = model.stages[-1]
    terms = [("intercept", float(lr.intercept))]
    terms += [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame([(t, c, n_rows) for t, c in terms],
                                 "term string, coefficient double, n_rows bigint")


def price_model_training(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the price model; report the saved model's terms and the number of rows fitted."""
    model = fit(read_table(spark, base, "price_training"))
    path = f"{work_dir(spark, 'price_model')}/model"
    save_model(model, path)
    saved = load_model(path)
    names = {name.lower(): name for name in FEATURES}
    order = [names[column.lower()] for column in saved.stages[0].getInputCols()]
    return coefficients(spark, saved, model.stages[-1].summary.numInstances, order)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline; fails if ``path`` already holds a model."""
    model.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Predictions for rows whose four features are present (label not needed)."""
    ready = rows.where(F.col("temperature").isNotNull() & F.col("wind").isNotNull()
                       & F.col("sunshine").isNotNull() & F.col("rain").isNotNull())
    if LABEL not in ready.columns:
        ready = ready.withColumn(LABEL, F.lit(None).cast("double"))
    return model.transform(ready).select(*keys, "temperature", "wind", "sunshine", "rain",
                                         "prediction")


def predict_prices_batch(spark: SparkSession, base: str) -> DataFrame:
    """Score every training row whose four features convert, with the fitted model."""
    training = read_table(spark, base, "price_training")
    model = fit(training)
    return score(model, numeric_features(training), ["sample_id"]).select("sample_id", "prediction")
