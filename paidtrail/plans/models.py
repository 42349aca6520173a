"""Predictive reports: lead purchase propensity and a paid-traffic forecast.

Both train Spark ML models on features Spark derives from the raw tables, so
training and scoring run distributed like every other report. Each holds out
data the model never sees, measures its quality there and writes the figure
to a metrics table next to its output.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import LOST_STATUS, WON_STATUS, day, is_paid
from paidtrail.operators.history import visits_before_leads
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import read_leads, read_visits

_log = logging.getLogger(__name__)

# One labelled lead in HOLDOUT_BUCKETS goes to the hold-out set, chosen by a
# hash of lead_id so the split is the same on every run and every cluster.
HOLDOUT_BUCKETS = 5
FORECAST_DAYS = 14
# Score of every lead while no closed lead shows how leads end.
UNKNOWN_SCORE = 0.5


# ---------------------------------------------------------- purchase propensity

def lead_features(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per lead_id with features known when the lead was created.

    Uses the learning format, the creation hour and weekday, and the
    visitor's visits and paid visits up to the lead; never the status,
    closing reason or amount. ``label`` is 1 for won, 0 for lost, NULL for
    open leads.
    """
    once = (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(*[F.first(c).alias(c) for c in ("visitor_id", "created_at", "status_id", "learning_format")]))
    history = visits_before_leads(visits, once)
    first_visit = (visits.filter(F.col("visit_date").isNotNull()).groupBy("visitor_id")
                   .agg(F.min("visit_date").alias("first_visit")))
    label = (F.when(F.col("status_id") == F.lit(WON_STATUS), F.lit(1.0))
             .when(F.col("status_id") == F.lit(LOST_STATUS), F.lit(0.0)))
    days_known = F.datediff(F.to_date("created_at"), F.to_date("first_visit"))
    return (once.join(history, "lead_id", "left").join(first_visit, "visitor_id", "left")
            .select("lead_id",
                    F.coalesce(F.col("learning_format"), F.lit("(none)")).alias("learning_format"),
                    F.coalesce(F.hour("created_at"), F.lit(0)).cast("double").alias("hour"),
                    F.coalesce(F.dayofweek("created_at"), F.lit(0)).cast("double").alias("weekday"),
                    F.log1p(F.coalesce(F.col("visits_before"), F.lit(0))).alias("log_visits"),
                    F.log1p(F.coalesce(F.col("paid_before"), F.lit(0))).alias("log_paid_visits"),
                    F.when(days_known >= 0, F.log1p(days_known)).otherwise(F.lit(0.0)).alias("log_days_known"),
                    F.col("visits_before").isNotNull().cast("double").alias("has_history"),
                    label.alias("label"),
                    (F.pmod(F.xxhash64("lead_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out")))


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="learning_format", outputCol="format_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="format_index", outputCol="format_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["format_vec", "hour", "weekday", "log_visits", "log_paid_visits",
                                   "log_days_known", "has_history"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def lead_purchase_propensity(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores, quality) from ``lead_features``: a purchase score in [0, 1]
    per lead, and the hold-out AUC.

    The model is fitted on closed leads outside the hold-out set; quality is
    the area under the ROC curve on the held-out closed leads. Fitting and
    scoring pass over ``features`` several times, so pass a stored table
    rather than the raw-table plan. Without closed leads to learn from, every
    lead scores ``UNKNOWN_SCORE`` and the quality is NULL.
    """
    labelled = features.filter(F.col("label").isNotNull())
    training, held = labelled.filter(~F.col("held_out")), labelled.filter(F.col("held_out"))
    score, auc = F.lit(UNKNOWN_SCORE), None
    if not training.isEmpty():
        model = propensity_pipeline().fit(training)
        if not held.isEmpty():
            auc = float(BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(held)))
        features, score = model.transform(features), vector_to_array("probability")[1].cast("double")
    _log.info("lead purchase propensity: hold-out AUC %s", auc)
    quality = features.sparkSession.createDataFrame([("area_under_roc", auc)], "metric string, value double")
    return features.select("lead_id", score.alias("purchase_score")), quality


def run_lead_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    features = write_table(lead_features(read_visits(spark, folder), read_leads(spark, folder)),
                           "lead_purchase_features")
    scores, quality = lead_purchase_propensity(features)
    write_table(quality, "lead_purchase_propensity_quality")
    return write_table(scores, "lead_purchase_propensity")


# ------------------------------------------------------------ traffic forecast

def daily_paid_visitors(visits: DataFrame) -> DataFrame:
    """day, visitors: distinct visitors among paid visits per day."""
    return (visits.filter(is_paid("medium") & F.col("visit_date").isNotNull())
            .groupBy(F.to_date("visit_date").alias("day"))
            .agg(F.count_distinct("visitor_id").cast("double").alias("visitors")))


def _calendar_features(days: DataFrame, origin) -> DataFrame:
    return days.select("*", F.datediff("day", origin).cast("double").alias("t"),
                       F.dayofweek("day").cast("string").alias("weekday"))


def _forecaster() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="weekday", outputCol="weekday_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="weekday_index", outputCol="weekday_vec"),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="visitors", regParam=0.1),
    ])


def daily_visitors_forecast(daily: DataFrame, days: int = FORECAST_DAYS,
                            last_day: date | None = None) -> tuple[DataFrame, DataFrame]:
    """(forecast, quality) from ``daily_paid_visitors``: distinct paid
    visitors for the days after ``last_day``, or after the last paid day.

    Trend plus weekday effects, fitted by linear regression on the daily
    history. Quality is the mean absolute error of a model fitted without
    the last ``days`` days of history, measured on those days; it is NULL where
    nothing is left to fit. The history
    is read several times, so pass a stored table (one row per day). Without
    paid visitors so far, none are expected.
    """
    spark = daily.sparkSession
    if daily.isEmpty():
        coming = [(last_day + timedelta(n + 1), 0.0) for n in range(days)] if last_day else []
        return (spark.createDataFrame(coming, "day date, forecast_visitors double"),
                spark.createDataFrame([("backtest_mae", None)], "metric string, value double"))
    first = daily.agg(F.min("day")).scalar()  # one-value subqueries
    last = daily.agg(F.max("day")).scalar()
    history = _calendar_features(daily, first)
    cutoff = F.date_sub(last, days)
    earlier, mae = history.filter(F.col("day") <= cutoff), None
    if not earlier.isEmpty():
        scored = _forecaster().fit(earlier).transform(history.filter(F.col("day") > cutoff))
        mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("visitors")))).first()[0]
    _log.info("daily paid visitors: back-test MAE %s over the last %d days", mae, days)
    model = _forecaster().fit(history)
    ends = daily.agg(F.min("day").alias("first"), F.coalesce(F.lit(last_day).cast("date"), F.max("day")).alias("last"))
    future = ends.select("first", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days)))
                         .alias("day"))
    forecast = (model.transform(_calendar_features(future, F.col("first")))
                .select("day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_visitors"))
                .orderBy("day"))
    quality = spark.createDataFrame([("backtest_mae", float(mae) if mae is not None else None)],
                                    "metric string, value double")
    return forecast, quality


def run_daily_visitors_forecast(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_visits(spark, folder)
    daily = write_table(daily_paid_visitors(visits), "daily_paid_visitors")
    last_day = visits.agg(F.max(day("visit_date"))).first()[0]
    forecast, quality = daily_visitors_forecast(daily, last_day=last_day)
    write_table(quality, "daily_visitors_forecast_quality")
    return write_table(forecast, "daily_visitors_forecast").orderBy("day")
