"""Renewal failure risk: learn from past renewal outcomes which upcoming
renewals are likely to fail, and value the revenue at risk ahead of time.

A logistic regression (Spark MLlib, trained with distributed aggregation) is
fitted on events with a known outcome. Features are the client, the native
currency, the billing period, the phase, the product family, and the event's
history: earlier attempts on the same invoice and earlier failures of the
same subscription. Each subscription's next renewal is then scored with the
history it will have at that point, and its current EUR MRR is weighted by
the predicted failure probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import revenue as revenue_ops
from contrail.operators.core import latest_per_key, running_total_before
from contrail.session import work_dir

CATEGORICAL = ["client_code", "currency_native", "billing_period", "phase", "product_family"]
NUMERIC = ["prior_invoice_attempts", "prior_subscription_failures", "log_amount"]
# Category label for a missing value (MLlib rejects empty names).
MISSING = "(none)"


def delivered_once(events: DataFrame) -> DataFrame:
    """One row per event id, so that a re-delivered failure is not its own history.

    Copies that differ keep the earliest time; rows without an id stay.
    """
    once = latest_per_key(events.where(F.col("event_id").isNotNull()), ["event_id"], [F.col("event_ts_utc")], largest=False)
    return once.select(*events.columns).union(events.where(F.col("event_id").isNull()))


def outcome_features(events: DataFrame) -> DataFrame:
    """Per staged event with a known outcome: the model features and ``label``
    (1.0 for a failed renewal).

    History features count earlier events of the same invoice and earlier
    failures of the same subscription; they are computed as skew-safe running
    totals, so one very busy invoice or subscription does not land in one task.
    """
    return features_of(delivered_once(events))


def features_of(renewals: DataFrame) -> DataFrame:
    """``outcome_features`` of events that hold each event id once."""
    known = renewals.where(F.col("is_success").isNotNull() & F.col("event_ts_utc").isNotNull())
    known = running_total_before(known, "invoice_id", F.lit(1), "event_ts_utc", "event_id",
                                 "prior_invoice_attempts")
    known = running_total_before(known, "subscription_id", (~F.col("is_success")).cast("int"), "event_ts_utc",
                                 "event_id", "prior_subscription_failures")
    return revenue_ops.with_billing_period(known).select(
        "event_id", "subscription_id", "event_ts_utc", "amount_native",
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in
          ["client_code", "currency_native", "billing_period", "phase"]],
        F.coalesce(F.regexp_extract("base_product", r"^([A-Z]+-[A-Z]+-[A-Z]+)", 1), F.lit(MISSING))
         .alias("product_family"),
        "prior_invoice_attempts",
        "prior_subscription_failures",
        F.log1p(F.greatest(F.coalesce(F.col("amount_native").cast("double"), F.lit(0.0)), F.lit(0.0)))
         .alias("log_amount"),
        (~F.col("is_success")).cast("double").alias("label"),
    )


def failure_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def time_split(features: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Split at the ``train_share`` quantile of event time: learn from the past,
    check on the later events."""
    seconds = F.unix_seconds(F.to_timestamp("event_ts_utc"))
    cutoff = features.select(seconds.alias("s")).approxQuantile("s", [train_share], 0.001)[0]
    return features.where(seconds < cutoff), features.where(seconds >= cutoff)


def fit_failure_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline. The features are persisted for the duration of the fit
    (the indexer pass and every optimiser iteration read them), then released;
    a lost cached block is recomputed from its lineage."""
    cached = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return failure_pipeline().fit(cached)
    finally:
        cached.unpersist()


def failure_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def holdout_quality(model: PipelineModel, holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out area under ROC and log loss of the model and of the base rate."""
    scored = failure_probability(model.transform(holdout))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-12

    def log_loss(p):
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

    losses = scored.agg(F.avg(log_loss(F.col("failure_probability"))).alias("model_log_loss"),
                        F.avg(log_loss(F.lit(base))).alias("base_rate_log_loss"),
                        F.count(F.lit(1)).alias("holdout_events"))
    return losses.select(F.lit(auc).alias("holdout_auc"), "model_log_loss", "base_rate_log_loss",
                         "holdout_events")


def upcoming_renewals(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Each subscription's next expected renewal after its latest successful one.

    ``events`` holds each event id once.

    The next renewal month is the latest recognition month plus the billing
    period; the history features are those the subscription has by then. Only
    renewals due in the month of the newest event or later are still to come.
    """
    newest = events.agg(F.trunc(F.max("event_ts_utc"), "month").alias("month")).first().month
    latest = latest_per_key(
        fact.where(F.col("subscription_id").isNotNull() & F.col("recognition_month").isNotNull()),
        ["subscription_id"], [F.col("recognition_month")],
        payload=["recognition_month", "client_code", "currency_native", "billing_period", "base_product",
                 "amount_native", "mrr_eur"])
    phase = latest_per_key(events.where(F.col("subscription_id").isNotNull()), ["subscription_id"],
                           [F.col("event_ts_utc")], payload=["phase"])
    failures = events.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(
        F.count_if(~F.col("is_success")).cast("double").alias("prior_subscription_failures"))
    months = (F.when(F.col("billing_period") == "QUARTERLY", F.lit(3))
              .when(F.col("billing_period") == "ANNUAL", F.lit(12)).otherwise(F.lit(1)))
    return (
        latest.join(phase, "subscription_id", "left").join(failures, "subscription_id", "left")
        .select("subscription_id", "mrr_eur",
                F.coalesce(F.col("client_code"), F.lit(MISSING)).alias("client_code"),
                F.coalesce(F.col("currency_native"), F.lit(MISSING)).alias("currency_native"),
                "billing_period",
                F.coalesce(F.col("phase"), F.lit(MISSING)).alias("phase"),
                F.coalesce(F.regexp_extract("base_product", r"^([A-Z]+-[A-Z]+-[A-Z]+)", 1), F.lit(MISSING))
                 .alias("product_family"),
                F.lit(0.0).alias("prior_invoice_attempts"),
                F.coalesce(F.col("prior_subscription_failures"), F.lit(0.0)).alias("prior_subscription_failures"),
                F.log1p(F.greatest(F.coalesce(F.col("amount_native").cast("double"), F.lit(0.0)), F.lit(0.0)))
                 .alias("log_amount"),
                F.add_months("recognition_month", months).alias("next_renewal_month"))
        .where(F.col("next_renewal_month") >= F.lit(newest))
    )


def renewal_failure_risk(events: DataFrame, fact: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Upcoming renewals with their failure probability and EUR MRR at risk.

    Repeated deliveries are removed once, into the work folder, since the model and
    the scores read the events several times.
    """
    path = work_dir(events.sparkSession, "renewals")
    delivered_once(events).write.parquet(path)
    renewals = events.sparkSession.read.parquet(path)
    model = model or fit_failure_model(features_of(renewals))
    scored = failure_probability(model.transform(upcoming_renewals(renewals, fact)))
    return scored.select(
        "subscription_id", "client_code", "billing_period", "next_renewal_month",
        F.col("failure_probability").cast("double").alias("failure_probability"),
        "mrr_eur",
        (F.col("mrr_eur") * F.col("failure_probability").cast("decimal(10,9)")).cast("decimal(38,6)")
         .alias("expected_mrr_eur_at_risk"),
    )
