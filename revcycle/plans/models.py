"""Predictive models trained and scored on Spark: denial risk at submission and days to payment.

Both split by submission date (train before the cut, score the rest), so a model never sees the period it is
judged on. Denial risk uses only what is known when the claim is submitted; outcome columns (status, amounts
allowed or paid, acknowledgments, payment dates) never enter. Days to payment may also use the remittance's amounts
and method, never its dates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import key_to_date
from revcycle.plans.common import by_claim, current, dim
from revcycle.session import checkpoint_root

TRAIN_BEFORE = 20250701


def _encoded(categories: list[str], numbers: list[str]) -> list:
    """Pipeline stages that gather one-hot encoded categories (unseen values have their own slot) and numbers in
    ``features``."""
    index, onehot = [f"{c}_ix" for c in categories], [f"{c}_oh" for c in categories]
    return [StringIndexer(inputCols=categories, outputCols=index, handleInvalid="keep"),
            OneHotEncoder(inputCols=index, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=onehot + numbers, outputCol="features")]


def _log_amount(name: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))


def denial_features(claims: DataFrame, claim_lines: DataFrame, patients: DataFrame, providers: DataFrame,
                    payers: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """Adjudicated current claims (Paid, Partial Pay, Denied) with submission-time features and the label.

    Line features are aggregated per claim on the ``ClaimKey`` partitioning shared with the claims."""
    cur = current(claims, "PatientKey", "PayerKey", "ProviderKey", "ClaimStatus", "TotalBilledAmount", "PriorAuthNumber",
                  "ServiceDateKey", "SubmissionDateKey").filter(F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES))
    lines = by_claim(claim_lines, "ClaimLineKey", "ProcedureCodeKey", "Units").join(
        dim(procedure_codes, "ProcedureCodeKey", "Category"), "ProcedureCodeKey", "left")
    per_claim = lines.groupBy("ClaimKey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Category") == "Laboratory").alias("lab_lines"),
        F.count_if(F.col("Category") == "Orthopedics").alias("ortho_lines"),
        F.count_if(F.col("Category") == "Cardiology").alias("cardio_lines"))
    people = patients.select("PatientKey", "DateOfBirth", "Gender", "PrimaryPayerKey").dropDuplicates(["PatientKey"])
    x = (cur.join(per_claim, "ClaimKey", "left")
         .join(people, "PatientKey", "left")
         .join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left")
         .join(dim(payers, "PayerKey", "PayerType"), "PayerKey", "left"))
    lag = F.datediff(key_to_date("SubmissionDateKey"), key_to_date("ServiceDateKey"))
    age = F.datediff(key_to_date("ServiceDateKey"), "DateOfBirth") / 365.25
    return x.select(
        "ClaimKey", "SubmissionDateKey",
        F.coalesce("Gender", F.lit("unknown")).alias("gender"),
        F.coalesce(age, F.lit(40.0)).alias("age"),
        (~F.col("PayerKey").eqNullSafe(F.col("PrimaryPayerKey"))).cast("double").alias("other_payer"),
        F.col("PayerKey").cast("string").alias("payer"),
        F.coalesce("Specialty", F.lit("unknown")).alias("specialty"),
        F.coalesce("PayerType", F.lit("unknown")).alias("payer_type"),
        F.col("PriorAuthNumber").isNotNull().cast("double").alias("prior_auth"),
        _log_amount("TotalBilledAmount").alias("log_billed"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("lab_lines"), F.lit(0)).cast("double").alias("lab_lines"),
        F.coalesce(F.col("ortho_lines"), F.lit(0)).cast("double").alias("ortho_lines"),
        F.coalesce(F.col("cardio_lines"), F.lit(0)).cast("double").alias("cardio_lines"),
        F.least(F.coalesce(lag, F.lit(0)), F.lit(365)).cast("double").alias("submission_lag"),
        (F.coalesce(lag, F.lit(0)) > 30).cast("double").alias("late"),
        (F.col("ClaimStatus") == "Denied").cast("double").alias("label"))


def denial_risk_model(claims: DataFrame, claim_lines: DataFrame, patients: DataFrame, providers: DataFrame,
                      payers: DataFrame, procedure_codes: DataFrame, train_before: int = TRAIN_BEFORE,
                      reg: float = 0.001) -> DataFrame:
    """Fit a logistic regression on claims submitted before ``train_before`` and score the later ones.

    Categories are payer, payer type, specialty and the patient's gender; numbers are the patient's age, whether
    another than the patient's primary payer is billed, prior authorization, log billed, line counts by category and
    submission lag.
    Training is distributed (MLlib aggregates gradients across partitions)."""
    # Fitting makes several passes (indexers, encoder, optimizer iterations); the feature table is
    # materialized once in the shared checkpoint folder so no pass recomputes the joins.
    checkpoint_root(claims.sparkSession)
    data = denial_features(claims, claim_lines, patients, providers, payers, procedure_codes).checkpoint(eager=True)
    train = data.filter(F.col("SubmissionDateKey") < train_before)
    holdout = data.filter(F.col("SubmissionDateKey") >= train_before)
    stages = _encoded(["payer", "payer_type", "specialty", "gender"],
                      ["age", "other_payer", "prior_auth", "log_billed", "lines", "lab_lines", "ortho_lines",
                       "cardio_lines", "submission_lag", "late"])
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100,
                                     standardization=True))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(holdout)
    return scored.select("ClaimKey", vector_to_array("probability")[1].alias("DenialScore"))


def payer_denial_share_baseline(claims: DataFrame, payers: DataFrame, train_before: int = TRAIN_BEFORE
                                ) -> DataFrame:
    """The baseline score: each holdout claim scored by its payer's denial share in training."""
    cur = current(claims, "PayerKey", "ClaimStatus", "SubmissionDateKey").filter(
        F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES))
    share = cur.filter(F.col("SubmissionDateKey") < train_before).groupBy("PayerKey").agg(
        F.avg((F.col("ClaimStatus") == "Denied").cast("double")).alias("BaselineScore"))
    return cur.filter(F.col("SubmissionDateKey") >= train_before).join(share, "PayerKey", "left").select(
        "ClaimKey", F.coalesce("BaselineScore", F.lit(0.0)).alias("BaselineScore"),
        (F.col("ClaimStatus") == "Denied").cast("int").alias("label"))


def days_to_payment_model(payments: DataFrame, claims: DataFrame, payers: DataFrame, providers: DataFrame,
                          train_before: int = TRAIN_BEFORE) -> DataFrame:
    """Predict days to payment for remittances of claims submitted on or after ``train_before``.

    Days scatter around a center of their payer, with a long tail. The model starts from the payer's median in the
    training period (for payers unseen there, the payer type's or the overall one) and adds a linear regression of the
    deviation from it on the provider's specialty, payer type, payment method, weekday of submission, amounts and
    submission lag. Its Huber loss keeps the tail from pulling predictions up. Without training rows predictions are
    NULL."""
    pay = by_claim(payments, "PaymentKey", "DaysToPayment", "BilledAmount", "AllowedAmount", "PaidAmount",
                   "PaymentMethod").filter(F.col("DaysToPayment").isNotNull())
    cur = current(claims, "PayerKey", "ProviderKey", "ServiceDateKey", "SubmissionDateKey")
    submitted = key_to_date("SubmissionDateKey")
    lag = F.datediff(submitted, key_to_date("ServiceDateKey"))
    checkpoint_root(payments.sparkSession)
    x = (pay.join(cur, "ClaimKey").join(dim(payers, "PayerKey", "PayerType"), "PayerKey", "left")
         .join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left")
         .select("PaymentKey", "PayerKey", "PayerType", "SubmissionDateKey", F.col("DaysToPayment").cast("double").alias("days"),
                 F.coalesce("PayerType", F.lit("unknown")).alias("payer_type"),
                 F.coalesce("Specialty", F.lit("unknown")).alias("specialty"),
                 F.coalesce("PaymentMethod", F.lit("unknown")).alias("method"),
                 F.coalesce(F.dayofweek(submitted).cast("string"), F.lit("unknown")).alias("weekday"),
                 _log_amount("BilledAmount").alias("log_billed"), _log_amount("AllowedAmount").alias("log_allowed"),
                 _log_amount("PaidAmount").alias("log_paid"),
                 F.least(F.coalesce(lag, F.lit(0)), F.lit(365)).cast("double").alias("submission_lag"))
         .checkpoint(eager=True))
    train = x.filter(F.col("SubmissionDateKey") < train_before)
    by_payer = train.groupBy("PayerKey").agg(F.percentile("days", 0.5).alias("_m_payer"))
    by_type = train.groupBy("PayerType").agg(F.percentile("days", 0.5).alias("_m_type"))
    overall = train.agg(F.percentile("days", 0.5)).first()[0]
    if overall is None:
        return x.filter(F.col("SubmissionDateKey") >= train_before).select(
            "PaymentKey", F.lit(None).cast("double").alias("PredictedDays"))
    # Medians have one row per payer or type, so adaptive execution broadcasts them at run time.
    centered = (x.join(by_payer, "PayerKey", "left").join(by_type, "PayerType", "left")
                .withColumn("center", F.coalesce("_m_payer", "_m_type", F.lit(overall)))
                .withColumn("deviation", F.col("days") - F.col("center")).checkpoint(eager=True))
    stages = _encoded(["payer_type", "specialty", "method", "weekday"],
                      ["log_billed", "log_allowed", "log_paid", "submission_lag"])
    stages.append(LinearRegression(labelCol="deviation", predictionCol="shift", loss="huber", regParam=0.01))
    model = Pipeline(stages=stages).fit(centered.filter(F.col("SubmissionDateKey") < train_before))
    return model.transform(centered.filter(F.col("SubmissionDateKey") >= train_before)).select(
        "PaymentKey", F.greatest(F.col("center") + F.col("shift"), F.lit(0.0)).alias("PredictedDays"))
