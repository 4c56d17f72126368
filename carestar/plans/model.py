"""Claim denial model: a Spark ML pipeline trained on labelled claims, scoring every claim.

Features use only what is known when a claim is filed: payer, payer type, billed amount,
department, provider, days from service to claim, and whether the patient id is missing.
Labels: ``Denied`` is 1, ``Paid`` and ``Partially Paid`` are 0, ``Pending`` is unlabelled.
A fixed fifth of claims, chosen by a hash of the claim id, is held out from training so
that the model's ranking quality can be measured on claims it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import parse_date, parse_decimal

CATEGORICAL = ("PayorID", "PayorType", "DeptID", "ProviderID")
NUMERIC = ("log_amount", "claim_lag_days", "patient_missing", "amount_missing", "lag_missing")


def held_out(claim_id: Column, folds: int = 5) -> Column:
    """True for the fold of claims kept out of training (a stable hash of the claim id)."""
    return F.pmod(F.xxhash64(claim_id), F.lit(folds)) == 0


def label(status: Column) -> Column:
    """1 for a denied claim, 0 for a paid or partly paid one, NULL otherwise."""
    return (
        F.when(status == "Denied", F.lit(1.0))
        .when(status.isin("Paid", "Partially Paid"), F.lit(0.0))
    )


def claim_features(claims: DataFrame) -> DataFrame:
    """Model inputs per claim; text categories keep NULL as their own ``(missing)`` level."""
    amount = parse_decimal("ClaimAmount")
    lag = F.datediff(parse_date("ClaimDate"), parse_date("ServiceDate"))
    return claims.select(
        "datasource",
        "ClaimID",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(lag, F.lit(0)).cast("double").alias("claim_lag_days"),
        F.col("PatientID").isNull().cast("double").alias("patient_missing"),
        amount.isNull().cast("double").alias("amount_missing"),
        lag.isNull().cast("double").alias("lag_missing"),
        label(F.col("ClaimStatus")).alias("label"),
    )


def pipeline(reg: float = 0.01) -> Pipeline:
    """Indexers, one-hot encoder, assembler and a regularised logistic regression."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assemble, lr])


def train(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on labelled claims outside the held-out fold."""
    train_rows = features.where(F.col("label").isNotNull() & ~held_out(F.col("ClaimID")))
    return pipeline(reg).fit(train_rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``p_denied`` for every claim, pending ones included."""
    out = model.transform(features)
    return out.select("datasource", "ClaimID", vector_to_array("probability")[1].alias("p_denied"))


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on labelled claims of the held-out fold."""
    test = features.where(F.col("label").isNotNull() & held_out(F.col("ClaimID")))
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
