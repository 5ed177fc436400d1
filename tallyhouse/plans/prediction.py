"""A model of how many days a verification request's claim takes to close.

Trained with Spark ML on closed requests (those with claimDaysToClose) from
carrier, accident state, coverage, request type and the policy limits, and
applied to open requests.  Categorical values are one-hot encoded (unseen
values get their own slot); limits enter as log amounts with a missing flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpointed

CATEGORICAL = ["reportingCarrier", "accidentState", "coverage", "requestType"]
LIMITS = ["biPerPersonLimit", "biPerOccurrenceLimit", "pdLimit", "umPerPersonLimits", "umPerOccurrenceLimit"]
TARGET = "claimDaysToClose"


@dataclass
class Features:
    """How requests become feature vectors; fitted on training requests."""

    indexers: list
    encoder: object
    assembler: VectorAssembler

    def of(self, df: DataFrame) -> DataFrame:
        out = _prepare(df)
        for ix in self.indexers:
            out = ix.transform(out)
        return self.assembler.transform(self.encoder.transform(out))


@dataclass
class DaysToCloseModel:
    features: Features
    regression: LinearRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        return self.regression.transform(self.features.of(df))


def _prepare(df: DataFrame) -> DataFrame:
    out = df
    for c in CATEGORICAL:
        out = out.withColumn(f"_{c}", F.coalesce(F.col(c), F.lit("(none)")))
    for c in LIMITS:
        out = out.withColumn(f"_{c}_log", F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))))
        out = out.withColumn(f"_{c}_missing", F.col(c).isNull().cast("double"))
    return out


# Regularisation strengths tried; the one with the lowest validation error is kept.
REGULARISATION = [0.01, 0.1, 1.0, 10.0, 100.0]


def train(closed: DataFrame, reg: float | None = None, seed: int = 17) -> DaysToCloseModel:
    """Fit the model on requests with a known days-to-close.

    Without ``reg``, the regularisation strength is chosen by mean absolute
    error on a held-out fifth of the training rows, then the model is refit
    on all of them.  Every fit passes over its rows several times, so the
    requests and their feature vectors are stored first.
    """
    known = checkpointed(closed.where(F.col(TARGET).isNotNull()))  # with all columns, since the split follows their order
    if reg is None:
        fit_part, check_part = known.randomSplit([0.8, 0.2], seed=seed)
        features = _fit_features(fit_part)
        fit_rows, check_rows = (checkpointed(features.of(part).select("features", TARGET)) for part in (fit_part, check_part))
        errors = {}
        for r in REGULARISATION:
            scored = _regression(fit_rows, r).transform(check_rows)
            errors[r] = scored.agg(F.avg(F.abs(F.col("prediction") - F.col(TARGET)))).collect()[0][0] or 0.0
        reg = min(errors, key=errors.get)
    features = _fit_features(known)
    return DaysToCloseModel(features, _regression(checkpointed(features.of(known).select("features", TARGET)), reg))


def _fit_features(known: DataFrame) -> Features:
    data = _prepare(known)
    indexers = []
    for c in CATEGORICAL:
        ix = StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_ix", handleInvalid="keep").fit(data)
        data = ix.transform(data)
        indexers.append(ix)
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL], outputCols=[f"_{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    ).fit(data)
    assembler = VectorAssembler(
        inputCols=[f"_{c}_vec" for c in CATEGORICAL] + [f"_{c}_log" for c in LIMITS] + [f"_{c}_missing" for c in LIMITS],
        outputCol="features",
    )
    return Features(indexers, encoder, assembler)


def _regression(rows: DataFrame, reg: float) -> LinearRegressionModel:
    return LinearRegression(featuresCol="features", labelCol=TARGET, regParam=reg, elasticNetParam=0.0).fit(rows)


def predict_claim_days_to_close(verifications: DataFrame) -> DataFrame:
    """Train on closed requests and score the open ones (no claimDaysToClose yet)."""
    requests = checkpointed(verifications.select("requestId", *CATEGORICAL, *LIMITS, TARGET))
    model = train(requests)
    open_requests = requests.where(F.col(TARGET).isNull())
    scored = model.predict(open_requests)
    return scored.select("requestId", *CATEGORICAL, F.col("prediction").alias("predictedDaysToClose"))
