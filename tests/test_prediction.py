"""The days-to-close model reads its requests once, however many fits it makes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.plans import prediction as PR


def test_requests_are_computed_once_for_all_fits(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(limit):
        computed.add(1)
        return limit

    number = F.col("id")
    requests = spark.range(200).select(
        number.cast("int").alias("requestId"),
        *[F.concat(F.lit(f"{c} "), number % (3 + i)).alias(c) for i, c in enumerate(PR.CATEGORICAL)],
        counted((number * 1000).cast("double")).alias(PR.LIMITS[0]),
        *[F.lit(50_000.0).alias(c) for c in PR.LIMITS[1:]],
        F.when(number % 4 != 0, number % 30).cast("double").alias(PR.TARGET),
    )
    scored = PR.predict_claim_days_to_close(requests).collect()
    assert sorted(r.requestId for r in scored) == list(range(0, 200, 4))
    assert all(r.predictedDaysToClose is not None for r in scored)
    assert computed.value == 200
