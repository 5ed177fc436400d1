"""Uploaded demands without anything that identifies a client.

Ids become HMAC-SHA256 tokens under a secret.  Spark writes expressions with all
their constants into plans, and plans into its event log; so the secret is bound
into a function that runs in the tasks, and no expression holds it.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def tokens(column: str, purpose: str, secret: bytes) -> Column:
    """A column's values as tokens: equal values give equal tokens, NULL stays NULL.

    Tokens for different purposes can't be matched with each other.
    """
    begun = purpose.encode() + b"\0"

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        return pd.Series([None if value is None else hmac.digest(secret, begun + value.encode(), "sha256").hex() for value in values], dtype=object)

    return token(F.col(column))


def deidentified(uploaded: DataFrame, secret: bytes | None = None) -> DataFrame:
    """One row per uploaded demand, with tokens for ids and years for dates; without a secret, a random one is used and lost."""
    secret = secret or secrets.token_bytes(32)
    up, ar = F.col("demandUploadedDate"), F.col("demandArchivedDate")
    micros = F.unix_micros(ar) - F.unix_micros(up)
    return uploaded.select(
        tokens("precedentDocumentId", "document", secret).alias("documentToken"),
        tokens("matterClientId", "client", secret).alias("clientToken"),
        "sendingFirm",
        "recipientCarrier",
        "claimCoverage",
        "lossState",
        F.year(up).alias("uploadedYear"),
        F.year(ar).alias("archivedYear"),
        ((micros - micros % DAY_MICROS) / DAY_MICROS).cast("bigint").alias("daysToArchive"),
    )
