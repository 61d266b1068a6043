"""Retention of login tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retain_tokens(tokens: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Tokens kept by the daily clean-up: drop those revoked and created more
    than ``days`` ago, or expired more than ``days`` ago. A row whose
    condition is unknown (nulls) is kept."""
    cutoff = now - F.make_interval(days=F.lit(days))
    drop = (F.col("revoked") & (F.col("created_at") < cutoff)) | (F.col("expires_at") < cutoff)
    return tokens.filter(~F.coalesce(drop, F.lit(False)))
