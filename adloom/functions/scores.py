"""Column expressions for predicted probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGIT_LIMIT = 15.0
# Number of probability buckets defined by the 4,068 thresholds of the bucketed AUC.
N_SCORE_BUCKETS = 4067


def band(prob: Column) -> Column:
    """Map a probability to its score bucket, from 1 to ``N_SCORE_BUCKETS``."""
    return F.greatest(F.ceil(prob * N_SCORE_BUCKETS), F.lit(1)).cast("int")


def clip(logit: Column) -> Column:
    return F.least(F.greatest(logit, F.lit(-LOGIT_LIMIT)), F.lit(LOGIT_LIMIT))


def clipped_sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability. Clipping keeps the result strictly between 0 and 1."""
    return 1 / (1 + F.exp(-clip(logit)))


def clipped_logit(prob: Column) -> Column:
    """Convert a probability to log odds clipped to +/- ``LOGIT_LIMIT``. Inputs of 0 and 1 map to the limits."""
    logit = (
        F.when(prob <= 0, -LOGIT_LIMIT)
        .when(prob >= 1, LOGIT_LIMIT)
        .otherwise(F.log(prob / (1 - prob)))
    )
    return clip(logit)


def log_loss(label: Column, prob: Column) -> Column:
    """Compute the binary cross-entropy of a prediction. Clipping the logit keeps the loss finite."""
    return F.log1p(F.exp((1 - 2 * label) * clipped_logit(prob)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
