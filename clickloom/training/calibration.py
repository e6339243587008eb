"""Per-group probability calibration against observed click rates (Platt scaling)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

from clickloom.functions.logistic import log_loss
from clickloom.kernels.correction import CORRECTION_SCHEMA, fit_correction
from clickloom.schema import LABEL

_CLIP_EPSILON = 1e-6

# Bin width for aggregating log odds. Clipped log odds are within 13.9 of zero, so a group has under
# 115,000 bins regardless of row count, and the loss error is at most the cube of the bin width.
_BIN_WIDTH = 2.0**-11


def recalibrate(scored_df: DataFrame, by: str, penalty: float = 1e-4) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` per group to apply to the log odds of ``probability``.

    The fit minimises mean log-loss + penalty / 2 * slope^2. Rows are binned in a single pass, and
    all iterations run on the bins. Groups with only one distinct label or score cannot be fitted.
    """
    clipped = least(greatest("probability", lit(_CLIP_EPSILON)), lit(1 - _CLIP_EPSILON))
    log_odds = col("x")
    bins_df = (
        scored_df.withColumn("x", log(clipped / (1 - clipped)))
        .groupBy(by, LABEL, floor(log_odds / _BIN_WIDTH).alias("cell"))
        .agg(
            count("*").alias("n_rows"),
            avg(log_odds).alias("mean"),
            stddev_pop(log_odds).alias("sd"),
            F.min(log_odds).alias("lowest"),
            F.max(log_odds).alias("highest"),
            F.sum(log_loss(log_odds, col(LABEL))).alias("loss"),
        )
    )
    schema = f"{by} {scored_df.schema[by].dataType.simpleString()}, {CORRECTION_SCHEMA}"
    return bins_df.groupBy(by).applyInArrow(
        lambda group: fit_correction(by, penalty, group), schema
    )
