"""Streaming aggregations for counts and model quality metrics.

No query sets a watermark, so late rows are never dropped. State is aggregated, so it grows with
the number of keys rather than the number of rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    unwrap_udt,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.values import count_clicks, is_labelled
from clickloom.operators.auc import binned_auc, count_labels_by_score
from clickloom.operators.features import hash_features
from clickloom.operators.metrics import accuracy_agg, filter_valid_scores
from clickloom.schema import FEATURES, LABEL, NATURAL_KEY
from clickloom.settings import DEFAULT_NUM_FEATURES
from clickloom.streaming.sinks import (
    read_last_batch,
    start_foreach_batch,
    rocksdb_state_store,
    write_batch,
)
from clickloom.streaming.upserts import read_upserted_table, upsert

# Binning can only introduce ties between probabilities less than 1 / 16384 apart.
AUC_BINS = 2**14

_COUNT_KEYS = ("log_day", NATURAL_KEY)
_HOUR_KEYS = ("run_id", "hour_start")


def start_click_counts(
    impressions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of impression and click counts per day and natural key."""
    counts = impressions.groupBy(*_COUNT_KEYS).agg(
        count("*").alias("n_samples"),
        count_if(is_labelled()).alias("n_labelled"),
        count_clicks().alias("n_clicks"),
    )
    upsert_batch = partial(upsert, folder=f"{folder}/table", keys=_COUNT_KEYS)
    with rocksdb_state_store(impressions.sparkSession):
        return start_foreach_batch(counts, upsert_batch, folder, interval, "update")


def read_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_click_counts``."""
    count_fields = "n_samples bigint, n_labelled bigint, n_clicks bigint"
    schema = f"log_day int, {NATURAL_KEY} string, {count_fields}"
    return read_upserted_table(spark, f"{folder}/table", schema, _COUNT_KEYS)


def start_hourly_accuracy(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain accuracy and calibration per run and UTC hour; late rows update past windows."""
    is_late = expr("arrived_at > scored_at + INTERVAL 1 HOUR")
    hourly_metrics = (
        filter_valid_scores(scores)
        .groupBy("run_id", window("scored_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            accuracy_agg().alias("accuracy"),
            avg(LABEL).alias("click_rate"),
            avg("probability").alias("mean_probability"),
        )
    )
    upsert_batch = partial(upsert, folder=f"{folder}/table", keys=_HOUR_KEYS)
    return start_foreach_batch(hourly_metrics, upsert_batch, folder, interval, "update")


def read_hourly_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_hourly_accuracy``."""
    return read_upserted_table(
        spark,
        f"{folder}/table",
        "run_id bigint, hour_start timestamp, n_rows bigint, n_late bigint, accuracy double,"
        " click_rate double, mean_probability double",
        _HOUR_KEYS,
    )


def start_running_auc(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write each run's AUC after every batch, using a histogram of ``AUC_BINS`` bins as state."""
    binned = filter_valid_scores(scores).withColumn(
        "bin_no", floor(col("probability") * AUC_BINS)
    )

    def write_auc(bin_counts: DataFrame, batch_id: int) -> None:
        write_batch(
            binned_auc(bin_counts, ["run_id"], "bin_no"), f"{folder}/auc", batch_id
        )

    return start_foreach_batch(
        count_labels_by_score(binned, ["run_id"], "bin_no"),
        write_auc,
        folder,
        interval,
        "complete",
    )


def read_running_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot written by ``start_running_auc``."""
    schema = "run_id bigint, n_clicks bigint, n_non_clicks bigint, auc double"
    return read_last_batch(spark, f"{folder}/auc", schema)


def start_hash_occupancy(
    impressions: DataFrame,
    folder: str,
    num_features: int = DEFAULT_NUM_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write daily and cumulative counts of first-seen feature indexes after every batch."""
    # Add a null index as a sentinel so that days with no new indexes still appear in the output.
    indexes = concat(unwrap_udt(FEATURES)["indices"], array(lit(None)))
    sentinel_day = when(col("feature_index").isNull(), col("log_day")).alias(
        "day_itself"
    )
    first_seen_days = (
        hash_features(impressions, num_features=num_features)
        .select(explode(indexes).alias("feature_index"), "log_day")
        .groupBy("feature_index", sentinel_day)
        .agg(F.min("log_day").alias("log_day"))
    )

    def write_occupancy(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = batch_df.groupBy("log_day").agg(
            count("feature_index").alias("new_indexes")
        )
        running_total = F.sum("new_indexes").over(Window.orderBy("log_day"))
        write_batch(
            daily_counts.withColumn("used_indexes", running_total),
            f"{folder}/occupancy",
            batch_id,
        )

    return start_foreach_batch(
        first_seen_days, write_occupancy, folder, interval, "complete"
    )


def read_hash_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot written by ``start_hash_occupancy``."""
    schema = "log_day int, new_indexes bigint, used_indexes bigint"
    return read_last_batch(spark, f"{folder}/occupancy", schema)
