"""Evaluation metrics for completed runs, computed from their holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import auc, curves, metrics
from clickloom.sources.tables import read_table
from clickloom.training.calibration import recalibrate

_PER_RUN = ("run_id",)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix counts for each run."""
    return metrics.accuracy(_read_valid_scores(spark, data_dir), _PER_RUN)


def log_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's log loss with a baseline that always predicts its click rate."""
    return metrics.log_loss(_read_valid_scores(spark, data_dir), _PER_RUN)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed click rates in 20 probability bins per run."""
    return metrics.calibration_bins(_read_valid_scores(spark, data_dir), _PER_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve."""
    return curves.roc_curve(_read_valid_scores(spark, data_dir), _PER_RUN)


def roc_curve_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ROC curve to about 1,000 points for plotting."""
    return curves.downsampled_roc_curve(_read_valid_scores(spark, data_dir), _PER_RUN)


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return auc.area_under_roc(_read_valid_scores(spark, data_dir), _PER_RUN)


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within about 0.001 using 1,000 bins, without shuffling rows."""
    return auc.binned_area_under_roc(_read_valid_scores(spark, data_dir), _PER_RUN)


def auc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC, to separate real gains from noise."""
    return curves.auc_interval(_read_valid_scores(spark, data_dir), _PER_RUN)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's area under the precision-recall curve."""
    return curves.average_precision(_read_valid_scores(spark, data_dir), _PER_RUN)


def best_accuracy_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's accuracy and compare it with 0.5."""
    return curves.best_threshold(_read_valid_scores(spark, data_dir), _PER_RUN)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift by score decile for each run."""
    return curves.decile_gains(_read_valid_scores(spark, data_dir), _PER_RUN)


def recalibrate_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a slope and intercept per run to calibrate probabilities to observed click rates."""
    return recalibrate(_read_valid_scores(spark, data_dir), "run_id")
