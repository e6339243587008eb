"""Click model training queries, from single experiments to multi-run studies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.values import is_labelled
from clickloom.operators.sampling import split_train_test
from clickloom.operators.scoring import score
from clickloom.plans.logs import SUBSET_LINES
from clickloom.runtime.frames import create_local_df
from clickloom.runtime.storage import make_unique_path
from clickloom.schema import (
    CATEGORY_COLUMNS,
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    LEDGER_SCHEMA,
    LOG_COLUMNS,
    NATURAL_KEY,
)
from clickloom.settings import Settings
from clickloom.sources import archive
from clickloom.sources.model_store import load_model, save_model, saved_models
from clickloom.sources.tables import read_table
from clickloom.sources.text import write_head_lines
from clickloom.sources.warehouse import create_unique_namespace, load_with_quarantine
from clickloom.training import fit, refit, search, studies, sweeps, trees
from clickloom.training.dataset import hashed_dataset
from clickloom.training.experiment import run_experiment, run_on_log
from clickloom.training.splits import NO_HOLDOUT

_WITH_AND_WITHOUT_LABEL = {"without_label": FEATURE_COLUMNS, "with_label": LOG_COLUMNS}


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions", spread=True)


def train_evaluate_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log, hash, split, fit, evaluate, and append the run to a ledger."""
    files = archive.restore_log(read_table(spark, data_dir, "log_lines"))
    record = run_on_log(
        spark, files, make_unique_path(spark, "ledger"), line_sep=archive.LINE_SEP
    )
    return create_local_df(spark, [record], LEDGER_SCHEMA)


def train_on_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the experiment on a seeded random split."""
    record = run_experiment(
        _read_impressions(spark, data_dir),
        ledger_path=make_unique_path(spark, "ledger"),
    )
    return create_local_df(spark, [record], LEDGER_SCHEMA)


def train_on_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the large log subset and record runs with and without the label as a feature."""
    files = archive.restore_log(
        archive.sort_lines(read_table(spark, data_dir, "log_lines"))
    )
    subset_path = make_unique_path(spark, "subset")
    ledger_path = make_unique_path(spark, "ledger")
    write_head_lines(spark, files, subset_path, SUBSET_LINES["large"])
    run = partial(
        run_on_log,
        spark,
        subset_path,
        ledger_path,
        line_sep=archive.LINE_SEP,
        split="random",
    )
    records = [
        (name, *run(input_cols=cols)) for name, cols in _WITH_AND_WITHOUT_LABEL.items()
    ]
    return create_local_df(
        spark, records, f"feature_set string, {LEDGER_SCHEMA.toDDL()}"
    )


def train_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid log lines into the warehouse, then run and record the experiment on them."""
    lines_df = read_table(spark, data_dir, "log_lines", spread=True)
    namespace = create_unique_namespace(spark)
    load_result = load_with_quarantine(
        lines_df, namespace, "clicks", make_unique_path(spark, "quarantine")
    )
    ledger_path = make_unique_path(spark, "ledger")
    record = run_experiment(
        load_result.rows, ledger_path=ledger_path, key_cols=["line_id"]
    )
    return create_local_df(spark, [record], LEDGER_SCHEMA)


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then reload it and score the held-out impressions."""
    train_df, test_df = split_train_test(
        _read_impressions(spark, data_dir).filter(is_labelled()), ["row_id"]
    )
    fit_result = fit.fit_logistic(train_df)
    if fit_result is None:
        schema = "row_id bigint, label int, probability double, prediction int"
        return create_local_df(spark, [], schema)
    model_dir = make_unique_path(spark, "model")
    save_model(spark, fit_result.model, model_dir)
    scored_df = score(test_df, load_model(spark, model_dir), ["row_id", LABEL])
    return scored_df.selectExpr("row_id", "int(label)", "probability", "prediction")


def train_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest to compare with the linear model, save it, and score held-out impressions."""
    train_df, test_df = split_train_test(
        _read_impressions(spark, data_dir).filter(is_labelled()), ["row_id"]
    )
    forest = trees.fit_forest(train_df)
    if forest is None:
        return create_local_df(
            spark, [], "row_id bigint, label int, probability double"
        )
    model_dir = make_unique_path(spark, "forest")
    trees.save_forest(forest, model_dir)
    scored_df = trees.score_forest(
        test_df, trees.load_forest(spark, model_dir), ["row_id", LABEL]
    )
    return scored_df.selectExpr("row_id", "int(label)", "probability")


def fit_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full-width model with the default L2 penalty and return its weights."""
    return fit.fit_feature_weights(_read_impressions(spark, data_dir))


def fit_lasso_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full-width model with the L1 penalty, for a sparse model that is cheap to serve."""
    return fit.fit_feature_weights(
        _read_impressions(spark, data_dir), Settings(elastic_net_param=1.0)
    )


def fit_numeric_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, interpretable model on the 13 count features with L2, mixed and L1 penalties."""
    return fit.fit_count_feature_weights(
        _read_impressions(spark, data_dir), [0.0, 0.5, 1.0]
    )


def fit_with_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fit after 20 iterations, resume from checkpoint, and return the objective history."""
    checkpoint_dir = make_unique_path(spark, "fit")
    with hashed_dataset(_read_impressions(spark, data_dir)) as dataset:
        refit.resumable_fit(dataset, checkpoint_dir, stop_after=20)
        history = refit.resumable_fit(dataset, checkpoint_dir)
    n_train = dataset.sizes[NO_HOLDOUT].train.rows
    records = [
        (iteration, n_train, objective) for iteration, objective in history.items()
    ]
    return create_local_df(
        spark, records, "iteration int, n_train bigint, objective double"
    )


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the latest model on the current log, save it, and report the objective change."""
    impressions = _read_impressions(spark, data_dir)
    records = []
    for saved_model in saved_models(spark, data_dir, newest=1):
        if refit_result := refit.warm_start(
            impressions, saved_model.in_memory(), Settings(max_iter=100)
        ):
            model, *metrics = refit_result
            save_model(spark, model, make_unique_path(spark, "model"))
            records.append((saved_model.model_id, *metrics))
    schema = "model_id bigint, n_train bigint, start_objective double, final_objective double"
    return create_local_df(spark, records, schema)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic net path from strong to weak penalty to compare sparsity and quality."""
    return studies.penalty_path(
        _read_impressions(spark, data_dir), [0.1, 0.03, 0.01, 0.003], 0.5
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the regularization strength by three-fold cross-validation."""
    return studies.cross_validate(
        _read_impressions(spark, data_dir), [0.01, 0.1, 1.0], folds=3
    )


def subset_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by running the experiment on increasingly large log prefixes."""
    ledger_path = make_unique_path(spark, "ledger")
    return studies.learning_curve(
        _read_impressions(spark, data_dir), [10, 30, 100], ledger_path
    )


def hash_width_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment at four hash widths to compare quality lost to collisions and runtime."""
    widths = [2**10, 2**14, 2**18, 2**22]
    ledger_path = make_unique_path(spark, "ledger")
    return studies.width_curve(_read_impressions(spark, data_dir), widths, ledger_path)


def rolling_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the last three days, training on all earlier days to mirror production."""
    return studies.backtest(_read_impressions(spark, data_dir), n_days=3)


def per_day_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record a separate experiment for each day of the log."""
    return studies.daily_experiments(
        _read_impressions(spark, data_dir), make_unique_path(spark, "ledger")
    )


def label_leak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how label leakage (hashing the label with the features) inflates the metrics."""
    return studies.compare_feature_sets(
        _read_impressions(spark, data_dir), _WITH_AND_WITHOUT_LABEL
    )


def column_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on numeric, categorical and all features to measure each group's contribution."""
    feature_sets = {
        "numeric": COUNT_COLUMNS,
        "categorical": CATEGORY_COLUMNS,
        "all": FEATURE_COLUMNS,
    }
    return studies.compare_feature_sets(
        _read_impressions(spark, data_dir), feature_sets
    )


def unseen_key_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on natural keys not seen during training."""
    return studies.hold_out_keys(_read_impressions(spark, data_dir), NATURAL_KEY)


def sweep_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the experiment exactly once for each requested configuration."""
    requests_df = read_table(spark, data_dir, "sweep_settings")
    return sweeps.run_sweep(
        _read_impressions(spark, data_dir),
        requests_df,
        make_unique_path(spark, "ledger"),
    )


def budgeted_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hash width and penalty on subsets for up to an hour, then fit on the full log."""
    requests = sweeps.read_requests(read_table(spark, data_dir, "sweep_settings"))
    valid_settings = [request.settings for request in requests if request.settings] or [
        Settings()
    ]
    candidates = search.build_candidate_grid(valid_settings)
    return search.budgeted_search(
        _read_impressions(spark, data_dir), candidates, budget_seconds=3600
    )
