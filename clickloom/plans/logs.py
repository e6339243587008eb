"""Plans for reading, validating, subsetting and loading uploaded raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.functions.fields import VALID
from clickloom.operators import heads, parsing
from clickloom.runtime.frames import create_local_df, union_all
from clickloom.runtime.storage import (
    checkpoint_df,
    make_unique_path,
    list_dir,
    report_rejects,
)
from clickloom.schema import LOG_COLUMNS, WAREHOUSE_SCHEMA
from clickloom.sources import archive, text, warehouse
from clickloom.sources.subsets import load_subsets
from clickloom.sources.tables import read_table

# Maximum number of lines taken from each log file for each trial subset.
SUBSET_LINES = {"small": 10, "large": 100_000_000}


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log files into 40 typed columns, tolerating malformed lines."""
    log_path = archive.restore_log(read_table(spark, data_dir, "log_lines"))
    return text.read_click_log(spark, log_path, line_sep=archive.LINE_SEP)


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's error counts, first invalid line and whether it can be loaded."""
    uploads_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("log_files", "log_lines")
    )
    return parsing.validate_uploads(uploads_df, lines_df)


def cut_log_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the small and large trial subsets from the first lines of each log file."""
    lines_df = read_table(spark, data_dir, "log_lines")
    output_dir = make_unique_path(spark, "subsets")
    subset_df = heads.head_of_each_file(lines_df, max(SUBSET_LINES.values()))
    subset_dfs = []
    for name, max_lines in sorted(SUBSET_LINES.items(), key=lambda item: -item[1]):
        subset_df = checkpoint_df(subset_df.filter(col("line_no") <= max_lines))
        text.write_lines(subset_df, f"{output_dir}/{name}", folders=["file_id"])
        subset_dfs.append(
            subset_df.select(lit(name).alias("subset"), "file_id", "line_no", "line")
        )
    return union_all(subset_dfs)


def head_of_whole_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first half of all uploaded lines, in upload and line order."""
    uploads_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("log_files", "log_lines")
    )
    head_df = checkpoint_df(
        heads.head_of_concatenated_files(lines_df, uploads_df, percent=50)
    )
    text.write_lines(head_df, make_unique_path(spark, "head"))
    return head_df.select("line_no", "file_id", "line_id", "line")


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's latest valid upload into the warehouse, rejecting invalid uploads in full."""
    uploads_dir = archive.restore_uploads(read_table(spark, data_dir, "log_lines"))
    result = warehouse.load_uploads(
        read_table(spark, data_dir, "log_files"),
        archive.read_uploads(spark, uploads_dir),
        warehouse.create_unique_namespace(spark),
        "clicks",
    )
    report_rejects(result.rejected, "damaged uploads")
    return result.rows


def load_log_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subset each stored log file, load the small subset as a smoke test, then the large one."""
    uploads_dir = archive.restore_uploads(
        archive.sort_lines(read_table(spark, data_dir, "log_lines"))
    )
    file_ids = [
        int(name.split("=")[1]) for name in list_dir(spark, uploads_dir) if "=" in name
    ]
    file_id_by_table = {
        f"log_{file_id}".replace("-", "minus_"): file_id for file_id in file_ids
    }
    log_paths = {
        table: f"{uploads_dir}/file_id={file_id}"
        for table, file_id in file_id_by_table.items()
    }
    namespace = warehouse.create_unique_namespace(spark)
    subset_by_table = load_subsets(
        spark, log_paths, SUBSET_LINES, make_unique_path(spark, "subsets"), namespace
    )
    table_dfs = [
        create_local_df(
            spark, [], f"file_id bigint, subset string, {WAREHOUSE_SCHEMA.toDDL()}"
        )
    ]
    for table, subset in subset_by_table.items():
        source_exprs = (
            f"bigint({file_id_by_table[table]}) AS file_id",
            f"'{subset}' AS subset",
        )
        table_dfs.append(
            spark.table(f"{namespace}.{table}").selectExpr(*source_exprs, "*")
        )
    return union_all(table_dfs)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into the warehouse, quarantine invalid ones and report each outcome."""
    result = warehouse.load_with_quarantine(
        read_table(spark, data_dir, "log_lines", spread=True),
        warehouse.create_unique_namespace(spark),
        "clicks",
        make_unique_path(spark, "quarantine"),
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in LOG_COLUMNS)
    id_cols = ("line_id", "file_id")
    valid_df = result.rows.selectExpr(
        *id_cols, f"'{VALID}' AS outcome", f"{null_count_sql} AS null_fields"
    )
    rejected_df = result.rejected.selectExpr(
        *id_cols, "fault AS outcome", "line AS bad_line"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)
