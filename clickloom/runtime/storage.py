"""Helpers for shared cluster storage and small-file I/O on Hadoop-compatible file systems."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clickloom.runtime.session import session_setting

logger = logging.getLogger(__name__)

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Marker subdirectory that identifies an output directory and holds its staged writes and backups.
# Spark ignores names with a leading underscore when reading.
_OUTPUT_MARK = "_clickloom_outputs"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="clickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/clickloom/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint_df``, but use Parquet for smaller files, filter pushdown and column pruning.

    Shuffle files for ``df`` are cleaned up immediately, since they will not be read again.
    """
    path = make_unique_path(df.sparkSession, purpose)
    with session_setting(df.sparkSession, _FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_rejects(rejected_df: DataFrame, description: str) -> None:
    """If any input was rejected, write a CSV report to the shared directory and log a warning."""
    if count := rejected_df.count():
        report_path = make_unique_path(rejected_df.sparkSession, "rejects")
        rejected_df.write.csv(report_path, header=True)
        logger.warning(
            "Left out %d %s; they are listed in %s", count, description, report_path
        )


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Write a small file atomically. An existing file is never overwritten."""
    fs, target_path = _locate(spark, f"{folder}/{name}")
    if fs.exists(target_path):
        raise FileExistsError(f"{folder}/{name}")
    _, temp_path = _locate(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not publish {folder}/{name}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _move_entries(
    spark: SparkSession, names: list[str], source: str, target: str
) -> None:
    for name in names:
        fs, source_path = _locate(spark, f"{source}/{name}")
        if not fs.rename(source_path, _locate(spark, f"{target}/{name}")[1]):
            raise OSError(f"Could not move {source}/{name} to {target}")


def replace_output(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Replace the output in ``folder``, moving any previous output to a backup directory.

    The marker is created first and rows are written to a hidden staging directory, so an
    interrupted write leaves the previous output intact and can always be retried. Raises
    ``FileExistsError`` if ``folder`` is non-empty and has no marker.
    """
    names = list_dir(spark, folder)
    marker_dir = f"{folder}/{_OUTPUT_MARK}"
    if names and _OUTPUT_MARK not in names:
        raise FileExistsError(f"{folder} holds files that are not an earlier output.")
    make_dirs(spark, marker_dir)
    staging_dir, backup_dir = (
        f"{marker_dir}/{prefix}-{uuid.uuid4().hex}" for prefix in ("draft", "replaced")
    )
    writer.save(staging_dir)
    if previous_entries := [name for name in names if name != _OUTPUT_MARK]:
        make_dirs(spark, backup_dir)
        _move_entries(spark, previous_entries, folder, backup_dir)
    _move_entries(spark, list_dir(spark, staging_dir), staging_dir, folder)
