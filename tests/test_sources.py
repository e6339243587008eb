"""Read, write, overwrite and validation tests for files, tables, ledgers and saved models."""

import math
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from clickloom.models import ClickModel
from clickloom.operators import heads
from clickloom.plans.ledger import read_run_ledger
from clickloom.runtime import storage
from clickloom.runtime.frames import create_local_df
from clickloom.runtime.session import session_setting
from clickloom.runtime.storage import checkpoint_df, get_shared_dir
from clickloom.sources import archive, ledger, text, warehouse
from clickloom.sources.model_store import load_model, save_model, saved_models
from clickloom.sources.subsets import load_subsets
from clickloom.sources.tables import TABLE_SCHEMAS, read_table
from tests.awkward_tables import BAD_LINES, START, make_log_line
from tests.helpers import read_table_rows, read_text_lines

# Synthetic, deliberately malformed lines mapped to their expected parsed rows.
DIRTY_LINES = {
    "1\t5\tab": (1.0, 5.0, "ab"),
    "0\t\t": (0.0, None, None),
    "1\tx\tcd": (1.0, None, "cd"),
    "1\t7f\t cd ": (1.0, None, " cd "),
    "0\t7": (0.0, 7.0, None),
    "1\t8\tef\textra": (1.0, 8.0, "ef"),
    "\t9\tnull": (None, 9.0, "null"),
    "2\t16777217\t00001234": (2.0, 16777216.0, "00001234"),
    '1\t"3\tq': (1.0, None, None),
    '1\t"3"\t"a\tb"': (1.0, 3.0, "a\tb"),
    '1\t"4"5\t"a\tb"c': (1.0, 45.0, "a\tbc"),
    '1\t6\t"ab" ': (1.0, 6.0, "ab "),
    '0\t1\t"open\tend': (0.0, 1.0, "open\tend"),
}


@pytest.mark.parametrize("sep", ["\t", "|", ","])
def test_reader_tolerates_malformed_lines(spark, tmp_path, sep):
    (tmp_path / "log").write_text("\r\n \n".join(DIRTY_LINES).replace("\t", sep))
    schema = StructType.fromDDL("y float, n float, c string")
    actual = text.read_click_log(spark, str(tmp_path / "log"), sep, schema).collect()
    assert actual == [
        (y, n, c and c.replace("\t", sep)) for y, n, c in DIRTY_LINES.values()
    ]


@pytest.mark.parametrize("count", [0, 10, 1234, 10**8])
def test_write_head_lines_keeps_first_lines_across_file_splits(spark, tmp_path, count):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(2000)]
    (tmp_path / "log").mkdir()
    for name, file_lines in {"day_0": lines[:700], "day_1": lines[700:]}.items():
        (tmp_path / "log" / name).write_bytes("\n".join([*file_lines, ""]).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        text.write_head_lines(
            spark, str(tmp_path / "log"), str(tmp_path / "cut"), count
        )
    assert read_text_lines(tmp_path / "cut") == lines[:count]


def test_read_head_lines_skips_files_beyond_limit(spark, tmp_path):
    (tmp_path / "day_0").write_text("a\nb\nc\n")
    # Deliberately invalid gzip, so the test fails if the file is opened.
    (tmp_path / "day_1.gz").write_text("not compressed")
    assert sorted(text.read_head_lines(spark, str(tmp_path), 2).collect()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_write_head_lines_overwrites_only_previous_output(spark, tmp_path):
    source = tmp_path / "log"
    unrelated_file = tmp_path / "other" / "notes.txt"
    source.write_text("a\nb\nc\n")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    for count in (3, 1):
        text.write_head_lines(spark, str(source), str(tmp_path / "cut"), count)
    assert read_text_lines(tmp_path / "cut") == ["a"]
    for existing_path in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError):
            text.write_head_lines(spark, str(source), str(existing_path), 1)
    with pytest.raises(ValueError, match="overlap"):
        text.write_head_lines(spark, str(tmp_path / "cut"), str(tmp_path / "cut"), 1)
    assert unrelated_file.read_text() == "kept"


def make_failing_lines_df(spark, line: str):
    """Return a DataFrame that repeats `line` and fails after some tasks have written output."""
    line_or_error = when(col("id") < 30, line).otherwise(raise_error("stopped"))
    return spark.range(32, numPartitions=16).select(line_or_error.alias("line"))


def test_interrupted_text_write_can_be_retried(spark, tmp_path, monkeypatch):
    source = tmp_path / "log"
    output_dir = tmp_path / "cut"
    source.write_text("a\nb\nc\n")
    for previous_lines in ([], ["a", "b"]):
        with pytest.raises(PySparkException, match="stopped"):
            text.write_lines(make_failing_lines_df(spark, "x"), str(output_dir))
        assert read_text_lines(output_dir) == previous_lines
        text.write_head_lines(spark, str(source), str(output_dir), 2)

    move = storage._move_entries
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            storage,
            "_move_entries",
            lambda s, names, *args: move(s, names[:1], *args) or 1 / 0,
        )
        text.write_head_lines(spark, str(source), str(output_dir), 1)
    text.write_head_lines(spark, str(source), str(output_dir), 3)
    assert [
        row.line
        for row in text.read_lines(spark, str(output_dir)).sort("line").collect()
    ] == list("abc")


def test_failed_loads_preserve_existing_rows_and_can_be_retried(spark, tmp_path):
    namespace = warehouse.create_unique_namespace(spark)
    quarantine = str(tmp_path / "bad")
    lines = create_local_df(spark, [(make_log_line(),), (BAD_LINES[0],)], "line string")
    warehouse.load_with_quarantine(lines, namespace, "clicks", quarantine)
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.load_with_quarantine(
            make_failing_lines_df(spark, "bad"), namespace, "clicks", quarantine
        )
    with pytest.raises(PySparkException, match="stopped"):
        failing_df = warehouse.cast_to_schema(
            make_failing_lines_df(spark, make_log_line())
        )
        warehouse.replace_table(failing_df, namespace, "clicks")
    assert (
        spark.table(f"{namespace}.clicks").count()
        == spark.read.parquet(quarantine).count()
        == 1
    )
    loaded = warehouse.load_with_quarantine(
        lines.union(lines), namespace, "clicks", quarantine
    )
    assert loaded.rows.count() == loaded.rejected.count() == 2


def test_table_keeps_small_subset_if_large_subset_is_rejected(spark, tmp_path, caplog):
    good = make_log_line()
    bad = BAD_LINES[0]
    namespace = warehouse.create_unique_namespace(spark)
    files = {
        "sound": [good, "", good, good],
        "late": [good, good, bad],
        "early": [bad, good],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    log_paths = {name: str(tmp_path / name) for name in files}
    for _ in range(2):
        subset_by_table = load_subsets(
            spark,
            log_paths,
            {"small": 2, "large": 3},
            str(tmp_path / "cuts"),
            namespace,
        )
        assert subset_by_table == {"sound": "large", "late": "small"}
        assert [
            spark.table(f"{namespace}.{name}").count() for name in subset_by_table
        ] == [2, 2]
    assert caplog.text.count("Refused") == 6


def test_ledger_files_are_restored_unchanged_and_header_mismatches_logged(
    spark, awkward, caplog
):
    files = {}
    for row in sorted(
        read_table_rows(awkward, "ledger_lines"), key=lambda row: row["line_no"]
    ):
        files[row["file_name"]] = files.get(row["file_name"], "") + row["line"] + "\n"
    folder = archive.restore_ledger(read_table(spark, awkward, "ledger_lines"))
    restored = [
        file.read_bytes().decode()
        for file in Path(folder.removeprefix("file:")).iterdir()
    ]
    assert sorted(restored) == sorted(files.values())
    read_run_ledger(spark, awkward)
    assert "ledger files with another header" in caplog.text


def test_head_lines_are_written_in_order_across_part_files(
    spark, medium, tmp_path, monkeypatch
):
    monkeypatch.setattr(heads, "_MIN_LINES_PER_PART", 50)
    lines, uploads = (
        read_table(spark, medium, name) for name in ("log_lines", "log_files")
    )
    upload_times = {
        row["file_id"]: row["uploaded_at"]
        for row in read_table_rows(medium, "log_files")
    }
    rows = read_table_rows(medium, "log_lines")
    rows.sort(
        key=lambda row: (upload_times[row["file_id"]], row["file_id"], row["line_id"])
    )

    head_df = checkpoint_df(heads.head_of_concatenated_files(lines, uploads, 33))
    text.write_lines(head_df, str(tmp_path / "joined"))
    assert len(list(tmp_path.glob("joined/part-*"))) > 4
    expected = [row["line"] for row in rows[: math.ceil(len(rows) * 33 / 100)]]
    assert read_text_lines(tmp_path / "joined") == expected

    text.write_lines(
        heads.head_of_each_file(lines, 500), str(tmp_path / "each"), ["file_id"]
    )
    for file_id in upload_times:
        expected = [row["line"] for row in rows if row["file_id"] == file_id][:500]
        assert read_text_lines(tmp_path / "each" / f"file_id={file_id}") == expected


def test_load_overwrites_table_unless_validation_fails(spark, tmp_path):
    def load(*lines: str) -> list:
        (tmp_path / "log").write_text("\n".join(lines).replace("\t", ","))
        warehouse.load_table(
            spark, str(tmp_path / "log"), "made_on_demand", "day_0", sep=","
        )
        return collect_rows()

    def collect_rows() -> list:
        return spark.table("made_on_demand.day_0").select("label", "col_1").collect()

    assert load(make_log_line("0"), "", make_log_line("0")) == [(False, 5.0)] * 2
    assert load(make_log_line("1", "16777217")) == [(True, 16777217.0)]
    with pytest.raises(warehouse.LoadValidationError, match="label"):
        load(make_log_line(), BAD_LINES[0])
    assert collect_rows() == [(True, 16777217.0)]
    assert load() == []


def test_later_uploads_overwrite_only_matching_file_names(spark):
    namespace = warehouse.create_unique_namespace(spark)

    def load(files: dict[int, tuple[str, list[str]]]) -> tuple[list, list]:
        uploads = [
            (n, name, START + timedelta(hours=n)) for n, (name, _) in files.items()
        ]
        lines = [
            (n, line) for n, (_, file_lines) in files.items() for line in file_lines
        ]
        loaded = warehouse.load_uploads(
            create_local_df(spark, uploads, TABLE_SCHEMAS["log_files"]),
            create_local_df(spark, lines, "file_id bigint, line string"),
            namespace,
            "clicks",
        )
        rejected_ids = [row.file_id for row in loaded.rejected.collect()]
        return (
            sorted(loaded.rows.select("file_name", "file_id").collect()),
            rejected_ids,
        )

    first = {
        file_id: (name, [make_log_line()])
        for file_id, name in enumerate(["", "a", "b", "c", "d"])
    }
    assert (
        load(first)
        == load(first)
        == ([("", 0), ("a", 1), ("b", 2), ("c", 3), ("d", 4)], [])
    )
    second = {
        5: ("a", [make_log_line()] * 2),
        6: ("b", []),
        7: ("c", [make_log_line(), BAD_LINES[0]]),
    }
    assert load(second) == ([("", 0), ("a", 5), ("a", 5), ("c", 3), ("d", 4)], [7])


def test_rerun_overwrites_table_and_quarantine(spark, tmp_path):
    namespace = warehouse.create_unique_namespace(spark)
    for copies in (3, 1):
        lines = create_local_df(
            spark, [(make_log_line(),), (BAD_LINES[0],), ("",)] * copies, "line string"
        )
        loaded = warehouse.load_with_quarantine(
            lines, namespace, "clicks", str(tmp_path / "bad")
        )
        assert loaded.rows.count() == copies
        assert loaded.rejected.collect() == [(BAD_LINES[0], "label")] * copies


def test_ledger_keeps_every_record_and_logs_header_mismatches(spark, tmp_path, caplog):
    record = ledger.RunRecord(8, 10**12, None, 0.5, 1e-7, 2.0, 1e-4, 0.0, 50)
    path = str(tmp_path)
    ledger.append_run(spark, record, path)
    ledger.append_run(spark, record, path, "named.csv")
    with pytest.raises(FileExistsError):
        ledger.append_run(spark, record, path, "named.csv")
    ledger.append_runs(ledger.read_runs(spark, path), path)
    (tmp_path / "swapped.csv").write_text("n_samples,numFeatures\n1,2\n")
    assert ledger.read_runs(spark, path).collect() == [record] * 4
    assert "Left out 1 ledger files" in caplog.text


def test_model_store_round_trips_and_retains_older_models(spark, tmp_path):
    untrained = ClickModel(1000, ("col_1", "col_14"))
    model = untrained.with_weights(np.array([3, 999]), np.array([0.1, -1e-300]), -2.5)
    ids = [save_model(spark, m, str(tmp_path)) for m in (ClickModel(), model)]
    assert [saved.model_id for saved in saved_models(spark, str(tmp_path))] == ids
    np.testing.assert_equal(vars(load_model(spark, str(tmp_path))), vars(model))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{"sparkContext.master": "yarn", "sparkContext.getCheckpointDir": lambda: None}
    )
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
