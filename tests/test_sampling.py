"""The random split samples each row independently and is stable across input partitionings."""

import pytest

from clickloom.operators.sampling import split_train_test
from clickloom.plans.profiles import split_random
from clickloom.runtime.session import session_setting
from clickloom.sources.text import read_click_log


def collect_holdout_at_two_parallelisms(spark, read_df, id_col: str) -> set:
    splits = []
    for max_partition_bytes in ("3000", "1g"):
        with session_setting(
            spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
        ):
            splits.append(
                [
                    set(df.toArrow()[id_col].to_pylist())
                    for df in split_train_test(read_df())
                ]
            )
    train, test = splits[0]
    assert splits[1] == splits[0] and not train & test
    assert (len(train | test), len(test)) == (5000, pytest.approx(500, abs=70))
    return test


@pytest.mark.parametrize("name", ["row_id", "not_a_known_key"])
def test_split_is_stable_for_multi_file_table(spark, tmp_path, name):
    path = str(tmp_path / "impressions.parquet")
    spark.range(5000, numPartitions=20).toDF(name).write.parquet(path)
    test = collect_holdout_at_two_parallelisms(
        spark, lambda: spark.read.parquet(path), name
    )
    if name == "row_id":
        assignments = split_random(spark, str(tmp_path)).collect()
        assert {row_id for row_id, split in assignments if split == "test"} == test


def test_split_of_duplicate_lines_requires_line_numbers(spark, tmp_path):
    (tmp_path / "log").write_text("1\t5\n" * 5000)
    path = str(tmp_path / "log")
    collect_holdout_at_two_parallelisms(
        spark, lambda: read_click_log(spark, path, numbered=True), "line_no"
    )
    with pytest.raises(ValueError, match="random split needs"):
        split_train_test(read_click_log(spark, path))
