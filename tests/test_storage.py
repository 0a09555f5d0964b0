"""Test warehouse tables: atomic commits, merges, directory maintenance and catalog names."""

from pathlib import Path

import pytest

from martwright.operators.skew import BROADCAST_BYTES_OPTION
from martwright.storage.paths import SharedPath
from martwright.storage.scratch import materialize, workspace
from martwright.storage.tables import Layout

TABLE = "trial.items"
BY_KEY = Layout(key=["key"])


@pytest.fixture
def items(spark):
    """Return a factory that builds a DataFrame from (key, value) tuples."""

    def create_df(*records: tuple):
        values_sql = ", ".join(f"({key}, {value})" for key, value in records).replace(
            "None", "NULL"
        )
        return spark.sql(
            f"SELECT int(key), int(value) FROM VALUES {values_sql} AS t(key, value)"
        )

    return create_df


def folders_read(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_intermediate_results_use_checkpoint_dir_and_workspace_is_cleaned_up(
    spark, items
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace(spark) as materialize_temp:
        dfs = materialize(items((1, 1))), materialize_temp(items((2, 2)))
        retained_file, temp_file = (
            Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs
        )
        assert retained_file.is_relative_to(
            checkpoint_dir
        ) and temp_file.is_relative_to(checkpoint_dir)
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()


def test_make_temporary_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).make_temporary()
