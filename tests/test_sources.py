"""Test round trips and failure handling for the storage layer and file formats."""

from __future__ import annotations

import csv
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from hypothesis import HealthCheck, Phase, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from filmstrata import workspace
from filmstrata.schemas import DATE, DOUBLE, LONG, TEXT, struct_of
from filmstrata.sources.csv_folder import read_csv, write_csv
from filmstrata.sources.json_folder import read_json_folder
from filmstrata.sources.keyed_table import DELETED, KeyedTable
from filmstrata.sources.tables import publish_table
from filmstrata.sources.versions import VersionedFolder
from tests.support import assert_same_rows, rows

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "é😀",
]
FRAGMENTS = st.sampled_from([*EDGE_CASE_STRINGS, "a", "null", "\\N"])
TEXTS = st.none() | st.lists(FRAGMENTS, max_size=4).map("".join)
NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXTS, NUMBERS, st.none() | st.dates(), TEXTS),
        min_size=60,
        max_size=60,
    )
)
@example([(None, None, None, '"\0')])
@example(
    [(a + b + c, None, None, None) for a, b, c in product(EDGE_CASE_STRINGS, repeat=3)]
)
@example(
    [
        (a, 5e-324, date(1582, 10, 10), b)
        for a in [None, *EDGE_CASE_STRINGS]
        for b in [None, *EDGE_CASE_STRINGS]
    ]
)
def test_csv_round_trip_is_exact(spark, tmp_path, values):
    schema = struct_of(id=LONG, a=TEXT, number=DOUBLE, day=DATE, b=TEXT)
    input_rows = [(n, *row) for n, row in enumerate(values)]
    write_csv(spark.createDataFrame(input_rows, schema), str(tmp_path / "csv"))
    assert sorted(rows(read_csv(spark, str(tmp_path / "csv"), schema))) == input_rows


def test_csv_is_readable_by_other_tools(spark, tmp_path):
    text = 'a "b", c\\\n d '
    df = spark.createDataFrame([(1, text), (2, None)], "id int, t string")
    write_csv(df, str(tmp_path), single_file=True)
    (part_path,) = tmp_path.glob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [["id", "t"], ["1", text], ["2", ""]]


def test_read_json_folder_by_file_and_by_line(spark, tmp_path):
    (tmp_path / "movie_id=1 (1)+é%.json").write_text('{"a":\n 1}\n\n')
    (tmp_path / ".tmp_movie_id=2.json").write_text("{")

    def read_rows(multiline: bool) -> list[tuple]:
        files_df = read_json_folder(spark, str(tmp_path), multiline=multiline)
        return rows(files_df.select("file_name", "body"))

    assert read_rows(True) == [("movie_id=1 (1)+é%.json", '{"a":\n 1}\n\n')]
    assert [body for _, body in read_rows(False)] == ['{"a":', " 1}"]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    first, second = versions.draft(), versions.draft()
    for draft in (first, second):
        Path(draft.folder).mkdir()
    assert versions.numbers() == []
    versions.publish(first)
    with pytest.raises(OSError, match="version 0"):
        versions.publish(second)
    assert versions.numbers() == [0]


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), ["id"], struct_of(id=LONG, v=TEXT)
    )


def changes(spark, *entries: tuple):
    values = ", ".join(
        f"({key}L, '{value}', {value is None})" for key, value in entries
    )
    return spark.sql(f"VALUES {values} AS t(id, v, {DELETED})")


def test_merge_upserts_deletes_and_preserves_history(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.replace(changes(spark, (1, "a"), (2, "b")))
    keyed.merge(changes(spark, (2, None), (3, "c"), (9, None)))
    keyed.merge(changes(spark, (2, "back"), (3, "d")))
    assert_same_rows(rows(keyed.read()), [(1, "a"), (2, "back"), (3, "d")])
    assert_same_rows(rows(keyed.read(before=2)), [(1, "a"), (3, "c")])


def test_merge_is_idempotent_per_version(spark, keyed):
    keyed.merge(changes(spark, (1, "first")), version=0)
    replayed_df = keyed.merge(changes(spark, (1, "second")), version=0)
    assert rows(replayed_df.select("id", "v")) == rows(keyed.read()) == [(1, "first")]


def test_aborted_merge_leaves_table_unchanged(spark, keyed):
    def fail_validation(merged_df):
        assert merged_df.count() == 2
        raise ValueError("refused")

    keyed.replace(changes(spark, (1, "a")))
    with pytest.raises(ValueError, match="refused"):
        keyed.merge(changes(spark, (1, "x"), (2, "y")), check=fail_validation)
    assert rows(keyed.read()) == [(1, "a")]


def test_accumulated_changes_are_compacted_into_snapshot(spark, keyed):
    keyed.MIN_MERGES_PER_SNAPSHOT = 2
    for step in range(4):
        keyed.merge(changes(spark, (step, "new"), (step - 2, None)))
    assert_same_rows(rows(keyed.read()), [(2, "new"), (3, "new")])
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in keyed.read().inputFiles()
    }
    assert input_dirs == {"v00000002/snapshot", "v00000003/changes"}


def test_job_expires_only_its_own_versions_not_needed_for_replay(spark, keyed):
    earlier_run = KeyedTable(spark, keyed.versions.root, keyed.keys, keyed.schema)
    earlier_run.merge(changes(spark, (0, "old")))
    keyed.MIN_MERGES_PER_SNAPSHOT = keyed.MAX_MERGES_PER_SNAPSHOT = 1
    for step in range(1, 6):
        keyed.merge(changes(spark, (step, "new")))
    assert keyed.versions.numbers() == [0, 3, 4, 5]
    assert (keyed.read().count(), keyed.read(before=5).count()) == (6, 5)


def test_failed_write_or_validation_leaves_published_table_unchanged(spark, tmp_path):
    def fail_validation(staged_df):
        raise ValueError("refused")

    path = f"{tmp_path}/films"
    publish_table(spark.range(1), path, check=print)
    with pytest.raises(ValueError, match="refused"):
        publish_table(spark.range(2), path, check=fail_validation)
    failing_df = spark.range(3).selectExpr(
        "string(raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(failing_df, path, check=print)
    assert spark.read.parquet(path).count() == 1
    assert publish_table(spark.range(4), path, check=print).count() == 4


def test_decorated_job_keeps_result_and_removes_intermediate_tables(spark):
    intermediate_dfs = []

    @workspace.keeps_only_its_result
    def run_job():
        intermediate_dfs.append(workspace.materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    assert sorted(rows(run_job())) == [(3,), (4,)]
    assert not Path(urlsplit(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized_df, n_rows = workspace.materialize_with_count(spark.range(5))
    assert n_rows == 5
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_temporary_steps_removes_only_tables_created_in_its_scope(spark):
    def get_table_dir(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(workspace.materialize(spark.range(5)))
    with workspace.temporary_steps():
        inner_dir = get_table_dir(workspace.materialize(spark.range(5)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///work"
