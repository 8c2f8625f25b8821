"""End-to-end tests for the medallion pipeline, its failure recovery and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from filmstrata import cli
from filmstrata.gold import rankings
from filmstrata.gold.queries import yearly_revenue
from filmstrata.jobs import discover_jobs
from filmstrata.plans import medallion
from filmstrata.plans.queries import medallion_incremental, medallion_run
from filmstrata.sources.versions import VersionedFolder
from filmstrata.sql_text import load_sql
from tests.builders import (
    add_file,
    details,
    landed,
    request,
    make_response,
    write_tables,
)
from tests.support import assert_matches_sql, data_dir, stopping


def test_restart_after_failure_at_any_stage_causes_no_loss_or_duplicates(
    spark, tmp_path
):
    folder = data_dir("sf0.001")
    for target, step, after_calls in (
        (VersionedFolder, "publish", 0),
        (medallion, "publish_catalogue", 0),
        (rankings, "write_csv", 3),
    ):
        with stopping(target, step, after_calls):
            medallion_run(spark, folder, str(tmp_path))

    assert_matches_sql(
        medallion_run(spark, folder, str(tmp_path)), load_sql("medallion_run"), folder
    )
    expected_dirs = {
        "landing",
        "ledger",
        "status_counts",
        "bronze",
        "silver",
        "gold",
        "kpis",
    }
    assert {entry.name for entry in tmp_path.iterdir()} == expected_dirs
    assert len(list(tmp_path.glob("landing/v*"))) == 1
    assert len(list(tmp_path.glob("kpis/**/*.csv"))) == 10

    silver = str(tmp_path / "silver")
    assert_matches_sql(
        yearly_revenue(spark, silver), load_sql("yearly_revenue"), silver
    )


def test_incremental_runs_append_to_bronze_and_match_full_run_rankings(spark, tmp_path):
    data = Path(write_tables(tmp_path / "data"))
    output = tmp_path / "output"
    batches = [
        {},
        {
            "movie_requests": [request(1), request(2)],
            "detail_responses": [
                make_response(n, n, details(n, revenue=n * 1e6)) for n in (1, 2, 3)
            ],
        },
        {
            "movie_requests": [request(2), request(3)],
            "landed_files": [
                landed(
                    "later.json",
                    {"movie": details(2, status="Canceled"), "fetched_at": 2**31},
                ),
                landed(
                    "older.json", {"movie": details(1, revenue=9e9), "fetched_at": 0}
                ),
            ],
        },
    ]
    for batch in batches:
        for name, records in batch.items():
            add_file(data, name, records)
        rankings_df = medallion_incremental(spark, str(data), str(output))
        assert_matches_sql(rankings_df, load_sql("medallion_run"), str(data))
    assert {row.id for row in rankings_df.collect()} == {1, 3}
    assert spark.read.parquet(str(output / "loading" / "bronze")).count() == 5


def test_load_ingests_json_folder_without_calling_the_api(spark, tmp_path):
    input_dir = tmp_path / "files"
    output = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "movie_id=1.json").write_text(
        json.dumps({"movie": details(1)}, indent=2)
    )
    cli.main(["load", "--files", str(input_dir), "--output", str(output)])
    (top_revenue,) = output.glob("kpis/top_revenue/*.csv")
    assert top_revenue.read_text().splitlines()[1:] == ["Film 1,50.0,20.0,30.0"]


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_writes_the_result(spark, tmp_path):
    def run(folder: str, *assignments: str):
        command = ["run", "attribute_value_counts", "--data", data_dir("sf0.001")]
        options = [f"--set={assignment}" for assignment in assignments]
        cli.main([*command, "--csv", str(tmp_path / folder), *options])
        return spark.read.csv(str(tmp_path / folder), header=True)

    assert (
        run("a", 'columns=["director"]', "length=3")
        .filter("attribute = 'director'")
        .count()
        == 3
    )
    assert (
        run("b", "columns=title", "length=2").filter("attribute = 'title'").count() == 2
    )
    with pytest.raises(SystemExit, match="takes no colour"):
        run("c", "colour=red")


def test_run_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(
            ["run", "top_films", "--data", data_dir("sf0.001"), "--csv", str(tmp_path)]
        )
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_fetch_requires_api_key_env_var(monkeypatch, tmp_path):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        cli.main(
            [
                "fetch",
                "--ids",
                "1",
                "--base-url",
                "https://x.invalid",
                "--output",
                str(tmp_path),
            ]
        )
