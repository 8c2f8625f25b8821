"""Compare each job that has reference SQL against it, on sample, dirty and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import filmstrata
from filmstrata.jobs import discover_jobs
from filmstrata.sql_text import load_sql
from tests.builders import write_tables
from tests.support import assert_matches_sql, data_dir
from tests.unruly_tables import write_dirty_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = {
    path.stem for path in Path(filmstrata.__file__).parent.glob("*/sql/*.sql")
} & set(JOBS)

# Results must not depend on ANSI mode, session time zone, join strategy or shuffle partitioning.
ALTERNATE_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="module", params=["given", "unruly", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """Compare each job with its SQL on one dataset. The jobs are small, so run concurrently."""
    session = spark.newSession()
    if request.param == "given":
        folder = data_dir("sf0.01")
    elif request.param == "empty":
        folder = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        folder = write_dirty_tables(tmp_path_factory.mktemp("unruly"))
        for key, value in ALTERNATE_SPARK_CONF.items():
            session.conf.set(key, value)

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](session, folder), load_sql(name), folder)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return request.param, {
            name: pool.submit(compare, name) for name in sorted(JOBS_WITH_SQL)
        }


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_reference_sql(comparisons, name):
    dataset, futures = comparisons
    if dataset == "empty" and name in ("bronze_read_json", "medallion_run"):
        with pytest.raises(ValueError, match="no readable film document"):
            futures[name].result()
    else:
        futures[name].result()
