from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from filmstrata.llm.__main__ import JOBS, main
from filmstrata.llm.spotsigs import compute_fingerprints
from filmstrata.workspace import materialize
from tests.llm.texts import (
    brute_force_components,
    documents,
    read_table_rows,
    edge_case_rows,
    shingles,
    with_conflicting_columns,
)
from tests.support import data_dir, rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    records = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(scale="sf0.001")
    ]
    # The password is a dummy value for this test.
    secret_row = (300, edge_case_rows()[4][1][::-1] + " password=7h3k9d2m5x", "web")
    docs = with_conflicting_columns(
        documents(spark, [*records, *edge_case_rows(), secret_row])
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        outputs[name] = rows(docs.select("doc_id", "text"))

    filtered = sorted(outputs["quality_rules"], key=lambda row: (row[0] is None, row))
    assert (
        0.8 * len(records) < len(filtered)
        and not {901, 902, 903, 904} & dict(filtered).keys()
    )
    components = brute_force_components(
        {n: shingles(text) for n, (_, text) in enumerate(filtered)}, 80
    )
    assert Counter(outputs["near_dedup"]) == Counter(
        filtered[n] for n in set(components.values())
    )
    assert len(outputs["secret_scans"]) == len(outputs["near_dedup"]) < len(filtered)
    assert dict(outputs["secret_scans"])[300].endswith("password=[REDACTED]")
    copy_counts = Counter(outputs["source_mixing"])
    assert (
        copy_counts.keys() < set(outputs["secret_scans"])
        and 1 < max(copy_counts.values()) <= 3
    )

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    start_counts = Counter(
        row.doc_id for row in sequences.filter("start = 0").collect()
    )
    assert start_counts == Counter(doc_id for doc_id, _ in outputs["source_mixing"])


def test_all_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    jobs = [corpus_pipeline.run, *JOBS.values()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert (
            list(pool.map(lambda job: rows(job(spark, str(tmp_path))), jobs))
            == [[]] * 12
        )
    assert compute_fingerprints(documents(spark, [])).isEmpty()


def test_cli_writes_output(spark, tmp_path):
    main(
        [
            "html_visible_text",
            "--data",
            data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/texts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_table_rows("pages", "sf0.001")
    )
