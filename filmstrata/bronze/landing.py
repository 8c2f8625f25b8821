"""Land a document for each requested film that lacks one, and record each id's status."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    is_valid_utf8,
    lit,
    when,
)

from filmstrata.bronze.responses import assemble_bundles
from filmstrata.functions.casting import text_to_integer
from filmstrata.functions.json_text import (
    is_json_object,
    remove_line_breaks,
    top_level_fields,
)
from filmstrata.operators.columns import require_columns
from filmstrata.schemas import LONG
from filmstrata.sources.csv_folder import write_csv
from filmstrata.sources.landing_zone import LandingZone, parse_id_from_file_name
from filmstrata.sources.tables import write_table
from filmstrata.workspace import materialize_with_count

log = logging.getLogger(__name__)


def land_missing(
    requested_ids: DataFrame,
    details: DataFrame,
    credits: DataFrame,
    zone: LandingZone,
    run_id: str,
) -> DataFrame:
    """Land the films in ``requested_ids`` (one row per ``movie_id``) and add a ``status`` column.

    * ``skipped_exists``: the zone already had a document, which is left untouched.
    * ``saved``: landed by this run. A restart with the same ``run_id`` reports the same status.
    * ``error``: the responses cannot be written as UTF-8. Other films are still landed.
    * ``not_found``: there is no usable response.
    """
    pending = requested_ids.select("movie_id").join(
        zone.landed_ids(), "movie_id", "left_anti"
    )
    pending, n_pending = materialize_with_count(pending)
    unwritable = pending.limit(0)
    if n_pending:
        unwritable = _write_documents(
            serialize_bundles(assemble_bundles(details, credits, pending)), zone, run_id
        )

    status = when(col("run_id") == run_id, "saved").otherwise("skipped_exists")
    statuses = zone.landed_ids().select("movie_id", status.alias("status"))
    statuses = statuses.union(unwritable.select("movie_id", lit("error")))
    return requested_ids.join(statuses, "movie_id", "left").fillna(
        {"status": "not_found"}
    )


def _write_documents(documents: DataFrame, zone: LandingZone, run_id: str) -> DataFrame:
    """Write valid UTF-8 documents to the landing zone and return the invalid ones."""
    is_writable = is_valid_utf8("document")
    observation = Observation()
    observed = documents.observe(
        observation, count_if(~is_writable).alias("n_unwritable")
    )
    n_saved = zone.add(observed.filter(is_writable), run_id)
    log.info("landed %d new documents in %s", n_saved, zone.path)
    return (
        documents.filter(~is_writable)
        if observation.get["n_unwritable"]
        else documents.limit(0)
    )


def run_landing(
    requests: DataFrame,
    details: DataFrame,
    credits: DataFrame,
    zone: LandingZone,
    report_dir: str,
) -> DataFrame:
    """Land all requested films, write ``ledger`` and ``status_counts``, and return the ledger."""
    require_columns(requests, ["movie_id"], "landing")
    requested_ids = requests.select("movie_id").distinct()
    statuses = land_missing(
        requested_ids, details, credits, zone, run_id=uuid.uuid4().hex
    )
    ledger = write_table(statuses, f"{report_dir}/ledger")
    write_csv(status_counts(ledger), f"{report_dir}/status_counts", single_file=True)
    return ledger


def serialize_bundles(raw_bundles: DataFrame) -> DataFrame:
    """Serialize each bundle as single-line JSON, embedding both raw responses.

    Returns ``movie_id, document``.
    """
    document = concat(
        lit('{"movie":'),
        col("movie"),
        lit(',"credits":'),
        coalesce("credits", lit("null")),
        lit(',"fetched_at":'),
        col("fetched_at").cast("string"),
        lit("}"),
    )
    return raw_bundles.select(
        "movie_id", remove_line_breaks(document).alias("document")
    )


def status_counts(ledger: DataFrame) -> DataFrame:
    """Count ids per status."""
    return ledger.groupBy("status").agg(count("*").alias("n_ids"))


def build_inventory(zone: LandingZone) -> DataFrame:
    """Build a per-id inventory of the landing zone by reading its documents.

    ``origin`` is ``existing`` for pre-existing files and ``saved`` for documents landed by a run.
    """
    body = col("body")
    fetched_at = when(
        is_json_object(body), top_level_fields(body, "fetched_at")["fetched_at"]
    )
    document_stats = (
        zone.files()
        .select(
            parse_id_from_file_name(col("file_name")).alias("movie_id"),
            fetched_at.alias("_time"),
        )
        .groupBy("movie_id")
        .agg(
            F.max(text_to_integer(col("_time"), LONG)).alias("fetched_at"),
            count("*").alias("n_documents"),
        )
    )
    origin = when(bool_or(col("run_id").isNull()), "existing").otherwise("saved")
    origins = zone.landed_ids().groupBy("movie_id").agg(origin.alias("origin"))
    return origins.join(document_stats, "movie_id")
