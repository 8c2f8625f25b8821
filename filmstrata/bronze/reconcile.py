"""Reconcile the files in a physical landing folder against the requested ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from filmstrata.bronze.documents import parse_document_outline
from filmstrata.operators.columns import require_columns
from filmstrata.sources.landing_zone import parse_id_from_file_name
from filmstrata.sources.listing import read_file_text, list_folder
from filmstrata.sources.tables import write_table
from filmstrata.workspace import materialize

LANDED = "landed"

# Matches a temporary file or a numbered copy, capturing the document's base name.
_LEFTOVER_FILE_PATTERN = (
    r"^\.tmp_(movie_id=[-0-9]+)\.json\z|^(movie_id=[-0-9]+) \([0-9]+\)\.json\z"
)


def reconcile_folder(requests: DataFrame, folder: str, output_dir: str) -> DataFrame:
    """Return ``movie_id, requested, state, n_files, n_bytes`` for each id requested or on disk.

    The state is ``missing`` if the id has no file and ``leftover`` if it has only temporary files
    or copies. Otherwise its document is ``empty``, ``broken`` or ``landed``; the first two block a
    new download. Files that match no id are grouped into one ``stray`` row. The folder is not
    modified. Requested ids that have not landed are written to ``unlanded_ids`` with their states.
    """
    require_columns(requests, ["movie_id"], "reconciling a landing folder")
    spark = requests.sparkSession
    name = col("file_name")
    is_document = parse_id_from_file_name(name).isNotNull()
    file_status = (
        when(col("n_bytes") == 0, "empty")
        .when(parse_document_outline()["movie"].isNull(), "broken")
        .otherwise(LANDED)
    )
    files = (
        list_folder(spark, folder)
        .withColumn("body", read_file_text(spark, folder, when(is_document, name)))
        .select(
            parse_id_from_file_name(
                regexp_replace(name, _LEFTOVER_FILE_PATTERN, "$1$2.json")
            ).alias("movie_id"),
            "n_bytes",
            when(is_document, file_status).alias("verdict"),
        )
    )
    requested_ids = requests.select("movie_id", lit(True).alias("requested"))
    state = (
        when(col("movie_id").isNull(), "stray")
        .when(count("n_bytes") == 0, "missing")
        .otherwise(coalesce(F.max("verdict"), lit("leftover")))
    )
    reconciled = materialize(
        files.unionByName(requested_ids, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            (count("requested") > 0).alias("requested"),
            state.alias("state"),
            count("n_bytes").alias("n_files"),
            zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        )
    )
    unlanded = reconciled.filter(col("requested") & (col("state") != LANDED))
    write_table(unlanded.select("movie_id", "state"), f"{output_dir}/unlanded_ids")
    return reconciled
