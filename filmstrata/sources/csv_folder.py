"""Lossless reading and writing of CSV folders.

Files use the RFC 4180 dialect in UTF-8, each with a header. As in most databases, null is written
as an empty field and the empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain newlines, so the files are not splittable. Cap the rows to limit file size.
ROWS_PER_FILE = 250_000


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, mode: str = "overwrite"
) -> None:
    """Write ``df`` as a CSV folder. ``single_file`` uses one task and is meant for small data."""
    if single_file:
        writer = df.coalesce(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(path, mode=mode, **_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv`, failing on a header mismatch or malformed row."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Empty fields are always null. The default of "" would also read quoted empty strings as null.
        nullValue=uuid.uuid4().hex,
        **_DIALECT,
    )
