"""A merge-on-read Parquet table with one row per key and atomic upserts and deletes.

Each merge writes a delta version containing only its changes, so its cost scales with the changes
rather than the table size. Once the deltas are numerous or large relative to the table, a merge
also compacts them into a new snapshot, the base for later reads. Versions older than the previous
snapshot are not needed for reads or replays, so a running job then expires those it wrote itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from filmstrata.operators.columns import require_columns
from filmstrata.operators.dedupe import latest_per_key
from filmstrata.schemas import BOOLEAN, LONG, extend
from filmstrata.sources.tables import write_table
from filmstrata.sources.versions import VersionedFolder

DELETED = "_deleted"
_VERSION = "_version"
_SNAPSHOT, _CHANGES = "snapshot", "changes"


class KeyedTable:
    """A table at ``path`` with unique, non-null ``keys``. It is empty until the first write."""

    MIN_MERGES_PER_SNAPSHOT = 8
    MAX_MERGES_PER_SNAPSHOT = 500
    MIN_CHANGED_SHARE = 0.2

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.schema = schema
        self.versions = VersionedFolder(spark, path)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state just before version ``before``."""
        snapshot_version, delta_versions = self._layers(before)
        if not delta_versions:
            return self._snapshot(snapshot_version)
        delta_schema = extend(self.schema, **{DELETED: BOOLEAN, _VERSION: LONG})
        paths = [self.versions.part(version, _CHANGES) for version in delta_versions]
        changes = self.spark.read.schema(delta_schema).parquet(*paths)
        if len(delta_versions) > 1:
            changes = latest_per_key(changes, self.keys, [_VERSION])
        return self._apply(self._snapshot(snapshot_version), changes)

    def changes(self, version: int) -> DataFrame:
        """Return the change records merged in ``version``."""
        return self.spark.read.parquet(self.versions.part(version, _CHANGES))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        require_columns(df, self.schema.names, f"the table {self.versions.root}")
        draft = self.versions.draft()
        df.to(self.schema).write.parquet(f"{draft.folder}/{_SNAPSHOT}")
        self.versions.publish(draft)

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Upsert ``changes``, which must have one row per key, and return the stored changes.

        Rows with ``DELETED`` set to true delete their key. Extra columns are stored with the
        changes but are not part of the table. Merging an existing ``version`` is a no-op, which
        makes micro-batch replays idempotent. ``check`` receives the merged table before it is
        published and can abort the merge by raising.
        """
        if version is not None and self.versions.has(version):
            return self.changes(version)
        draft = self.versions.draft(version)
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        versioned_changes = changes.withColumn(_VERSION, lit(draft.number).cast(LONG))
        stored_changes = write_table(versioned_changes, f"{draft.folder}/{_CHANGES}")
        if check:
            check(self._apply(self.read(), stored_changes))
        snapshot_version, delta_versions = self._layers()
        if should_compact := self._snapshot_is_due(snapshot_version, delta_versions):
            self._apply(self.read(), stored_changes).write.parquet(
                f"{draft.folder}/{_SNAPSHOT}"
            )
        self.versions.publish(draft)
        if should_compact and snapshot_version is not None:
            self.versions.expire(before=snapshot_version)
        return self.spark.read.schema(stored_changes.schema).parquet(
            self.versions.part(draft.number, _CHANGES)
        )

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        columns = self.schema.names
        unchanged = base_df.join(changes, self.keys, "left_anti").select(columns)
        return unchanged.union(changes.filter(~col(DELETED)).select(columns))

    def _snapshot(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            self.versions.part(version, _SNAPSHOT)
        )

    def _layers(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version, if any, and the delta versions after it."""
        delta_versions = []
        for version in reversed(self.versions.numbers()):
            if before is not None and version >= before:
                continue
            if self.versions.has_part(version, _SNAPSHOT):
                return version, delta_versions
            delta_versions.append(version)
        return None, delta_versions

    def _snapshot_is_due(
        self, snapshot_version: int | None, delta_versions: Sequence[int]
    ) -> bool:
        if len(delta_versions) < self.MIN_MERGES_PER_SNAPSHOT:
            return False
        if len(delta_versions) >= self.MAX_MERGES_PER_SNAPSHOT:
            return True
        base_bytes = (
            0
            if snapshot_version is None
            else self.versions.part_bytes(snapshot_version, _SNAPSHOT)
        )
        delta_bytes = sum(
            self.versions.part_bytes(version, _CHANGES) for version in delta_versions
        )
        return delta_bytes >= self.MIN_CHANGED_SHARE * base_bytes
