"""A partitioned Parquet table with atomic commits for batch loads and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamrank.scaling.joins import apply_bloom_filter
from roamrank.scaling.ranking import top_k
from roamrank.storage import files, versions
from roamrank.storage.scratch import materialize

PARTITION_COLUMN = "part"
# When a partition spans more folders than this, its newest folders are compacted into one.
MAX_FOLDERS = 16


class VersionedTable:
    """A table that commits each write as a new version.

    Only affected partitions are written; the commit metadata records which versions hold each
    partition's files. ``partition`` is a SQL expression over the rows, such as a date. A table may
    instead have a primary ``key`` of non-null columns, in which case appends are upserts on that
    key. Both settings take effect only when the table is created.

    A write with a ``batch_id`` is skipped if that batch is already committed, which gives
    exactly-once results when a stream replays a batch after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        metadata = self._notes()
        self._partition = metadata.get("partition", partition)
        self._key = metadata.get("key", []) if metadata else list(key)

    def exists(self) -> bool:
        return bool(self._notes())

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._notes().get("batch_id", -1)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        return self._rows_in(self._folders(partitions))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that share a key with ``df``, or a partition if there is no key."""
        if not self.exists():
            return df.limit(0)
        if self._key:
            return self.lookup(df.select(self._key))
        if self._partition is None:
            return self.read()
        return self.read(
            {part for (part,) in df.select(self._part()).distinct().collect()}
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which holds some or all of the key columns.

        This scans the whole table but shuffles little more than the matching rows.
        """
        return self._rows_in(self._folders(), keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` not already stored, using null-safe equality."""
        if not self.exists():
            return df.distinct()
        df = materialize(df.distinct())
        existing_df = self.read_near(df).select(df.columns)
        return df.subtract(apply_bloom_filter(existing_df, df).distinct())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> VersionedTable:
        """Overwrite the whole table with ``df``."""
        return self._change(df, batch_id, lambda old, new: new)

    def append(self, df: DataFrame, batch_id: int | None = None) -> VersionedTable:
        """Append ``df`` (an upsert if keyed), compacting occasionally to limit the file count."""

        def extend_manifest(old: dict, new: dict) -> dict:
            return {part: old.get(part, []) + new.get(part, []) for part in old | new}

        return self._change(df, batch_id, extend_manifest)._tidy()

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> VersionedTable:
        """Rewrite the keys or partitions in ``df`` by applying ``combine`` to stored and new rows.

        ``combine`` must keep at least one row per key.
        """
        if self.exists():
            df = materialize(df)
            df = self.read_near(df).unionByName(df)
        if self._key:
            return self.append(combine(df), batch_id)
        return self._change(combine(df), batch_id, lambda old, new: old | new)

    def compact(self) -> VersionedTable:
        """Rewrite the table as a single version that references no earlier versions."""
        return self.replace(self.read())

    def _tidy(self) -> VersionedTable:
        """Run size-tiered compaction on the newest folders of partitions over ``MAX_FOLDERS``.

        Much larger folders are skipped, so rewrites per row are logarithmic in the table's size.
        """
        retained, to_compact = {}, []
        for part, folders in self._notes()["parts"].items():
            if len(folders) > MAX_FOLDERS:
                sizes = [
                    files.size(self.spark, f"{self.path}/{folder}")
                    for folder in folders
                ]
                start = len(folders) - 2
                while start and sizes[start - 1] <= sum(sizes[start:]):
                    start -= 1
                retained[part], to_compact = (
                    folders[:start],
                    to_compact + folders[start:],
                )

        def update_manifest(old: dict, new: dict) -> dict:
            return old | {
                part: paths + new.get(part, []) for part, paths in retained.items()
            }

        return (
            self._change(self._rows_in(to_compact), None, update_manifest)
            if to_compact
            else self
        )

    def _folders(self, parts: Collection[str] | None = None) -> list[str]:
        manifest = versions.require_version(self.spark, self.path).notes["parts"]
        return [
            path
            for part in manifest
            if parts is None or part in parts
            for path in manifest[part]
        ]

    def _rows_in(
        self, folders: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read ``folders`` (ordered oldest first), dropping rows superseded in later folders."""
        reader = self.spark.read.schema(StructType.fromJson(self._notes()["schema"]))

        def scan(paths: list[str], *exprs: str) -> DataFrame:
            df = reader.parquet(*[f"{self.path}/{path}" for path in paths]).selectExpr(
                "*", *exprs
            )
            return df if keys_df is None else apply_bloom_filter(df, keys_df)

        if not self._key or len(folders) < 2:
            return scan(folders)
        version_expr = "regexp_extract(_metadata.file_path, '/v([0-9]+)/[^/]+$')"
        changes = scan(folders[1:], f"bigint({version_expr}) AS _version")
        latest = top_k(changes, [F.desc("_version")], 1, self._key).drop(
            "_version", "rank_no"
        )
        unchanged = scan(folders[:1]).join(
            changes.select(self._key), self._key, "left_anti"
        )
        return latest.unionByName(unchanged)

    def _notes(self) -> dict:
        version = versions.get_current_version(self.spark, self.path)
        return version.notes if version else {}

    def _part(self) -> Column:
        return F.coalesce(F.expr(self._partition).cast("string"), F.lit("none"))

    def _change(
        self,
        df: DataFrame,
        batch_id: int | None,
        update_manifest: Callable[[dict, dict], dict],
    ) -> VersionedTable:
        if self.has_batch(batch_id):
            return self
        previous_metadata = self._notes()
        with versions.new_version(self.spark, self.path) as version:
            version.notes = {
                "schema": df.schema.jsonValue(),
                "partition": self._partition,
                "key": self._key,
                "parts": update_manifest(
                    previous_metadata.get("parts", {}), self._write(df, version)
                ),
                "batch_id": (
                    previous_metadata.get("batch_id", -1)
                    if batch_id is None
                    else batch_id
                ),
            }
        return self

    def _write(self, df: DataFrame, version: versions.Version) -> dict[str, list[str]]:
        if self._partition is None:
            df.write.parquet(version.folder)
            return {"all": [version.name]}
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rebalanced = df.withColumn(PARTITION_COLUMN, self._part()).hint(
            "rebalance", PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(PARTITION_COLUMN).parquet(version.folder)
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): [f"{version.name}/{name}"]
            for name in files.list_names(self.spark, version.folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        }
