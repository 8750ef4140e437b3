"""A Parquet table partitioned by day, with atomic replacement of daily partitions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.storage import StoragePath


class DailyArchive:
    """Writes to ``<path>/<day>=.../revision=...`` and reads each day's latest committed revision.

    Overwriting a partition deletes it first, so a crash mid-write would lose that day. Instead, new
    rows are written alongside the old ones and become visible once the revision's manifest is
    committed. :meth:`retire` then deletes the superseded rows, so that plain Parquet readers see no
    duplicates. It only deletes revisions written by this run; those from earlier runs are listed
    by :meth:`replaced_folders`, for the storage retention job to clean up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = day
        self._revisions = StoragePath(spark, path) / "_revisions"
        self._written: set[str] = set()

    def exists(self) -> bool:
        return bool(self._revisions.names())

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"there is already an archive at {self.path}")
        self._write(df, days=[])

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace the partitions for ``days`` with the corresponding rows of ``df``.

        Other partitions are left untouched, and those whose contents are unchanged are not rewritten.
        """
        if not self.exists():
            raise FileNotFoundError(f"there is no archive at {self.path}")
        existing_df = self.read()
        day_filter = F.col(self.day).isin(list(days))
        signed_df = (
            df.where(day_filter)
            .select(*existing_df.columns, F.lit(1).alias("sign"))
            .union(existing_df.where(day_filter).withColumn("sign", F.lit(-1)))
        )
        diff_df = (
            signed_df.groupBy(existing_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .where(F.col("sign") != 0)
        )
        if changed_days := sorted(
            day for (day,) in diff_df.select(self.day).distinct().collect()
        ):
            self._write(df.where(F.col(self.day).isin(changed_days)), changed_days)

    def replaced_folders(self) -> list[StoragePath]:
        """Return the folders superseded by a later revision, according to the manifests."""
        base_revision, *later_revisions = self._revisions.names()
        revision_by_day, folders = {}, []
        for revision in later_revisions:
            for day in (self._revisions / revision).read_json():
                folders.append(
                    StoragePath(
                        self.spark,
                        f"{self.path}/{self.day}={day}/revision={revision_by_day.get(day, base_revision)}",
                    )
                )
                revision_by_day[day] = revision
        return [folder for folder in folders if folder.exists()]

    def retire(self) -> None:
        """Delete superseded folders written by this run. Call only when no reads are in progress."""
        for folder in self.replaced_folders():
            if folder.path.rpartition("=")[2] in self._written:
                folder.remove()

    def read(self) -> DataFrame:
        base_revision, *later_revisions = self._revisions.names()
        revision_by_day = {
            day: revision
            for revision in later_revisions
            for day in (self._revisions / revision).read_json()
        }
        current_revision = F.lit(base_revision)
        if revision_by_day:
            revision_map = F.map_from_arrays(
                F.lit(list(revision_by_day)), F.lit(list(revision_by_day.values()))
            )
            current_revision = F.coalesce(
                F.try_element_at(revision_map, F.col(self.day).cast("string")),
                current_revision,
            )
        all_revisions_df = self.spark.read.schema(
            f"{self.schema}, revision string"
        ).parquet(self.path)
        return all_revisions_df.where(F.col("revision") == current_revision).drop(
            "revision"
        )

    def _write(self, df: DataFrame, days: Sequence[date]) -> None:
        revision = f"{len(self._revisions.names()):06d}-{uuid.uuid4().hex}"
        # Rebalance so a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = df.withColumn("revision", F.lit(revision)).hint(
            "rebalance", self.day
        )
        rebalanced_df.write.mode("append").partitionBy(self.day, "revision").parquet(
            self.path
        )
        self._written.add(revision)
        self._revisions.write_json(revision, [day.isoformat() for day in days])
