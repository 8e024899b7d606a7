"""A merge-on-read table that is updated by upserting named batches (deliveries)."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flaresight.sources.folders import (
    child_names,
    exists,
    finish_commit,
    is_published,
    publish,
    read_marker_file,
    write_marker_file,
)
from flaresight.sources.tables import read_folders

MIN_DELIVERIES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read Parquet table with one row per key.

    ``merge`` reduces rows of ``schema`` to one per key, and must give the same result regardless of
    input order or grouping. Each delivery is written to its own versioned directory, so write cost
    scales with the delivery rather than the table, and past deliveries are never listed. Reads
    merge the latest snapshot with later deliveries. Directories are immutable and visible only once
    published, so an interrupted merge leaves the table unchanged. Assumes a single writer.

    ``attached`` maps the names of side tables that a delivery may include to their schemas.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    attached: Mapping[str, str] = field(default_factory=dict)

    def apply(self, name: str, df: DataFrame, **attachments: DataFrame) -> bool:
        """Upsert a delivery unless ``name`` was already applied. Return whether it was new."""
        if not name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A delivery's name may hold letters, digits, - and _, not {name!r}"
            )
        snapshot_version, version = self._extent()
        version += finish_commit(self.spark, self._delivery(version + 1))
        if self._holds(name):
            return False

        def write_delivery(staging_dir: str) -> None:
            self.merge(df.to(StructType.fromDDL(self.schema))).write.parquet(
                f"{staging_dir}/rows"
            )
            for kind, attachment_df in attachments.items():
                attachment_df.write.parquet(f"{staging_dir}/{kind}")
            write_marker_file(self.spark, f"{staging_dir}/_NAME", name)

        version += 1
        write_marker_file(self.spark, f"{self.path}/_numbers/{name}", str(version))
        publish(self.spark, self._delivery(version), write_delivery)
        # Compacting at doubling intervals keeps the total rows rewritten linear in the input size.
        if version - snapshot_version >= max(
            snapshot_version, MIN_DELIVERIES_PER_SNAPSHOT
        ):
            self.compact()
        return True

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        paths = [f"{directory}/rows" for directory in self._current_folders()]
        df = read_folders(self.spark, paths, self.schema)
        return self.merge(df) if len(paths) > 1 else df

    def attachments(self, kind: str) -> DataFrame:
        """Read the side table ``kind`` across all applied deliveries."""
        paths = [f"{directory}/{kind}" for directory in self._current_folders()]
        existing_paths = [path for path in paths if exists(self.spark, path)]
        return read_folders(self.spark, existing_paths, self.attached[kind])

    def compact(self) -> None:
        """Compact the current rows and side tables into a snapshot that needs no merge on read."""

        def write_snapshot(staging_dir: str) -> None:
            self.read().write.parquet(f"{staging_dir}/rows")
            for kind in self.attached:
                self.attachments(kind).write.parquet(f"{staging_dir}/{kind}")

        if version := self._extent()[1]:
            publish(self.spark, self._snapshot(version), write_snapshot)

    def _holds(self, name: str) -> bool:
        """Return whether the last version reserved for ``name`` holds it, not a later delivery."""
        version = read_marker_file(self.spark, f"{self.path}/_numbers/{name}")
        return (
            read_marker_file(self.spark, f"{self._delivery(int(version or 0))}/_NAME")
            == name
        )

    def _extent(self) -> tuple[int, int]:
        """Return the latest snapshot and delivery versions, the latter via exponential search."""
        snapshot_versions = map(
            int, reversed(child_names(self.spark, f"{self.path}/snapshots"))
        )
        snapshot_version = next(
            (
                n
                for n in snapshot_versions
                if is_published(self.spark, self._snapshot(n))
            ),
            0,
        )
        version, step = snapshot_version, 1
        while is_published(self.spark, self._delivery(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * is_published(self.spark, self._delivery(version + step))
        return snapshot_version, version

    def _current_folders(self) -> list[str]:
        snapshot_version, latest_version = self._extent()
        delivery_dirs = [
            self._delivery(version)
            for version in range(snapshot_version + 1, latest_version + 1)
        ]
        return (
            [self._snapshot(snapshot_version), *delivery_dirs]
            if snapshot_version
            else delivery_dirs
        )

    def _delivery(self, version: int) -> str:
        return f"{self.path}/deliveries/{version:09d}"

    def _snapshot(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:09d}"
