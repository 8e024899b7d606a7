"""A streaming event log indexed by day, so individual days can be read without a full scan."""

import json
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.sources.folders import (
    child_names,
    is_published,
    publish,
    read_marker_file,
    write_marker_file,
)
from flaresight.sources.tables import read_folders


class DayLog:
    """An append-only log of batches with an integer ``day`` column and a day-to-batch index.

    Partitioning by day would create a small file for every late-arriving row. Instead, each batch
    is sorted by day to enable Parquet data skipping and lists its days in a marker file. Markers
    are loaded into the index once, when the log is opened, so reads open only the relevant batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._batches: dict[int, set[int]] = defaultdict(set)
        for batch_id in map(int, child_names(spark, path)):
            if is_published(spark, self._folder(batch_id)):
                self._index(batch_id)

    def append(self, batch_id: int, df: DataFrame, days: Collection[int]) -> None:
        """Append a batch covering ``days``, skipping the write if it is already committed."""

        def write_batch(staging_dir: str) -> None:
            df.sortWithinPartitions("day").write.parquet(staging_dir)
            write_marker_file(
                self.spark, f"{staging_dir}/_DAYS", json.dumps(sorted(days))
            )

        publish(self.spark, self._folder(batch_id), write_batch)
        self._index(batch_id)

    def read(self, days: Collection[int], before: int) -> DataFrame:
        """Read the rows for ``days`` from batches with an ID less than ``before``."""
        batch_ids = {
            batch_id
            for day in days
            for batch_id in self._batches.get(day, ())
            if batch_id < before
        }
        df = read_folders(
            self.spark, [*map(self._folder, sorted(batch_ids))], self.schema
        )
        return df.filter(F.expr(f"day IN ({', '.join(map(str, days))})"))

    def _index(self, batch_id: int) -> None:
        for day in json.loads(
            read_marker_file(self.spark, f"{self._folder(batch_id)}/_DAYS")
        ):
            self._batches[day].add(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:09d}"
