"""A streamed table whose small epochs are merged while readers go on.

Every micro-batch writes a folder of its own. A manifest lists the folders with
the range of epochs each holds. As soon as there are ``FAN`` neighbouring folders
of about the same size, their rows are written again as one, which then takes
their place in the manifest. So a table of n epochs has about FAN x log(n) folders,
and a row is rewritten log(n) times.

Nothing is overwritten or removed. A merge that stops halfway leaves an unlisted
folder, and a micro-batch that runs again is listed anew in place of its first try.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.session import new_build_id, write_partitioned
from claimspark.sources.landing import table_exists

# Folders of one size that are merged.
FAN = 8


@dataclass(frozen=True)
class EpochTable:
    """The streamed table below ``path``; its folders are partitioned by ``partition_by``."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...]

    def _listed(self) -> list[tuple[int, int, str]]:
        """(first, last, folder) of all folders ever listed; of equal ranges the newest."""
        if not table_exists(self.spark, f"{self.path}/manifest"):
            return []
        entries = self.spark.read.parquet(f"{self.path}/manifest").groupBy("first", "last").agg(F.max("folder").alias("folder"))
        return [tuple(row) for row in entries.collect()]

    def folders(self) -> list[tuple[int, int, str]]:
        """The folders that hold the table's rows, in order. Merged ones replace those inside their range."""
        kept: list[tuple[int, int, str]] = []
        for first, last, folder in sorted(self._listed(), key=lambda entry: (entry[0], -entry[1])):
            if not kept or last > kept[-1][1]:
                kept.append((first, last, folder))
        return kept

    def _add(self, rows: DataFrame, first: int, last: int) -> None:
        # Build ids grow with time, so the greatest folder of a range is its newest.
        folder = f"{self.path}/rows/build={new_build_id()}"
        write_partitioned(rows, folder, list(self.partition_by))
        self.spark.createDataFrame([(first, last, folder)], "first bigint, last bigint, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Store one micro-batch; an epoch inside a merged folder is already stored."""
        if not any(first <= epoch <= last and first < last for first, last, _ in self.folders()):
            self._add(rows, epoch, epoch)
            self.merge(rows.schema)

    def merge(self, schema: StructType) -> None:
        """Merge neighbouring folders of about the same size until fewer than FAN are left of each."""
        while True:
            folders = self.folders()
            sizes = [int(math.log(last - first + 1, FAN) + 1e-9) for first, last, _ in folders]
            at = next((i for i in range(len(folders) - FAN + 1) if len(set(sizes[i : i + FAN])) == 1), None)
            if at is None:
                return
            chosen = folders[at : at + FAN]
            self._add(self._rows(chosen, schema), chosen[0][0], chosen[-1][1])

    def _rows(self, folders: list[tuple[int, int, str]], schema: StructType) -> DataFrame:
        parts = [self.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames()) for _, _, folder in folders]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], schema)

    def read(self, schema: StructType) -> DataFrame:
        """All rows, each once."""
        return self._rows(self.folders(), schema)
