"""Raw tables whose claim years are replaced all at once.

Rows are written to a new folder, where no reader looks. A manifest names the
folder that serves each dataset and claim year, and one small file appended to it
publishes all years of a run together. A run that stops before that changes
nothing, and readers that have started keep the folders they know.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.session import new_build_id, write_partitioned
from claimspark.sources.landing import table_exists

MANIFEST_SCHEMA = "dataset string, year int, batch_id string, as_of timestamp, rows bigint, folder string"


class YearBuild(NamedTuple):
    """What serves one claim year of a dataset: its batch, how recent that is, and where its rows are.

    A withdrawn year has no folder.
    """

    dataset: str
    year: int
    batch_id: str
    as_of: datetime
    rows: int
    folder: str | None


@dataclass(frozen=True)
class YearTables:
    """The datasets below one folder. One run at a time may publish."""

    spark: SparkSession
    path: str

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(f"version bigint, {MANIFEST_SCHEMA}").parquet(f"{self.path}/manifest")

    def served(self) -> dict[tuple[str, int], YearBuild]:
        """The newest entry of each dataset and claim year."""
        if not table_exists(self.spark, f"{self.path}/manifest"):
            return {}
        newest = self._manifest().groupBy("dataset", "year").agg(F.max_by(F.struct("batch_id", "as_of", "rows", "folder"), "version").alias("build"))
        return {(row.dataset, row.year): YearBuild(row.dataset, row.year, *row.build) for row in newest.collect()}

    def stage(self, dataset: str, rows: DataFrame, year_column: str = "year") -> tuple[str, dict[int, int]]:
        """Write rows by claim year without publishing them; returns their folder and the rows of each year."""
        folder = f"{self.path}/rows/{dataset}/build={new_build_id()}"
        write_partitioned(rows, folder, [year_column])
        stored = self.spark.read.schema(rows.schema).parquet(folder).groupBy(year_column).count()
        return folder, {year: count for year, count in stored.collect()}

    def publish(self, builds: list[YearBuild]) -> None:
        """Let the builds serve their years from now on, all at once."""
        served = self.served()
        changed = [build for build in builds if served.get((build.dataset, build.year)) != build]
        if changed:
            version = (self._manifest().agg(F.max("version")).first()[0] if served else 0) + 1
            entries = self.spark.createDataFrame(changed, MANIFEST_SCHEMA).select(F.lit(version).cast("bigint").alias("version"), "*")
            entries.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def read(self, dataset: str, schema: StructType, year_column: str = "year") -> DataFrame:
        """The rows of all years that are served."""
        years: dict[str, list[int]] = {}
        for build in self.served().values():
            if build.dataset == dataset and build.folder and build.rows:
                years.setdefault(build.folder, []).append(build.year)
        names = [field.name for field in schema]
        parts = [self.spark.read.schema(schema).parquet(folder).where(F.col(year_column).isin(of)).select(*names) for folder, of in sorted(years.items())]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], schema)
