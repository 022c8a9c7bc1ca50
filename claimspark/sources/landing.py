"""Raw tables on Parquet.

* ``append_new`` appends rows whose key (a pull id, file name or run id) the
  table does not hold yet, so a rerun appends nothing twice.
* ``replace_years`` overwrites only the given year partitions of a table with
  Spark's dynamic partition overwrite, which writes to a staging folder and
  moves finished partitions into place at commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from claimspark.session import write_partitioned


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path`` (local, HDFS or an object store)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    spark = df.sparkSession
    if table_exists(spark, path):
        have = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
        df = df.join(have, keys, "left_anti")
    if partition_by:
        write_partitioned(df, path, partition_by, "append")
    else:
        df.write.mode("append").parquet(path)


def replace_years(df: DataFrame, path: str, year_col: str = "year") -> None:
    write_partitioned(df, path, [year_col], "overwrite", partitionOverwriteMode="dynamic")
