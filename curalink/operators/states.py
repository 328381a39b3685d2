"""Tables kept current by arriving batches, as plain Parquet folders.

Every batch appends its own partial states, and readers combine the states of a
key with a groupBy. The combination must not mind a state that comes twice (a
greatest or a least value, a set), so a batch that is repeated after a stop changes
nothing, nothing is ever overwritten, and a batch costs only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append(states: DataFrame, folder: str, *partition_by: str) -> None:
    states.write.mode("append").partitionBy(*partition_by).parquet(folder)


def stored(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything appended so far; empty before the first batch."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
