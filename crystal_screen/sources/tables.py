"""Read Parquet tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.schemas import TABLE_SCHEMAS
from crystal_screen.storage import get_table_size_bytes

_SMALL_TABLE_BYTES_PER_CORE = 32 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Before expensive per-row work, pass a high-cardinality column as ``spread_by``. A Parquet row group
    is processed by a single task regardless of cost, so small tables are then repartitioned across all
    cores. Large tables already have enough splits and are never shuffled.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if spread_by and get_table_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df.repartition(num_cores, spread_by)
    return df
