"""Layer tables stored by path, and the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of a named table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Current snapshot of a stored layer (Parquet by default, Delta when its jar is present).

    A Parquet layer in partition folders needs its ``schema`` to be readable while it has no
    rows, and to keep the type of a partition column that is null throughout.
    """
    reader = spark.read.format(format)
    return (reader.schema(schema) if schema is not None and format == "parquet" else reader).load(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a data folder, with the schema of its files."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A raw Parquet file or folder with the schema in its footers."""
    return spark.read.parquet(path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a layer as a whole; writing the same rows again gives the same table."""
    writer = df.write.format(format).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Add rows to a layer; a second append adds them again."""
    df.write.format(format).mode("append").save(path)
