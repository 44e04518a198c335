"""Small pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.session import workspace


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def hash_fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of the key written as text, modulo ``folds`` (a null key counts as empty)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def byte_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read again, which ends their lineage."""
    path = workspace(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
