"""Headed UTF-8 CSV in the dialect of spreadsheet tools: doubled quotes, space-separated times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": CSV_TIME_FORMAT,
    "timestampNTZFormat": CSV_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder: header line, commas, quotes doubled, null and NaN as empty fields.

    Empty strings are written quoted so that they read back as empty strings,
    not as missing values.
    """
    _nan_to_null(df).write.mode(mode).options(**_CSV_OPTIONS).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV folder; an empty field is missing, a quoted empty field is ''.

    Fields may hold line breaks, so each file is read by one task; ``write_csv`` makes one
    file per task. Without a schema the column types are inferred, which costs a pass over the
    data; pass the schema for production reads.
    """
    # An unquoted empty field is missing; a quoted one ("") is the empty string.
    # Spark compares fields with nullValue after unquoting, so the read side
    # names a value no field holds and lets the parser mark unquoted empties.
    reader = (
        spark.read.options(**_CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
