"""New content for several stored tables that takes effect as a whole, or is finished by the next run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.sources.tables import overwrite_table
from geotrips.streaming.storage import exists

_CHANGE = "name string, path string, dates array<date>"
# How a partition folder names a missing value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def on_dates(dates: Sequence[dt.date | None]) -> Column:
    """True for rows whose ``event_date`` is among ``dates``; ``None`` stands for rows without a date."""
    known = [d for d in dates if d is not None]
    among = F.coalesce(F.col("event_date").isin(known), F.lit(False))
    return among | F.col("event_date").isNull() if None in dates else among


@dataclass
class TableChanges:
    """Changes to Parquet tables, kept in a journal folder until all of them are made.

    New rows are staged in the journal first, while the tables stay as they are. ``apply``
    then stores the list of changes, which commits them, and overwrites the tables from the
    staged rows. If a run breaks off after the commit, ``finish`` overwrites them once more with
    the same rows; before it, nothing has changed. Call ``finish`` before reading the tables
    for a new change. Only one run at a time may use a journal.
    """

    spark: SparkSession
    journal: str
    _planned: list[tuple] = field(default_factory=list)

    def stage(self, name: str, path: str | None, rows: DataFrame, dates: Sequence[dt.date | None] | None = None) -> DataFrame:
        """Keep ``rows`` as the new content of the table at ``path``; returns them as stored.

        With ``dates`` the table has one folder per ``event_date``, and only the folders of
        these dates are replaced. A date without rows becomes empty. Without a ``path`` the
        rows are only kept for the changes staged after them.
        """
        rows.write.mode("overwrite").parquet(self._staged(name))
        self._planned.append((name, path, None if dates is None else list(dates)))
        return self.spark.read.schema(rows.schema).parquet(self._staged(name))

    def apply(self) -> None:
        """Commit the staged changes and make them."""
        self.spark.createDataFrame(self._planned, _CHANGE).coalesce(1).write.mode("overwrite").parquet(self._list)
        self._planned.clear()
        self.finish()

    def finish(self) -> None:
        """Make the changes that are committed but not known to be complete, then empty the journal."""
        if not exists(self.spark, f"{self._list}/_SUCCESS"):
            return
        changes = self.spark.read.schema(_CHANGE).parquet(self._list).collect()
        for change in changes:
            self._overwrite(change)
        if changes:
            self.spark.createDataFrame([], _CHANGE).write.mode("overwrite").parquet(self._list)
            for change in changes:
                staged = self.spark.read.parquet(self._staged(change["name"]))
                self.spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(self._staged(change["name"]))

    @property
    def _list(self) -> str:
        return f"{self.journal}/changes"

    def _staged(self, name: str) -> str:
        return f"{self.journal}/rows/{name}"

    def _overwrite(self, change) -> None:
        if change["path"] is None:
            return
        rows = self.spark.read.parquet(self._staged(change["name"]))
        if change["dates"] is None:
            overwrite_table(rows, change["path"])
            return
        writer = rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(change["path"])
        filled = {row[0] for row in rows.select("event_date").distinct().collect()}
        nothing = self.spark.createDataFrame([], rows.drop("event_date").schema)
        for date in set(change["dates"]) - filled:
            nothing.write.mode("overwrite").parquet(f"{change['path']}/event_date={date or _NO_VALUE}")
