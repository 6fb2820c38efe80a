"""Exports read as streams, with one current row per key in Spark's own state store.

A stream reads each file once, whenever it arrives, and keeps the first row of
every key by a given order. Which row wins doesn't depend on batches, repeats
or arrival order. Files read and state lie in the stream's checkpoint folder:
a run that was stopped goes on from its last completed batch, and the current
rows are read from the state without the exports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.dedup import packed_row
from tillcast.sources.exports import RAW_SCHEMAS

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class CurrentRows:
    """The current row per key of the export ``table`` that arrives at ``source``.

    ``prepare`` turns raw rows into those to choose from; ``order_by`` gives the order in which the first is kept.
    """

    spark: SparkSession
    source: str
    table: str
    checkpoint: str
    prepare: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    order_by: Sequence[Column | str]

    def _arriving(self, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_SCHEMAS[self.table]).format("parquet")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The export is a file or a folder of files; a pattern matches both, and files named like it that come later.
        return reader.option("basePath", self.source.rsplit("/", 1)[0]).load(f"{self.source}*")

    def update(self, files_per_batch: int | None = None) -> "CurrentRows":
        """Take in all files that have arrived since the last run."""
        rows = self.prepare(self._arriving(files_per_batch))
        best, _ = packed_row(rows, self.keys, self.order_by)
        before = self.spark.conf.get(_STATE_STORE)
        self.spark.conf.set(_STATE_STORE, _ROCKSDB)
        try:
            (rows.groupBy(*self.keys).agg(F.min(best).alias("best")).writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination())
        finally:
            self.spark.conf.set(_STATE_STORE, before)
        return self

    def rows(self) -> DataFrame:
        """The current rows, with the columns that ``prepare`` gives."""
        state = self.spark.read.format("statestore").load(self.checkpoint)
        empty = self.prepare(self.spark.createDataFrame([], RAW_SCHEMAS[self.table]))
        _, fields = packed_row(empty, self.keys, self.order_by)
        best = state.schema["value"].dataType.fieldNames()[0]
        return state.select(*[F.col("key")[c].alias(c) if c in self.keys else F.col("value")[best][fields[c]].alias(c)
                              for c in empty.columns])
