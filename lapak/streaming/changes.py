"""The current state of each order, kept from a stream of changes.

Every micro-batch of changes is appended to a log. Every few batches the log is
folded: the newest change of each order goes into a new snapshot, and the
batches that it covers are no longer read. Snapshots keep deletions too, so an
older change that arrives late never brings an order back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapak.streaming.tables import ChangeLog, KeyedSnapshots

CHANGES_SCHEMA = ("change_seq bigint, batch_id bigint, action string, order_id string, order_status string, "
                  "settlement_amount decimal(18,2), changed_at timestamp_ntz")
STATE_SCHEMA = ("order_id string, order_status string, settlement_amount decimal(18,2), changed_at timestamp_ntz, "
                "change_seq bigint, action string")
_STATE = ("order_id", "order_status", "settlement_amount", "changed_at", "change_seq", "action")


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest ``change_seq`` of each order, deletions included.

    Changes without an order id, or that neither upsert nor delete, don't count.
    """
    known = changes.where(F.col("order_id").isNotNull() & F.col("action").isin("upsert", "delete"))
    newest = known.groupBy("order_id").agg(F.max(F.struct("change_seq", *_STATE[1:4], "action")).alias("_new"))
    return newest.select("order_id", *[F.col(f"_new.{c}").alias(c) for c in _STATE[1:]])


class OrderStates:
    """The log and the snapshots under one folder."""

    def __init__(self, path: str) -> None:
        self.log = ChangeLog(f"{path.rstrip('/')}/log", ("order_id",), STATE_SCHEMA)
        self.snapshots = KeyedSnapshots(f"{path.rstrip('/')}/snapshots", ("order_id",), STATE_SCHEMA)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Log a batch; a replayed batch that a snapshot covers already is left out."""
        folded = self.snapshots.latest_version(changes.sparkSession)
        if folded is None or batch_id > folded:
            self.log.append(newest_changes(changes), batch_id)

    def _newest(self, spark: SparkSession) -> tuple[DataFrame, int | None]:
        folded = self.snapshots.latest_version(spark)
        later, last = self.log.after(spark, -1 if folded is None else folded)
        return newest_changes(self.snapshots.read(spark).unionByName(later)), last

    def fold(self, spark: SparkSession) -> None:
        """Write a snapshot of all committed batches, then drop those that this
        object logged. Batches of earlier runs stay on disk, but aren't read."""
        newest, last = self._newest(spark)
        if last is not None:
            self.snapshots.replace(newest, last)
            self.log.drop_written(spark, last)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every order whose newest change isn't a deletion."""
        return self._newest(spark)[0].where("action = 'upsert'").drop("action")


def order_states_stream(changes: DataFrame, out: str, checkpoint: str, fold_every: int = 20,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that logs ``changes`` under ``out`` and folds the log
    after every ``fold_every`` batches."""
    states = OrderStates(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        states.append(batch, batch_id)
        if (batch_id + 1) % fold_every == 0:
            states.fold(batch.sparkSession)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
