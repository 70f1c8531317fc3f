"""Detection of approved transactions made soon after their IP address was denied access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_micros, unix_micros, when

from watchweir.functions.numbers import floor_div
from watchweir.functions.text import is_non_empty
from watchweir.functions.times import MINUTE
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import union_all
from watchweir.operators.running import LastValue, RunningSum, with_running
from watchweir.schemas import TIMESTAMP, LONG, MONEY, STRING, build_schema
from watchweir.session import run_concurrently
from watchweir.sources import filesystem
from watchweir.streaming.job import UpsertJob
from watchweir.streaming.pruning import epoch_day, collect_shifted_days
from watchweir.vocabulary import DENIAL_CODES
from watchweir.workspace import materialize, scratch_scope


class DeniedThenPaid(UpsertJob):
    """Flags approved transactions whose IP address was denied access in the preceding 30 minutes.

    The job takes two streams, transactions and log lines, and either side may arrive first. A
    stream-stream join would emit every pair for a hot IP address. Instead, both sides are appended to
    one history table, and active denials are counted over the time ranges that a batch affects.
    """

    output_mode = "append"
    schema = build_schema(
        id_trx=STRING,
        ubicacion_ip=STRING,
        fecha=TIMESTAMP,
        monto=MONEY,
        denials=LONG,
        last_denied_at=TIMESTAMP,
    )
    keys = ("id_trx",)
    window = 30 * MINUTE

    def transform(self, transactions_df: DataFrame, logs_df: DataFrame) -> DataFrame:
        payments_df = transactions_df.filter("aprobada").select(
            col("ubicacion_ip").alias("address"),
            unix_micros("fecha").alias("at"),
            "id_trx",
            "monto",
        )
        denials_df = logs_df.filter(col("codigo_estado").isin(*DENIAL_CODES)).select(
            col("ip_origen").alias("address"),
            unix_micros("fecha_hora").alias("at"),
            "id_log",
        )
        return union_all([payments_df, denials_df]).filter(
            is_non_empty("address") & col("at").isNotNull()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_df = materialize(batch_df)
            events_df = (
                new_df.union(self._touched_history(new_df)) if batch_id else new_df
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.table.upsert(self._flagged(events_df), batch_id),
                lambda: self._remember(new_df),
            )

    def _remember(self, new_df: DataFrame) -> None:
        """Append rows to the day-partitioned history. Duplicates from a replay are dropped before counting."""
        partitioned_df = new_df.withColumn("day", epoch_day("at")).hint(
            "rebalance", "day"
        )
        partitioned_df.write.mode("append").partitionBy("day").parquet(
            f"{self.folder}/history"
        )

    def _touched_history(self, new_df: DataFrame) -> DataFrame:
        """Read the stored payments whose flags the new rows may change, and all stored denials that affect a flag."""
        nearby_partitions = {
            f"day={day}" for day in collect_shifted_days(new_df, "at", (-1, 0, 1))
        }
        partition_dirs = filesystem.glob(self.spark, f"{self.folder}/history/day=*")
        paths = [
            entry.path
            for entry in partition_dirs
            if entry.path.rpartition("/")[2] in nearby_partitions
        ]
        if not paths:
            return new_df.limit(0)
        # A new row affects payments in its own time bucket and the next; those need denials from one bucket earlier.
        bucket = floor_div(col("at"), self.window)
        exploded_df = new_df.withColumn("shift", explode(lit([-1, 0, 1])))
        buckets_df = exploded_df.groupBy(
            "address", (bucket + col("shift")).alias("slot")
        ).agg(F.max("shift").alias("shift"))
        history_df = (
            self.spark.read.schema(new_df.schema)
            .parquet(*paths)
            .withColumn("slot", bucket)
        )
        affected_df = lookup_join(history_df, buckets_df, ["address", "slot"]).filter(
            col("id_trx").isNull() | (col("shift") >= 0)
        )
        return affected_df.select(*new_df.columns)

    def _flagged(self, events_df: DataFrame) -> DataFrame:
        # A denial adds 1 to the running count at its timestamp and subtracts 1 just after the window; payments add 0.
        deltas = explode(when(col("id_trx").isNull(), lit([1, -1])).otherwise(lit([0])))
        timeline_df = (
            events_df.distinct()
            .withColumn("step", deltas)
            .withColumns(
                {
                    "denied_at": when(col("step") == 1, col("at")),
                    "at": when(
                        col("step") == -1, col("at") + self.window + 1
                    ).otherwise(col("at")),
                }
            )
        )
        running_df = with_running(
            timeline_df,
            ["address"],
            ["at", "id_trx", "id_log"],
            denials=RunningSum("step"),
            last=LastValue("denied_at"),
        )
        return running_df.filter(
            col("id_trx").isNotNull() & (col("denials") > 0)
        ).select(
            "id_trx",
            col("address").alias("ubicacion_ip"),
            timestamp_micros("at").alias("fecha"),
            "monto",
            "denials",
            timestamp_micros("last").alias("last_denied_at"),
        )
