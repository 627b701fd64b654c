"""Streaming jobs over ledger change feeds.

All three read a table folder as a file stream (oldest files first, a
bounded number of files per micro-batch) and keep their progress in a
checkpoint folder, so a restart resumes where the last committed batch
ended: no change is lost or applied twice.

* ``transaction_upsert`` merges each batch into a current-state table where
  the latest ``updated_at`` per transaction wins, whatever the arrival order.
* ``attempt_stream_ingest`` appends the first delivery of every attempt.
* ``gateway_health_stream`` counts these attempts per gateway and event-time
  hour, however late they come.

Keyed tables are merged on read: each batch writes only its own changes,
and a periodic compaction folds them into a new base (see
:class:`VersionedMergeSink`). A batch replayed after a failure rewrites the
same folders with the same rows, so replays are idempotent.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.rates import pct
from paylake.session import new_run_folder
from paylake.sources.ledger import Ledger
from paylake.sources.schemas import LEDGER_SCHEMAS


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (then in the other columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_v")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one before anything is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _run_name(checkpoint: str) -> str:
    """Short name for a checkpoint, whose batch numbers start at 0."""
    return f"{zlib.crc32(checkpoint.encode()):08x}"


class VersionedMergeSink:
    """A ``foreachBatch`` sink keeping a keyed current-state table, merged on read.

    Each batch writes only its own latest row per key. Every ``compact_every`` (at
    least two) of these layers are folded into one of the next level, as many of those
    into one of the level above, and so on: a change is rewritten once per level,
    however large the table grows. A commit log ``<target>/_commits`` numbers each step
    after its data is written. Readers take the layers that no later one has folded and
    keep the greatest ``order`` per key. Folders are named for the checkpoint and batch:
    a replayed batch rewrites its own, and a new checkpoint on an existing target adds
    to what is there.
    """

    def __init__(self, target: str, keys: Sequence[str], order: Sequence[str],
                 compact_every: int = 10, checkpoint: str = ""):
        self.target = target.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.compact_every = max(2, compact_every)
        self.run = _run_name(checkpoint)

    def _log(self, spark: SparkSession) -> DataFrame:
        """All steps. A base holds the steps from ``since`` up to its own; without one, all before it."""
        return _stored(spark, f"{self.target}/_commits", "seq bigint, name string, kind string, level int, since bigint")

    def _steps(self, spark: SparkSession) -> list:
        """The layers that make up the table, at most ``compact_every`` of each level."""
        log = self._log(spark)
        folded = log.where("kind = 'base'").select(F.coalesce("since", F.lit(0)).alias("from"), F.col("seq").alias("to"))
        level = F.coalesce("level", (F.col("kind") == "base").cast("int"))
        return (log.join(F.broadcast(folded), (F.col("seq") >= F.col("from")) & (F.col("seq") < F.col("to")), "left_anti")
                .withColumn("level", level).orderBy("seq").collect())

    def _merged(self, spark: SparkSession, steps: list) -> DataFrame:
        layers = [f"{self.target}/{s.kind}/{s.name}" for s in steps]
        return latest_by(spark.read.parquet(*layers), self.keys, self.order)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The latest committed state, or None before the first commit."""
        steps = self._steps(spark)
        return self._merged(spark, steps) if steps else None

    def _write(self, rows: DataFrame, name: str, kind: str, level: int = 0, since: int | None = None) -> None:
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{self.target}/{kind}/{name}")
        log = self._log(spark)
        if log.where((F.col("name") == name) & (F.col("kind") == kind)).isEmpty():
            last = log.agg(F.max("seq")).first()[0]
            spark.createDataFrame([(0 if last is None else last + 1, name, kind, level, since)], log.schema).write \
                .mode("append").parquet(f"{self.target}/_commits")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{self.run}-{batch_id}"
        self._write(latest_by(batch, self.keys, self.order), name, "delta")
        while True:
            steps = self._steps(spark)
            level = steps[-1].level
            equal = [s for s in steps if s.level == level]
            if len(equal) < self.compact_every:
                return
            self._write(self._merged(spark, equal), f"{name}-{level + 1}", "base", level + 1, equal[0].seq)


def stream_table(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a Parquet table stored as one file or as a folder of files."""
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    parent, name = path.rstrip("/").rsplit("/", 1)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # The table is a single file; stream its folder filtered to that name.
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _start(query_builder, checkpoint: str):
    return query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def transaction_upsert(spark: SparkSession, root: str, target: str | None = None,
                       checkpoint: str | None = None, files_per_batch: int = 1,
                       compact_every: int = 10) -> DataFrame:
    """Merge the transaction change stream into a current-state table keyed by transaction id.

    The latest ``updated_at`` wins, so an older change arriving later never
    replaces a newer row. Returns the final current-state table.
    """
    target = target or new_run_folder(spark, "transaction_upsert")
    checkpoint = checkpoint or f"{target}/checkpoint"
    schema = LEDGER_SCHEMAS["payment_transactions"]
    src = stream_table(spark, Ledger.of(spark, root).path("payment_transactions"), schema, files_per_batch)
    sink = VersionedMergeSink(target, ["transaction_id"], ["updated_at"], compact_every, checkpoint)
    _start(src.writeStream.foreachBatch(sink), checkpoint).awaitTermination()
    out = sink.current(spark)
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select(*schema.fieldNames())


#: Keys seen are kept on disk with a bounded share of memory, and a batch saves only those that it adds.
_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


class FirstDeliverySink:
    """Stores the first delivery of every key of a stream, each batch in a folder of its own.

    The stream's own state tells which keys came before, so a batch costs work in
    proportion to its size. Folders are named for the checkpoint and batch: a replayed
    batch replaces its own rows. A new checkpoint on an old table adds to it; only then
    are batches compared with stored rows, those of the other checkpoints. ``summarise``
    may turn the new rows into a small table, which is stored beside them.
    """

    def __init__(self, target: str, checkpoint: str, schema, key: str, summarise=None):
        self.rows, self.summaries = f"{target.rstrip('/')}/rows", f"{target.rstrip('/')}/summaries"
        self.checkpoint, self.run = checkpoint, _run_name(checkpoint)
        self.schema, self.key, self.summarise = schema, key, summarise
        self.others: DataFrame | None = None

    def ingest(self, stream: DataFrame) -> None:
        """Store what the stream has to offer now."""
        spark = stream.sparkSession
        others = _stored(spark, self.rows, f"{self.key} string, batch string").where(~F.col("batch").startswith(self.run))
        self.others = None if others.isEmpty() else others.select(self.key)
        # Every task reports on every part of the state after each batch. So the state has as many
        # parts as can be worked on at once, however many other shuffles have.
        settings = {**_STATE_ON_DISK, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        before = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            # The query keeps the settings that it starts with.
            query = _start(stream.dropDuplicates([self.key]).writeStream.foreachBatch(self), self.checkpoint)
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)
        query.awaitTermination()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={self.run}-{batch_id}"
        # One file per core rather than one per partition of the state.
        rows = batch.coalesce(spark.sparkContext.defaultParallelism)
        if self.others is not None:
            rows = rows.join(self.others, self.key, "left_anti")
        rows.write.mode("overwrite").parquet(f"{self.rows}/{own}")
        if self.summarise:
            new = _stored(spark, f"{self.rows}/{own}", self.schema)
            self.summarise(new).coalesce(1).write.mode("overwrite").parquet(f"{self.summaries}/{own}")


def attempt_stream_ingest(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Ingest attempts into an append-only table, keeping one row of each attempt.

    Repeated deliveries are dropped within and across batches and restarts, and no
    first delivery is, however late. Returns the ingested table.
    """
    target = target or new_run_folder(spark, "attempt_ingest")
    checkpoint = checkpoint or f"{target}/checkpoint"
    schema = LEDGER_SCHEMAS["payment_attempts"]
    src = stream_table(spark, Ledger.of(spark, root).path("payment_attempts"), schema, files_per_batch)
    sink = FirstDeliverySink(target, checkpoint, schema, "attempt_id")
    sink.ingest(src)
    return _stored(spark, sink.rows, schema).select(*schema.fieldNames())


def gateway_health_stream(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Hourly attempts, successes and timeouts per gateway, by event time, from the attempt stream.

    Repeated deliveries count once, and late rows count in their own hour. Each
    batch stores the counts of its new attempts; the result adds them up.
    """
    target = target or new_run_folder(spark, "gateway_health")
    checkpoint = checkpoint or f"{target}/checkpoint"
    schema = LEDGER_SCHEMAS["payment_attempts"]
    src = stream_table(spark, Ledger.of(spark, root).path("payment_attempts"), schema, files_per_batch)

    # Plain arithmetic on wall-clock time, so the session's time zone plays no part.
    hour = F.expr("attempted_at - make_dt_interval(0, 0, minute(attempted_at), extract(SECOND FROM attempted_at))")

    def hourly(attempts: DataFrame) -> DataFrame:
        return attempts.groupBy("gateway_provider", hour.alias("window_start")).agg(
            F.count("*").alias("attempts"), F.count_if(F.col("attempt_status") == "SUCCESS").alias("successes"),
            F.count_if(F.col("attempt_status") == "TIMEOUT").alias("timeouts"))

    sink = FirstDeliverySink(target, checkpoint, schema, "attempt_id", hourly)
    sink.ingest(src)
    counts = ["attempts", "successes", "timeouts"]
    parts = _stored(spark, sink.summaries, "gateway_provider string, window_start timestamp_ntz, attempts bigint, "
                                           "successes bigint, timeouts bigint")
    total = parts.groupBy("gateway_provider", "window_start").agg(*(F.sum(c).alias(c) for c in counts))
    return total.select("gateway_provider", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        *counts, pct("successes", "attempts").alias("success_rate_pct"),
                        pct("timeouts", "attempts").alias("timeout_rate_pct"))
