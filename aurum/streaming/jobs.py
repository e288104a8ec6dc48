"""Structured Streaming versions of the golden-copy jobs.

Raw and landed tables are read as append-only file streams.  Keyed results
are kept by Spark's stateful streaming aggregation: the survivorship order is
encoded as a struct whose natural maximum is the winning row (lowest rank,
then newest load, then greatest values, NULLs last), so ``max`` per key is
an associative, order-independent merge and the state holds one row per key.
Each micro-batch's changed keys are written by ``foreachBatch`` into a
keyed log partitioned by batch id; replaying a batch after a restart
overwrites its own partition, so the sink is exactly-once together with the
checkpointed source offsets and state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aurum import DEFAULT_PRIORITY
from aurum import schemas
from aurum.functions.columns import priority_rank
from aurum.operators import actions as act
from aurum.operators import quality as q
from aurum.operators import survivorship as sv
from aurum.plans.ingest import INGEST_FEEDS, facts_of, parsed_responses, rejected_responses
from aurum.schemas import ACTION_KEY, PRICE_KEY, RAW_TABLES
from aurum.session import new_run_dir
from aurum.sources.tables import read_table, table_path
from aurum.sources.warehouse import RawStore, read_or_empty


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as an append-only stream (new files become new rows)."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class KeyedLog:
    """A table maintained by upserts: each batch's changed rows under ``delta/batch_id=N``.

    The current table keeps, per key, the row of the latest batch.  Every
    ``compact_every`` batches the current table is written as a new base and
    a marker records up to which batch it reaches, so reading the table costs
    one base plus at most that many deltas (older deltas are pruned by
    partition), however long the stream runs.  Replaying a batch after a
    restart rewrites the same delta and, if due, the same base.
    """

    MARKER_SCHEMA = "base STRING, upto BIGINT"

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = 20):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), tuple(keys)
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.root}/delta"))
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact(batch_id)

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote, read back from its own partition."""
        return (self.spark.read.parquet(f"{self.root}/delta")
                .where(F.col("batch_id") == batch_id).drop("batch_id"))

    def _latest_base(self, before: int | None = None):
        from pyspark.errors import AnalysisException
        try:
            markers = self.spark.read.schema(self.MARKER_SCHEMA).json(f"{self.root}/markers")
        except AnalysisException:
            return None
        if before is not None:
            markers = markers.where(F.col("upto") < before)
        latest = markers.orderBy(F.col("upto").desc()).limit(1).collect()
        return (latest[0]["base"], latest[0]["upto"]) if latest else None

    def compact(self, batch_id: int) -> None:
        base = f"{self.root}/base-{batch_id}"
        # Built only from bases and deltas up to this batch, never from the
        # base being written, so a replay can rewrite it safely.
        current = self._current_with_batch(upto=batch_id)
        if current is None:
            return
        current.write.mode("overwrite").parquet(base)
        (self.spark.createDataFrame([(base, batch_id)], self.MARKER_SCHEMA)
         .coalesce(1).write.mode("overwrite").json(f"{self.root}/markers/upto={batch_id}"))

    def _current_with_batch(self, upto: int | None = None, only: DataFrame | None = None):
        from pyspark.errors import AnalysisException
        try:
            deltas = self.spark.read.parquet(f"{self.root}/delta")
        except AnalysisException:
            return None
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= upto)
        latest = self._latest_base(before=upto)
        if latest is not None:
            base, upto = latest
            rows = self.spark.read.parquet(base).unionByName(deltas.where(F.col("batch_id") > upto))
        else:
            rows = deltas
        if only is not None:
            # Narrow to the given keys before the top-1 window, so only their
            # versions are shuffled.
            rows = rows.join(only.select(*self.keys).distinct(), list(self.keys), "left_semi")
        return sv.keep_best(rows, self.keys, [F.col("batch_id").desc()])

    def current(self, schema) -> DataFrame:
        rows = self._current_with_batch()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.drop("batch_id")


def run_to_end(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source makes."""
    query = (df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------- golden prices
def _best_struct(priority: Sequence[str]) -> Column:
    # Natural struct order: greater is better.  Rank ascending becomes its negation;
    # a NULL field sorts lowest, which puts NULLs last among equals.
    return F.struct((-priority_rank(F.col("src"), priority)).alias("neg_pri"), "load_id", "open", "high",
                    "low", "close", "adj_close", "volume", "src")


def golden_stream(spark: SparkSession, paths: dict[str, str], files_per_batch: int | None = None,
                  priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    """Streaming aggregation: the current best raw row per (instrument_id, trade_date)."""
    streams = {name: read_stream(spark, paths[name], name, files_per_batch)
               for name in ("raw_av_adjusted", "raw_stooq_prices", "raw_yf_prices")}
    aligned = sv.union_vendor_prices(streams["raw_av_adjusted"], streams["raw_stooq_prices"],
                                     streams["raw_yf_prices"])
    best = aligned.groupBy(*PRICE_KEY).agg(F.max(_best_struct(priority)).alias("best"))
    return best.select(*PRICE_KEY, *[F.col(f"best.{c}").alias(c) for c in sv.RECENCY_ORDER],
                       F.col("best.src").alias("source_primary"))


def _with_long(schema: StructType, name: str) -> StructType:
    """A copy of ``schema`` with one more BIGINT column (the shared schemas stay untouched)."""
    return StructType(list(schema.fields) + [StructField(name, LongType(), True)])


def golden_from_log(log: KeyedLog) -> DataFrame:
    return log.current(_with_long(schemas.CORE_FACT_PRICES_EOD, "load_id")).select(*sv.GOLDEN_COLUMNS)


def maintain_golden(spark: SparkSession, paths: dict[str, str], work: str, files_per_batch: int | None = None,
                    on_batch: Callable[[KeyedLog, DataFrame, int], None] | None = None) -> KeyedLog:
    log = KeyedLog(spark, f"{work}/golden", PRICE_KEY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        from pyspark.errors import AnalysisException

        log.write(batch, batch_id)
        if on_batch is not None:
            # Read back what was written rather than recomputing the stateful batch.
            try:
                written = log.batch_rows(batch_id)
            except AnalysisException:
                written = batch.limit(0)
            on_batch(log, written, batch_id)

    run_to_end(golden_stream(spark, paths, files_per_batch), f"{work}/checkpoint-golden", sink)
    return log


def stream_path(root: str, name: str) -> str:
    """Stream source path of a table; a one-character glob class makes a single-file
    table readable by the file stream source, which otherwise wants a folder."""
    return table_path(root, name)[:-1] + "[t]"


def table_paths(root: str, names: Sequence[str]) -> dict[str, str]:
    return {n: stream_path(root, n) for n in names}


def stream_golden_prices(spark: SparkSession, root: str) -> DataFrame:
    """Golden prices maintained while raw vendor rows arrive as streams."""
    work = new_run_dir(spark, "stream-golden")
    log = maintain_golden(spark, table_paths(root, RAW_TABLES), work)
    return golden_from_log(log)


TOTALS_SCHEMA = "null_fields BIGINT, non_positive BIGINT, batch_id BIGINT"


def _flag_sums(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_if(q.null_field_flag()).cast("long").alias("null_fields"),
                    F.count_if(q.non_positive_flag()).cast("long").alias("non_positive"))


def quality_totals_step(log: KeyedLog, changed: DataFrame, batch_id: int, totals_root: str) -> None:
    """Running check totals after one batch: previous totals plus (new - old) flags of changed keys.

    Old rows are the changed keys' versions before this batch, read with only
    the key and checked columns and matched to the batch's keys, so a batch
    costs a narrow scan of the log instead of a full re-check of the table.
    Replaying a batch reads the same earlier state and rewrites the same totals.
    """
    spark = log.spark
    checked = ["instrument_id", "trade_date", "open", "high", "low", "close"]
    before = log._current_with_batch(upto=batch_id - 1, only=changed)
    if before is None:
        old = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in (
            ("instrument_id", "STRING"), ("trade_date", "DATE"), ("open", "DOUBLE"), ("high", "DOUBLE"),
            ("low", "DOUBLE"), ("close", "DOUBLE"))))
    else:
        old = before.select(*checked)
    new_sums = _flag_sums(changed.select(*checked)).collect()[0]
    old_sums = _flag_sums(old).collect()[0]
    earlier = (read_or_empty(spark, totals_root, TOTALS_SCHEMA)
               .where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect())
    base = (earlier[0]["null_fields"], earlier[0]["non_positive"]) if earlier else (0, 0)
    row = (base[0] + new_sums["null_fields"] - old_sums["null_fields"],
           base[1] + new_sums["non_positive"] - old_sums["non_positive"])
    (spark.createDataFrame([row], "null_fields BIGINT, non_positive BIGINT")
     .write.mode("overwrite").parquet(f"{totals_root}/batch_id={batch_id}"))


def stream_dq_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report kept current over the maintained golden table, batch by batch."""
    work = new_run_dir(spark, "stream-dq")
    totals_root = f"{work}/totals"

    def step(log: KeyedLog, batch: DataFrame, batch_id: int) -> None:
        quality_totals_step(log, batch, batch_id, totals_root)

    log = maintain_golden(spark, table_paths(root, RAW_TABLES), work, on_batch=step)
    return quality_report_from_totals(spark, totals_root, golden_from_log(log))


def quality_report_from_totals(spark: SparkSession, totals_root: str, golden: DataFrame) -> DataFrame:
    """The report rows from the latest running totals (keys are unique, so check 1 is 0)."""
    latest = read_or_empty(spark, totals_root, TOTALS_SCHEMA).orderBy(F.col("batch_id").desc()).limit(1)
    if latest.isEmpty():
        return q.report(q.check_counts(golden))
    counts = latest.select(F.lit(0).cast("long").alias("duplicate_keys"), "null_fields", "non_positive")
    return q.report(counts)


# ---------------------------------------------------------------- load counts
def load_count_stream(spark: SparkSession, paths: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    parts = []
    for name in RAW_TABLES:
        s = read_stream(spark, paths[name], name, files_per_batch)
        date_col = "action_date" if name == "raw_yf_actions" else "trade_date"
        parts.append(s.select(F.lit(name).alias("table_name"), "load_id", "instrument_id",
                              F.col(date_col).alias("d")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # State per (table, load, instrument): bounded by the instruments of a load.
    return rows.groupBy("table_name", "load_id", "instrument_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("min_date"), F.max("d").alias("max_date"))


def stream_load_counts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-load row counts and date ranges kept current while raw rows are appended."""
    work = new_run_dir(spark, "stream-loads")
    keys = ("table_name", "load_id", "instrument_id")
    log = KeyedLog(spark, f"{work}/per_instrument", keys)
    run_to_end(load_count_stream(spark, table_paths(root, RAW_TABLES), files_per_batch),
               f"{work}/checkpoint", log.write)
    schema = "table_name STRING, load_id BIGINT, instrument_id STRING, n BIGINT, min_date DATE, max_date DATE"
    return log.current(schema).groupBy("table_name", "load_id").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("instrument_id").alias("n_instruments"),
        F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))


# ----------------------------------------------------------- corporate actions
def actions_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    classified = act.corporate_actions(read_stream(spark, path, "raw_yf_actions", files_per_batch))
    best = F.max(F.struct("load_id", "cash_amount", "split_coeff")).alias("best")
    return classified.groupBy(*ACTION_KEY).agg(best).select(
        *ACTION_KEY, F.col("best.cash_amount").alias("cash_amount"), F.col("best.split_coeff").alias("split_coeff"))


def stream_corporate_actions(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A keyed actions table kept current while raw Yahoo actions arrive."""
    work = new_run_dir(spark, "stream-actions")
    log = KeyedLog(spark, f"{work}/actions", ACTION_KEY)
    run_to_end(actions_stream(spark, stream_path(root, "raw_yf_actions"), files_per_batch),
               f"{work}/checkpoint", log.write)
    return log.current(schemas.CORE_FACT_CORPORATE_ACTIONS)


# -------------------------------------------------------------- landed ingest
def ingest_landed_stream(spark: SparkSession, landed_path: str, master: DataFrame, work: str,
                         files_per_batch: int | None = None) -> RawStore:
    """Ingest landed responses as they arrive.

    Copies of a fetch and an Alpha Vantage retry can arrive in different
    batches, so each batch is first logged, then every symbol that it brings
    is ingested again from all logged responses to that symbol in the load.
    The load's other rows are taken over as they are: the raw tables and the
    list of rejected responses always hold exactly one ingest of each load
    seen so far.
    """
    store = RawStore(spark, f"{work}/raw")
    landed_log = f"{work}/landed"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The log is partitioned by load, so re-reading the loads this batch
        # touches prunes every other load's files (dynamic partition pruning).
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id", "batch_id").parquet(landed_log))
        loads = batch.select("load_id").distinct()
        logged = spark.read.schema(_with_long(schemas.LANDED_RESPONSES, "batch_id")).parquet(landed_log)
        fetched = batch.select(F.col("load_id").alias("_load"), F.col("source").alias("_source"), F.col("vendor_symbol").alias("_symbol")).distinct()
        same = F.expr("load_id = _load and source <=> _source and vendor_symbol <=> _symbol")
        touched = logged.join(fetched, same, "left_semi").drop("batch_id")

        def with_others(rows: DataFrame, held: DataFrame) -> DataFrame:
            return rows.unionByName(held.join(loads, "load_id", "left_semi").join(fetched, same, "left_anti").select(rows.columns))

        parsed = []
        for feed, table, rows_of in INGEST_FEEDS:
            parsed.append(parsed_responses(touched, feed))
            store.append(table, with_others(rows_of(parsed[-1], master), store.appended(table)), loads)
        store.rejected.replace(with_others(rejected_responses(touched, facts_of(parsed)), store.rejected.read()), loads)

    run_to_end(read_stream(spark, landed_path, "landed_responses", files_per_batch),
               f"{work}/checkpoint", sink, mode="append")
    return store


def stream_ingest_landed(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows appended per raw table after the landed-response stream drains."""
    work = new_run_dir(spark, "stream-ingest")
    store = ingest_landed_stream(spark, stream_path(root, "landed_responses"),
                                 read_table(spark, root, "instrument_master"), work, files_per_batch)
    out = None
    for t in RAW_TABLES:
        part = store.appended(t).agg(F.count(F.lit(1)).alias("rows_appended")).select(
            F.lit(t).alias("table_name"), "rows_appended")
        out = part if out is None else out.unionByName(part)
    return out

