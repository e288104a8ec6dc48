"""Storage for the tables the jobs write: append-only raw tables and
snapshot-published core tables, all Parquet in a shared folder.

Raw tables.  A raw table is its base rows (a folder the job only reads, such
as an earlier export) plus the loads this store has appended.  Appended rows
are kept by ``load_id``, and writing a load again replaces that load instead
of doubling it, also when nothing is left of it: a rerun after a stop is
exactly-once per load.  Other loads are never touched.  A load can be
withdrawn, base rows included; earlier states of a table stay readable.

Core snapshots.  Every build writes its three tables into a fresh snapshot
folder and, only after all three are written and checked, a completion
marker.  Readers take the newest snapshot that has a marker, falling back to
the base tables; files of an unfinished build are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from aurum import schemas
from aurum.sources.tables import read_table

MARKER = "committed"
#: The folders within a table of prices.
YEAR = "trade_year"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows when nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class LoadTable:
    """Rows kept by ``load_id``, where writing a load again replaces all it had.

    Each write puts its rows into a new version folder, then lists that version as the current one of every load it
    replaces.  A load that has become empty is listed without a version, so its earlier rows are gone.  Readers follow
    the list and never see the rows of a write that stopped before listing them.  One writer at a time.
    """

    LISTED = "load_id BIGINT, seq BIGINT, version STRING"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def listed(self, state: int | None = None) -> DataFrame:
        found = read_or_empty(self.spark, f"{self.path}/loads", self.LISTED)
        return found if state is None else found.where(F.col("seq") <= state)

    def state(self) -> int:
        """The number of the current state, to read the table as it is now after later writes."""
        return self.listed().agg(F.max("seq")).first()[0] or 0

    def read(self, state: int | None = None) -> DataFrame:
        stored = StructType([*self.schema.fields, StructField("version", StringType())])
        current = self.listed(state).groupBy(F.col("load_id").alias("_load")).agg(F.max_by("version", "seq").alias("_version"))
        rows = read_or_empty(self.spark, f"{self.path}/rows", stored)
        mine = (F.col("version") == F.col("_version")) & F.col("load_id").eqNullSafe(F.col("_load"))
        return rows.join(current, mine).select(self.schema.names)

    def replace(self, rows: DataFrame, loads: DataFrame | None = None) -> int:
        """Write ``rows`` as the whole content of the loads in ``loads`` (by default those in ``rows``); return their number.

        An empty batch writes no files, except to list loads of which the table holds rows as emptied.
        """
        if rows.isEmpty():
            if loads is not None:
                held = self.listed().select(F.col("load_id").alias("_load")).distinct()
                self.withdraw(loads.join(held, F.col("load_id").eqNullSafe(F.col("_load")), "left_semi"))
            return 0
        version = uuid.uuid4().hex
        path = f"{self.path}/rows/version={version}"
        rows.select(self.schema.names).write.partitionBy("load_id").parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path)
        replaced = written.select("load_id")
        if loads is not None:
            replaced = replaced.unionByName(loads.select("load_id"))
        self._list(replaced, version)
        return written.count()

    def withdraw(self, loads: DataFrame) -> None:
        """Take the loads out of the table; their files stay for readers of earlier states."""
        if not loads.isEmpty():
            self._list(loads, None)

    def _list(self, loads: DataFrame, version: str | None) -> None:
        seq = F.lit(self.state() + 1).cast("long").alias("seq")
        listed = loads.select("load_id").distinct().select("load_id", seq, F.lit(version).cast("string").alias("version"))
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")


class RawStore:
    """Append-only raw tables: base rows from ``base_root`` plus appended loads under ``root``.

    A load that was written or withdrawn here replaces the base rows of that load.  ``rejected`` lists the responses of
    the appended loads that were kept out, with the reason; ``failures`` lists the instruments for which a fetch brought
    no data.
    """

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root
        self.rejected = LoadTable(spark, f"{self.root}/rejected_responses", schemas.REJECTED_RESPONSES)
        self.failures = LoadTable(spark, f"{self.root}/ingest_failures", schemas.INGEST_FAILURES)

    def table(self, name: str) -> LoadTable:
        return LoadTable(self.spark, f"{self.root}/{name}", schemas.TABLES[name])

    def appended(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read(self, name: str, state: int | None = None) -> DataFrame:
        """The whole table, by default as it is now; state 0 is the base."""
        table = self.table(name)
        rows = table.read(state)
        if self.base_root is not None:
            own = table.listed(state).select("load_id").distinct()
            base = read_table(self.spark, self.base_root, name).select(rows.columns)
            rows = base.join(own, "load_id", "left_anti").select(rows.columns).unionByName(rows)
        return rows

    def append(self, name: str, batch: DataFrame, loads: DataFrame | None = None) -> int:
        """Write ``batch`` as whole loads and return its row count; see :meth:`LoadTable.replace`."""
        return self.table(name).replace(batch, loads)


class SnapshotCatalog:
    """Core-table snapshots under ``root``; ``base_root`` holds the snapshot before the first build."""

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root
        self._made: list[str] = []

    def markers(self) -> DataFrame:
        """One row per completed snapshot: its folder and completion time."""
        schema = "snapshot STRING, completed_at TIMESTAMP, seq STRING"
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/*/{MARKER}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def newest(self, n: int) -> list[str]:
        """Folders of the ``n`` newest completed snapshots, the newest first."""
        return [r["snapshot"] for r in self.markers().orderBy(F.col("completed_at").desc(), F.col("seq").desc()).limit(n).collect()]

    def current(self) -> str | None:
        """Folder of the newest completed snapshot, or None when there is none yet."""
        return next(iter(self.newest(1)), None)

    def read(self, name: str, snapshot: str | None = None) -> DataFrame:
        """A table of ``snapshot``, by default of the current one."""
        snap = snapshot or self.current()
        if snap is not None:
            return self.spark.read.schema(schemas.TABLES[name]).parquet(f"{snap}/{name}").select(schemas.TABLES[name].names)
        if self.base_root is not None:
            return read_table(self.spark, self.base_root, name)
        return self.spark.createDataFrame([], schemas.TABLES[name])

    def prices_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """The current price fact from ``first`` to ``last``, both included. Of a snapshot, only their years are read."""
        snap, days = self.current(), F.col("trade_date").between(F.lit(first), F.lit(last))
        if snap is None:
            return self.read("core_fact_prices_eod").where(days)
        schema = schemas.CORE_FACT_PRICES_EOD
        stored = self.spark.read.schema(StructType([*schema, StructField(YEAR, IntegerType())])).parquet(f"{snap}/core_fact_prices_eod")
        return stored.where(F.col(YEAR).between(first.year, last.year) & days).select(schema.names)

    def new_snapshot(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self._made.append(f"{self.root}/snapshot-{stamp}-{uuid.uuid4().hex[:12]}")
        return self._made[-1]

    def expire(self, keep: int) -> list[str]:
        """Remove the snapshots that this object has made, stopped builds included, but for the ``keep`` newest complete ones.

        Returns the removed folders.  What other runs have made stays: only they know that nobody else needs it.  A
        snapshot loses its completion marker first, so if the removal stops midway, readers see whole snapshots only and
        another call removes the rest.
        """
        kept, removed = self.newest(keep), []
        for snapshot in [s for s in self._made if s not in kept]:
            for path in (f"{snapshot}/{MARKER}", snapshot):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.remove(snapshot)
            removed.append(snapshot)
        return removed

    def write_table(self, snapshot: str, name: str, df: DataFrame) -> int:
        """Write one table of ``snapshot`` and return its row count, which is taken while the rows are written.

        Prices are laid out by year, in files of even size that are sorted by key, so readers of some days or instruments
        skip the rest.
        """
        counted, by_year = Observation(), "trade_date" in df.columns
        if by_year:
            df = df.withColumn(YEAR, F.year("trade_date")).hint("rebalance", F.col(YEAR)).sortWithinPartitions(YEAR, *schemas.PRICE_KEY)
        writer = df.observe(counted, F.count(F.lit(1)).alias("n_rows")).write.mode("errorifexists")
        (writer.partitionBy(YEAR) if by_year else writer).parquet(f"{snapshot}/{name}")
        return counted.get["n_rows"]

    def mark_complete(self, snapshot: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.createDataFrame([(snapshot, now, snapshot.rsplit("/", 1)[-1])],
                                            "snapshot STRING, completed_at TIMESTAMP, seq STRING")
        marker.coalesce(1).write.mode("errorifexists").json(f"{snapshot}/{MARKER}")
