"""The golden prices as a stored result that new loads are merged into.

What is stored is the winning raw row of each instrument and day with the rank and load it won by, so a newly loaded
row can be compared with it as with any other raw row, in whatever order loads arrive.  The table is bucketed by its
key: merging shuffles the new rows only, and each bucket of the stored result is read where it is joined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.survivorship import winners, winning_prices
from aurum.schemas import PRICE_KEY
from aurum.sources.landed import BROADCAST_ROW_LIMIT
from aurum.sources.warehouse import SnapshotCatalog

TABLE = "golden_winners"
WINNERS = ("instrument_id STRING, trade_date DATE, won STRUCT<neg_pri: INT, load_id: BIGINT, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
           "close: DOUBLE, adj_close: DOUBLE, volume: BIGINT, source_primary: STRING>")


class GoldenStore:
    """Versions of the golden result under ``root``; readers of an earlier version are not disturbed by a merge.

    ``buckets`` is the number of files that the first result is dealt over, one for each task of a merge; later versions
    keep it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.versions = SnapshotCatalog(spark, root)
        version = self.versions.current()
        if version is not None:
            buckets = spark.read.parquet(f"{version}/layout").first()["buckets"]
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def winners(self) -> DataFrame:
        """The stored winning rows, known to Spark as bucketed; none before the first merge."""
        version = self.versions.current()
        if version is None:
            return self.spark.createDataFrame([], WINNERS)
        name, keys = f"{TABLE}_{uuid.uuid4().hex}", ", ".join(PRICE_KEY)
        # Only a table of the catalog can be declared as bucketed. The entry goes again at once; its files stay.
        self.spark.sql(f"CREATE TABLE {name} ({WINNERS}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{version}/{TABLE}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def merged(self, ranked: DataFrame, stored: DataFrame) -> DataFrame:
        """The winning rows once ``ranked`` raw rows have joined the ``stored`` ones; only the raw rows are shuffled."""
        new = winners(ranked.repartition(self.buckets, *PRICE_KEY))
        both = stored.withColumnRenamed("won", "_old").join(new, list(PRICE_KEY), "full_outer")
        return both.select(*PRICE_KEY, F.greatest("_old", "won").alias("won"))

    def merge(self, ranked: DataFrame) -> None:
        """Publish a new version with the newly loaded ``ranked`` rows; merging the same rows again changes nothing."""
        self._publish(self.merged(ranked, self.winners()))

    def reload(self, ranked: DataFrame, loads: DataFrame) -> None:
        """Publish a new version after ``loads`` (load_id) were replaced or withdrawn; ``ranked`` holds all raw rows as they are now.

        Days that one of these loads had won are ranked anew from all rows. The other days only meet the loads' new rows.
        """
        loads = loads.select(F.col("load_id").alias("_load")).distinct()
        if loads.count() <= BROADCAST_ROW_LIMIT:
            loads = F.broadcast(loads)
        stored = self.winners()
        lost = stored.join(loads, F.col("won.load_id") == F.col("_load"), "left_semi").select(*PRICE_KEY)
        again = ranked.join(lost, list(PRICE_KEY), "left_semi")
        loaded = ranked.join(loads, F.col("load_id") == F.col("_load"), "left_semi")
        kept = stored.join(loads, F.col("won.load_id") == F.col("_load"), "left_anti")
        self._publish(self.merged(again.unionByName(loaded), kept))

    def _publish(self, result: DataFrame) -> None:
        version, name = self.versions.new_snapshot(), f"{TABLE}_{uuid.uuid4().hex}"
        (result.write.bucketBy(self.buckets, *PRICE_KEY).sortBy(*PRICE_KEY)
         .option("path", f"{version}/{TABLE}").format("parquet").saveAsTable(name))
        self.spark.sql(f"DROP TABLE {name}")
        self.spark.createDataFrame([(self.buckets,)], "buckets INT").write.parquet(f"{version}/layout")
        self.versions.mark_complete(version)

    def prices(self) -> DataFrame:
        """The golden prices of the current version."""
        return winning_prices(self.winners())
