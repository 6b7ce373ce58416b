"""Stock bar storage, partitioned by year and bucketed and sorted by symbol.

Date range reads prune partitions by year. All versions of a symbol's bars share a bucket, so
deduplication and downstream windows, aggregations and joins by symbol need no shuffle. Spark only
supports bucketing through its catalog, so the directories are registered as one external table.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, substring_index, zeroifnull

from barsieve.functions.periods import utc_date
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.files import qualify_path, list_folder, read_parquet_folders
from barsieve.sources.tables import SUCCESS_MARKER_SETTING, StoredTable

# Defaults to the number of shuffle partitions. Changes take effect on the next full write.
BUCKETS_SETTING = "spark.barsieve.barBuckets"


@dataclass(frozen=True)
class BarTable(StoredTable):
    """A `StoredTable` with a declared schema and one row per `symbol` and `ts`."""

    def read(
        self,
        start_date: date | None = None,
        end_date: date | None = None,
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current bars, optionally filtered to a UTC date range.

        If `around` is given, read only its symbols, each between its min and max `ts` in `around`.
        """
        schema = self._declared()
        partitions = list(self._partitions())
        if not partitions:
            return read_parquet_folders(self.spark, [], schema)
        write_names = sorted({write_name for write_name, *_ in partitions})
        in_year_range = col("year").between(
            (start_date or date.min).year, (end_date or date.max).year
        )
        df = self._as_table(partitions).filter(col("folder").isin(write_names))
        df = (
            filter_by_date_range(df.filter(in_year_range), start_date, end_date)
            if start_date or end_date
            else df
        )
        if around is not None:
            df = _filter_to_symbol_ranges(df, around, n_buckets=partitions[0][1])
        if len(write_names) > 1:
            write_number = substring_index("folder", "-", 1).cast("long")
            precedence = write_number * 2 - zeroifnull(col("_gone").cast("long"))
            value_columns = [
                name for name in (*schema.names, "_gone") if name not in self.key
            ]
            df = df.groupBy(*self.key).agg(
                *(max_by(c, precedence).alias(c) for c in value_columns)
            )
        return df.filter(~col("_gone").eqNullSafe(True)).select(*schema.names)

    def _partitions(self) -> Iterator[tuple[str, int, int, str]]:
        """Yield the write name, bucket count, year and location of each active partition."""
        for write in self._live_writes():
            for n_buckets, buckets_folder in self._subfolders(write.path, "buckets"):
                for year, location in self._subfolders(buckets_folder, "year"):
                    yield write.path.rpartition("/")[2], n_buckets, year, location

    def _subfolders(self, folder: str, column: str) -> list[tuple[int, str]]:
        names = (
            name
            for name in list_folder(self.spark, folder)
            if name.startswith(f"{column}=")
        )
        return [(int(name.partition("=")[2]), f"{folder}/{name}") for name in names]

    def _as_table(self, partitions: list[tuple[str, int, int, str]]) -> DataFrame:
        n_buckets = partitions[0][1]
        table_name = f"barsieve_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}_{n_buckets}"
        columns_ddl = f"{self._declared().toDDL()}, _gone boolean"
        self._declare(table_name, columns_ddl, "folder string", n_buckets, self.path)
        partition_specs = (
            f"PARTITION (folder = '{write_name}', year = {year}) LOCATION {self._literal(location)}"
            for write_name, _, year, location in partitions
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self.spark.table(table_name)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, shuffle_partitions))
        if "_gone" in df.columns:
            n_buckets = next(
                (partition[1] for partition in self._partitions()), n_buckets
            )
        table_name = f"barsieve_{uuid.uuid4().hex}"
        self._declare(
            table_name, df.schema.toNullable().toDDL(), "buckets int", n_buckets, folder
        )
        output_df = df.select("*", lit(n_buckets), F.year(utc_date("ts")))
        try:
            output_df.repartition(n_buckets, "symbol").write.insertInto(table_name)
        finally:
            # The table is only needed for the bucketed write. It is external, so its files remain.
            self.spark.sql(f"DROP TABLE {table_name}")

    def _declare(
        self,
        table_name: str,
        columns_ddl: str,
        partition_ddl: str,
        n_buckets: int,
        location: str,
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet "
            f"OPTIONS ('{SUCCESS_MARKER_SETTING}' 'true') PARTITIONED BY ({partition_ddl}, year int) "
            f"CLUSTERED BY (symbol) SORTED BY (symbol, ts) INTO {n_buckets} BUCKETS "
            f"LOCATION {self._literal(location)}"
        )

    def _literal(self, location: str) -> str:
        """Quote a path for SQL, qualifying it so it is not resolved relative to the warehouse."""
        return (
            "'"
            + qualify_path(self.spark, location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
            + "'"
        )


def _filter_to_symbol_ranges(
    df: DataFrame, bars: DataFrame, n_buckets: int
) -> DataFrame:
    """Filter `df` to each symbol's timestamp range in `bars`.

    Using symbol as the only join key preserves bucketing, and a hash join avoids a sort. Each hash
    table holds one row per symbol in the bucket.
    """
    ranges = (
        bars.groupBy("symbol")
        .agg(F.min("ts"), F.max("ts"))
        .toDF("_symbol", "_first", "_last")
    )
    in_range = col("ts").between(col("_first"), col("_last"))
    join_condition = (col("symbol") == col("_symbol")) & in_range
    bucketed_ranges = ranges.repartition(n_buckets, "_symbol")
    return df.join(bucketed_ranges.hint("shuffle_hash"), join_condition, "left_semi")
