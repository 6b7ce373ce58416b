"""Exact window computations on skewed data, where a series can be too long for one task.

One pair can account for a third of a quote feed, so `dispatch_by_length` counts rows first. Series
of ordinary length use a plain window. Longer ones are sorted across the cluster, numbered, and
split into equal-sized segments, which stay balanced even for a burst of quotes within one second.
A segment gets its context from preceding segments as a few overlapping rows or one summary row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from barsieve.operators.series import Series
from barsieve.sources.scratch import checkpoint_reliably, spill

SEGMENT_ROWS_SETTING = "spark.barsieve.segmentRows"
DEFAULT_SEGMENT_ROWS = 250_000

SeriesFunction = Callable[[DataFrame, Series], DataFrame]


def segment_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series allowed in a single window partition."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def dispatch_by_length(
    rows: DataFrame,
    series: Series,
    whole: SeriesFunction,
    segmented: SeriesFunction,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `whole` to series that fit in one segment and `segmented` to the rest.

    `segmented` receives the extra columns `row_no` (1-based within the series), `series_rows` and
    `segment`. Rows are counted on `sized_by` if given: any cheaper table with the same key columns
    and about as many rows per key, or more. The count only affects the strategy, not the result.
    """
    keys = list(series.keys)
    max_rows = segment_rows(rows.sparkSession)
    sizing_rows = rows if sized_by is None else sized_by
    skewed_keys = spill(
        sizing_rows.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if skewed_keys.isEmpty():
        return whole(rows, series)

    unskewed_rows = rows.join(skewed_keys, keys, "left_anti").select(*rows.columns)
    unskewed_result = whole(_repartition_for_windows(unskewed_rows, series), series)
    numbered = _with_row_numbers(rows.join(skewed_keys, keys, "left_semi"), series)
    segments = numbered.withColumn("segment", floor((col("row_no") - 1) / max_rows))
    return unskewed_result.unionByName(
        segmented(segments, series).select(*unskewed_result.columns)
    )


def per_segment(series: Series) -> Series:
    """Return a `Series` over the rows within each segment."""
    return Series((*series.keys, "segment"), ("row_no",))


def across_segments(series: Series) -> Series:
    """Return a `Series` over summary rows, one per segment."""
    return Series(series.keys, ("segment",))


def apply_with_overlap(
    segments: DataFrame,
    series: Series,
    n: int,
    compute: SeriesFunction,
    and_first: bool = False,
) -> DataFrame:
    """Run `compute` on each segment plus its `n` preceding rows, then drop the overlap.

    With `and_first`, the first row of the series is also replicated to every segment.
    """
    row_no = col("row_no")
    last_dependent_row = row_no + n
    if and_first:
        last_dependent_row = when(row_no == 1, col("series_rows")).otherwise(
            last_dependent_row
        )
    last_segment = floor((last_dependent_row - 1) / segment_rows(segments.sparkSession))
    target_segments = sequence("segment", last_segment)
    replicated = segments.withColumn("_home", col("segment")).withColumn(
        "segment", explode(target_segments)
    )
    segment_series = per_segment(series)
    result = compute(
        _repartition_for_windows(replicated, segment_series), segment_series
    )
    return result.filter(col("segment") == col("_home")).drop("_home")


def with_lookback(
    rows: DataFrame,
    series: Series,
    n: int,
    compute: SeriesFunction,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run window functions that look at most `n` rows back on series of any length."""

    def compute_segmented(segments: DataFrame, series: Series) -> DataFrame:
        return apply_with_overlap(segments, series, n, compute)

    return dispatch_by_length(rows, series, compute, compute_segmented, sized_by)


def with_preceding_aggregate(
    rows: DataFrame,
    series: Series,
    output_col: str,
    agg_func: Callable[[str], Column],
    input_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the sum, minimum or maximum of `input_col` over all preceding rows of the series."""

    def aggregate_whole(rows: DataFrame, series: Series) -> DataFrame:
        return rows.withColumn(output_col, agg_func(input_col).over(series.before))

    def aggregate_segmented(segments: DataFrame, series: Series) -> DataFrame:
        partial_aggs = segments.groupBy(*series.keys, "segment").agg(
            agg_func(input_col).alias(input_col)
        )
        # Prepend a summary row to each segment with the aggregate of all preceding segments.
        prefix_rows = partial_aggs.withColumns(
            {
                input_col: agg_func(input_col).over(across_segments(series).before),
                "row_no": lit(0),
            }
        )
        prefixed = segments.unionByName(prefix_rows, allowMissingColumns=True)
        segment_series = per_segment(series)
        return aggregate_whole(
            _repartition_for_windows(prefixed, segment_series), segment_series
        ).filter(col("row_no") > 0)

    return dispatch_by_length(
        rows, series, aggregate_whole, aggregate_segmented, sized_by
    )


def _repartition_for_windows(rows: DataFrame, series: Series) -> DataFrame:
    """Repartition by series key, as the windows require anyway, fixing several tasks per core.

    Otherwise, adaptive query execution gives each side of a union only half of the cores, and
    segments that hash to the same partition cause stragglers.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism), *series.keys
    )


def _with_row_numbers(rows: DataFrame, series: Series) -> DataFrame:
    """Add `row_no` and `series_rows` using a distributed sort."""
    sort_cols = [*series.keys, *series.order]
    # Range boundaries are sampled. Checkpoint so that both consumers see the same partitioning.
    sorted_rows = checkpoint_reliably(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    range_keys = [*series.keys, "_range"]
    range_series = Series(series.keys, ("_range",))
    offsets = (
        sorted_rows.groupBy(*range_keys)
        .agg(count("*").alias("n"), F.max("_id").alias("last_id"))
        .select(
            *range_keys,
            (F.sum("n").over(range_series.so_far) - col("last_id")).alias("_shift"),
            F.sum("n").over(range_series.whole).alias("series_rows"),
        )
    )
    joined = sorted_rows.join(spill(offsets), range_keys)
    return joined.withColumn("row_no", col("_id") + col("_shift")).drop(
        "_range", "_id", "_shift"
    )
