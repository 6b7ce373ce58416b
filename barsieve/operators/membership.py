"""Map-side filtering of rows by key, applied before any shuffle."""

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from barsieve.sources.scratch import spill

# Per-entry overhead in a broadcast hash table, excluding the key itself.
ENTRY_BYTES = 48

# The Bloom filter sets this many bits per key, all in one 64-bit word. Four keys per word give a
# false positive rate of about 1 in 200. Its size is capped at 32 MB, beyond which that rate rises.
NUM_PROBES = 4
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22
WORDS_PER_PAGE = 4096


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str = "symbol"
) -> DataFrame:
    """Keep all rows whose string `key` is in `keys_df`, possibly with some false positives.

    Uses an exact semi-join if the keys fit within Spark's broadcast threshold, measuring them if
    the optimiser's estimate exceeds it. Larger key sets use a Bloom filter of bounded size, so an
    exact join is still required downstream.
    """
    keys = keys_df.select(key)
    threshold = _get_broadcast_threshold(df.sparkSession)
    if keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold:
        return df.join(keys, key, "left_semi").select(*df.columns)
    n_keys, n_bytes = keys.agg(count(key), zeroifnull(F.sum(octet_length(key)))).first()
    if n_bytes + n_keys * ENTRY_BYTES <= threshold:
        return df.join(broadcast(keys), key, "left_semi").select(*df.columns)
    n_words = min(MAX_WORDS, math.ceil((n_keys + 1) / KEYS_PER_WORD))
    word_index, mask = _bloom_word_and_mask(key, n_words)
    bloom_filter = _build_bloom_filter(keys, n_words).scalar()
    return df.filter(get(bloom_filter, word_index).bitwiseAND(mask) == mask)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def _bloom_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Derive a key's word index and bit mask from different bits of a single hash."""
    hashed = xxhash64(key)
    offsets = (
        shiftright(hashed, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(NUM_PROBES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    word_index = pmod(shiftright(hashed, 6 * NUM_PROBES), lit(n_words)).cast("int")
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_bloom_filter(keys: DataFrame, n_words: int) -> DataFrame:
    """Return the Bloom filter as a single-row array of words, built page by page in parallel."""
    word_index, mask = _bloom_word_and_mask(*keys.columns, n_words)
    zeros = keys.sparkSession.range(n_words).select(
        col("id").alias("at"), lit(0).alias("bits")
    )
    masks = zeros.union(keys.select(word_index, mask))
    words = masks.groupBy("at").agg(bit_or("bits").alias("bits"))
    ordered = sort_array(collect_list(struct("at", "bits")))["bits"]
    pages = (
        words.groupBy(floor(col("at") / WORDS_PER_PAGE)).agg(ordered).toDF("at", "bits")
    )
    return spill(pages.agg(flatten(ordered).alias("words")))
