"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsieve.sources.inputs import InputError, Locations, resolve_input_path
from barsieve.sources.parsing import ensure_min_partitions

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Repartition keys for the tables whose rows are expensive to process.
TEXT_KEYS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(
    spark: SparkSession, locations: Locations, name: str, repartition: bool = True
) -> DataFrame:
    """Read all columns of a Parquet table and validate that the required ones are present.

    If `repartition` is set, tables in `TEXT_KEYS` with fewer splits than cores are repartitioned.
    """
    df = spark.read.parquet(path := resolve_input_path(locations, name))
    required_columns = StructType.fromDDL(SCHEMAS[name]).names
    if missing := [column for column in required_columns if column not in df.columns]:
        raise InputError(f"{path} lacks the required columns: {', '.join(missing)}")
    return (
        ensure_min_partitions(df, TEXT_KEYS[name])
        if repartition and name in TEXT_KEYS
        else df
    )
