"""Small test corpora. All texts, labels and credentials in these tests are synthetic."""

import random

import duckdb

from barsieve.llm.inputs import SCHEMAS
from tests.build import make_df

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu ña ör ést".split()

# A name that needs quoting, plus names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "a.b computed count row score kept slot shard owner numbers lines others node root group "
    "payload digest n_words n_tokens cluster pool secrets passages item_ids toxic trusted of"
).split()


def prose(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(prose(40, seed) for seed in range(1000, 6000))

# Nulls in every column, empty and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \n\t\r\n", "en", None, 5),
    (4, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (5, "é" * 30_001, "fr", "b", 30_001),
    (6, prose(60, 6), "en", "c", 1),
    (6, prose(60, 6), "en", "c", 1),
    (7, "a lesser text", "en", "c", 13),
    (7, "the greater text \x00 𝒜", "en", "d", 20),
    (None, prose(60, 6), "en", "d", 1),
    (None, None, None, None, None),
]


def make_documents(spark, texts):
    """Build a documents DataFrame with ids from 0, reversed and spread over several partitions."""
    return make_df(
        spark, list(enumerate(texts))[::-1], "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )


def make_empty_documents(spark):
    return make_df(spark, [], SCHEMAS["documents"])


def sql_result(query, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
