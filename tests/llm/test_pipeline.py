"""Pipeline tests with seeded cases, edge-case rows and empty input. All texts are synthetic."""

import pytest
from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.repeated_lines import texts_before_deletion
from tests.build import make_df
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    prose,
)

CLEAN = {doc_id: prose(120, doc_id) for doc_id in range(100, 200)}
TOXIC = {doc_id: f"{prose(90, doc_id)} idiot moron" for doc_id in range(200, 230)}
ENDS_SHORT = f"{prose(60, 305)}\n{prose(10, 306)}\n{prose(10, 307)}"
SEEDED_CASES = {
    300: f"{prose(90, 300)} you 1d10t, m o r o n",
    301: CLEAN[100],
    302: f"{prose(30, 302)}\n{CLEAN[101]}",
    303: f"{CLEAN[102]} and a little more",
    304: f"{prose(50, 304)} {prose(10, 999).replace(' ', ', ')}",
    305: ENDS_SHORT,
    306: ENDS_SHORT,
    307: f"{prose(60, 308)}\n{prose(90, 309)}",
    308: f"{prose(60, 308)}\n{prose(90, 309)} again",
    # These two share exactly 80% of their shingles.
    309: " ".join(f"w{n}" for n in range(84)),
    310: " ".join(f"w{n}" for n in range(104)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC, *range(1, 8)]
    ]
    tables = {
        "documents": make_empty_documents(spark),
        "labels": make_df(spark, labels, "doc_id bigint, quality bigint, toxic bigint"),
        "benchmark": make_df(spark, [(1, prose(30, 999))], SCHEMAS["benchmark"]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_texts_before_deletion_ignores_unrelated_original_with_same_id(spark):
    originals = make_documents(spark, ["a\nb", "a\nb", "a\nb", None])
    docs = make_documents(spark, ["b", "c", "a\nb", None])
    assert texts_before_deletion(docs, originals).collect() == [(0, "a\nb")]


@pytest.fixture(scope="module")
def only_nulls(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        key_field, *other_fields = (column.split() for column in schema.split(","))
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in other_fields
        )
        spark.range(1).selectExpr(f"id AS {key_field[0]}", *null_exprs).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)
