"""Test the consistent-hashing lookup table and shard assignment."""

import hashlib
from collections import Counter

import pytest
from barsieve.llm.sharding import assign_shards, build_lookup_table, shard_names
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(shard_names(100))
    assert set(Counter(table).values()) == {655, 656}
    assert build_lookup_table(shard_names(100)[::-1]) == table


@pytest.mark.parametrize(("n_shards", "n_slots"), [(1, 2), (3, 7), (7, 7), (10, 251)])
def test_lookup_table_matches_round_robin_reference(n_shards, n_slots):
    preferences, slot_to_shard = {}, {}
    for shard in shard_names(n_shards):
        shard_hash = int(hashlib.sha256(shard.encode()).hexdigest(), 16)
        stride = shard_hash // n_slots % (n_slots - 1) + 1
        preferences[shard] = [
            (shard_hash + rank * stride) % n_slots for rank in range(n_slots)
        ]
        assert sorted(preferences[shard]) == list(range(n_slots))
    for turn in range(n_slots):
        shard = shard_names(n_shards)[turn % n_shards]
        slot_to_shard[
            [slot for slot in preferences[shard] if slot not in slot_to_shard][0]
        ] = shard
    assert (
        dict(enumerate(build_lookup_table(shard_names(n_shards), n_slots)))
        == slot_to_shard
    )


def test_adding_a_shard_reassigns_few_slots():
    before = build_lookup_table(shard_names(100))
    after = build_lookup_table(shard_names(101))
    assert sum(old != new for old, new in zip(before, after)) < 0.02 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"), [("", 7), ("aa", 7), ("ab", 9), ("abc", 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), n_slots)


def test_shards_edge_case_rows_by_key_without_shuffle(spark, capsys):
    sharded_df = assign_shards(
        make_edge_case_documents(spark), list("abc"), n_slots=101
    )
    rows = collect_rows(sharded_df.select("doc_id", "slot", "shard"))
    table = build_lookup_table("abc", 101)
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert all(shard == table[slot] for _, slot, shard in rows)
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert assign_shards(make_empty_documents(spark), ["a"], n_slots=2).isEmpty()
