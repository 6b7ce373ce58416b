"""Test the memory usage of near-duplicate detection outside the JVM heap."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest

from barsieve.llm import near_duplicates
from barsieve.llm.frames import BATCH_BYTES_SETTING, small_batches
from barsieve.llm.set_differences import Differences, encode_full_sets
from tests.llm.corpus import make_documents

N_SETS, N_SHINGLES = 300, 1000


def bytes_to_judge_unrelated_sets():
    sets = np.random.default_rng(0).integers(1 << 62, size=(N_SETS, N_SHINGLES))
    differences = Differences(pa.array(encode_full_sets(np.sort(sets))), 80)
    tracemalloc.start()
    differences.judge()
    return tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()


def test_peak_memory_is_small_multiple_of_tile_size():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert (
            pool.submit(bytes_to_judge_unrelated_sets).result()
            < 6 * 8 * N_SETS * N_SHINGLES
        )


def test_multi_slice_tile_matches_reference_jaccard_similarity():
    rng = np.random.default_rng(1)
    templates = rng.integers(1 << 62, size=(60, N_SHINGLES))
    sampled = templates[rng.integers(60, size=N_SETS) * rng.integers(2, size=N_SETS)]
    arrays = [np.sort(template[rng.random(N_SHINGLES) < 0.89]) for template in sampled]
    is_similar = Differences(pa.array(encode_full_sets(arrays)), 80).judge()
    sets = [set(shingles.tolist()) for shingles in arrays]
    for row in range(0, N_SETS, 10):
        query, candidates = sets[row], sets[row + 1 :]
        expected = [
            100 * len(query & other) >= 80 * len(query | other) for other in candidates
        ]
        assert is_similar(row, np.arange(row + 1, N_SETS)).tolist() == expected


def test_limits_arrow_batch_size_for_large_rows(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes(*_):
        df = spark.range(0, 100, 1, 1).selectExpr("repeat('x', 100000 + int(id))")
        return max(
            row.size for row in df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    monkeypatch.setattr(near_duplicates, "_groups", get_max_batch_bytes)
    assert (
        near_duplicates.near_duplicate_groups(make_documents(spark, ["a"])) < 3_000_000
    )
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


@pytest.mark.parametrize("own", [None, "1234567"])
def test_restores_session_batch_size_after_failure(spark, configure, own):
    if own:
        configure(BATCH_BYTES_SETTING, own)
    with pytest.raises(KeyError), small_batches(spark):
        raise KeyError
    assert spark.conf.get(BATCH_BYTES_SETTING, None) == own
