"""Test the ML jobs against brute-force results, synthetic ground truth and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from barsieve.operators.clustering import with_clusters
from barsieve.operators.comovement import (
    find_candidate_tiles,
    choose_lsh_params,
    find_correlated_groups,
    with_sketches,
)
from barsieve.operators.factors import compute_leading_factors
from barsieve.operators.vectors import (
    DEFAULT_TILE_ROWS,
    TILE_ROWS_SETTING,
    build_return_vectors,
)
from barsieve.plans.models.peers import (
    indicator_clusters,
    return_factor_model,
    similar_symbols,
)
from barsieve.plans.models.regimes import market_regimes
from barsieve.plans.models.sql import RETURN_ENTRIES
from barsieve.plans.models.success import FEATURES, signal_success_model
from barsieve.plans.sql import STOCKS_WITH_RULE_FLAGS, STOCK_PRICES, stock_snapshot
from barsieve.sources.outputs import Outputs
from tests.build import bars, day, make_df, make_price_df, random_prices, write_inputs
from tests.compare import collect_column, to_utc_arrow, run_sql


@pytest.fixture(params=["small_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted_returns():
    """Generate returns with sector clusters, near-duplicates, exact duplicates, and a chain of
    correlated series whose endpoints are dissimilar.
    """
    rng = np.random.default_rng(6)
    sectors = rng.normal(size=(30, 80))[rng.integers(30, size=600)]
    angles = np.linspace(0, 3, 12)[:, None]
    groups = [
        sectors + rng.normal(size=(600, 80)) * rng.uniform(0.25, 1, (600, 1)),
        rng.normal(size=80) + rng.normal(size=(25, 80)) * 0.1,
        np.tile(sectors[0], (300, 1)),
        np.cos(angles) * rng.normal(size=80) + np.sin(angles) * rng.normal(size=80),
    ]
    returns = np.vstack(groups) * 0.01
    return pd.DataFrame(
        returns, [f"S{n:04d}" for n in rng.permutation(len(returns))]
    ).sort_index()


@pytest.fixture(scope="module")
def planted_vectors(spark, planted_returns):
    prices = {
        symbol: [1.0, *(1 + row).cumprod()]
        for symbol, row in planted_returns.iterrows()
    }
    return build_return_vectors(make_price_df(spark, prices))


def return_matrix(data_dir):
    entries = run_sql(RETURN_ENTRIES, data_dir).to_pandas()
    return entries.pivot(index="symbol", columns="ts", values="entry").fillna(0)


def pairwise_cosine_similarities(returns):
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    return (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(returns), dtype=bool), -np.inf
    )


def peer_precision(peers, returns):
    similarities, result = pairwise_cosine_similarities(returns), peers.toPandas()
    result = result.sort_values(
        ["symbol", "similarity", "peer"], ascending=[True, False, True]
    )
    assert list(result.place) == [1, 2, 3, 4, 5] * len(returns)
    assert not result.duplicated(["symbol", "peer"]).any()
    expected = [similarities.at[row.symbol, row.peer] for row in result.itertuples()]
    np.testing.assert_allclose(result.similarity, expected, atol=1e-9)
    fifth_best = np.sort(similarities, axis=1)[:, -5].repeat(5)
    return (result.similarity >= fifth_best - 1e-9).mean()


def test_peers_are_exact_when_every_cell_is_probed(spark, data):
    assert peer_precision(similar_symbols(spark, data), return_matrix(data)) == 1


def test_peer_precision_with_single_vector_tiles(spark, messy_data, configure):
    configure(TILE_ROWS_SETTING, 1)
    peers = similar_symbols(spark, messy_data)
    assert peer_precision(peers, return_matrix(messy_data)) >= 0.93


def test_indexed_peer_search_precision_on_weakly_correlated_stocks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert (
        peer_precision(similar_symbols(spark, data_dir), return_matrix(data_dir))
        >= 0.93
    )


@pytest.mark.parametrize("tile_rows", [DEFAULT_TILE_ROWS, 100, 8])
def test_every_correlated_pair_is_found_and_counted_once(
    configure, planted_vectors, planted_returns, tile_rows
):
    configure(TILE_ROWS_SETTING, tile_rows)
    adjacency = pairwise_cosine_similarities(planted_returns).to_numpy() >= 0.9
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    result = find_correlated_groups(planted_vectors).toPandas().sort_values("symbol")
    assert list(result.n_links) == list(adjacency.sum(axis=1))
    assert list(result.group_size) == list(reachable.sum(axis=1))
    assert list(result.group_symbol) == list(
        planted_returns.index[reachable.argmax(axis=1)]
    )


@pytest.mark.parametrize("n_tiles", [1, 100])
def test_only_candidate_vectors_are_replicated_regardless_of_band_count(spark, n_tiles):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 200)) + rng.normal(size=200) * 0.7
    near_duplicates = base[:5] + rng.normal(size=(5, 200)) * 0.3
    rows = [
        (f"S{n:02d}", row.tolist())
        for n, row in enumerate(np.vstack([base, near_duplicates]))
    ]
    lsh = choose_lsh_params(n_tiles, 0.9, 1e-12)
    vectors = spark.createDataFrame(rows, "symbol string, vector array<double>")
    candidates = find_candidate_tiles(
        with_sketches(vectors, lsh), lsh, DEFAULT_TILE_ROWS
    )
    expected = [f"S{n:02d}" for n in (*range(5), *range(60, 65))]
    assert collect_column(candidates, "symbol", "symbol") == expected


def test_lsh_false_negative_rate_at_threshold_is_within_bounds():
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(4000, 300, 2))).Q
    vector_pairs = bases[:, :, 0], bases @ [0.9, np.sqrt(1 - 0.9**2)]
    lsh = choose_lsh_params(10, 0.9, 0.1)
    a, b = map(lsh.sketches, vector_pairs)
    exceeds_distance = (
        np.unpackbits((a ^ b).view(np.uint8), axis=1).sum(axis=1) > lsh.max_distance
    )
    no_shared_bucket = (lsh.buckets(a) != lsh.buckets(b)).all(axis=1)
    assert (
        0.02 < exceeds_distance.mean() < 0.06 and 0.02 < no_shared_bucket.mean() < 0.06
    )


def test_factors_are_the_leading_singular_vectors(spark, data, tmp_path):
    result = (
        return_factor_model(spark, data, str(tmp_path)).toPandas().sort_values("symbol")
    )
    stored = Outputs(spark, str(tmp_path)).table("return_factors").read()
    factors = to_utc_arrow(stored).to_pandas().set_index("ts")
    returns = return_matrix(data).reindex(columns=factors.index, fill_value=0)
    loadings = result.filter(like="loading").to_numpy()
    np.testing.assert_allclose(factors.T @ factors, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(loadings, returns @ factors, atol=1e-9)
    np.testing.assert_allclose(
        (loadings**2).sum(axis=0), np.linalg.svdvals(returns)[:3] ** 2
    )
    np.testing.assert_allclose(result.total_square, (returns**2).sum(axis=1))
    np.testing.assert_allclose(
        result.explained, (loadings**2).sum(axis=1) / result.total_square
    )


def test_factor_iteration_converges_with_small_subspace(
    planted_vectors, planted_returns
):
    factors = compute_leading_factors(planted_vectors, 3, spare=10)
    # Skip the first day, which has no return.
    explained = np.square(planted_returns.to_numpy() @ factors[1:]).sum()
    assert explained >= 0.9999 * np.square(np.linalg.svdvals(planted_returns)[:3]).sum()


def test_clusters_are_stable_and_reproducible(spark, data, configure):
    result = indicator_clusters(spark, data).orderBy("symbol").toPandas()
    features_sql = f"""
        SELECT rsi, greatest(0.5, least(2, ema_50 / price)),
               greatest(0.5, least(2, ema_200 / price))
        FROM ({stock_snapshot(STOCK_PRICES)}) WHERE rsi IS NOT NULL AND price > 0 ORDER BY symbol
    """
    features = result[["rsi", "ratio_50", "ratio_200"]]
    np.testing.assert_allclose(features, run_sql(features_sql, data).to_pandas())
    points = features / features.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster_id.unique()) == [0, 1, 2, 3, 4]
    assert list(distances.argmin(axis=1)) == list(result.cluster_id)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)

    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.enabled", "false")
    rerun_ids = collect_column(indicator_clusters(spark, data), "cluster_id", "symbol")
    assert rerun_ids == list(result.cluster_id)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([7], [0]), ([7, 7], [0, 0]), ([9, 1, 9, 1.001], [0, 1, 0, 2])],
)
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, values, expected):
    df = make_df(
        spark,
        [(n, x, 0.1) for n, x in enumerate(values)],
        "n bigint, x double, y double",
    )
    clustered = with_clusters(df, ["x", "y"], 5, "n")
    assert collect_column(clustered, "cluster_id", "n") == expected
    assert collect_column(clustered, "distance", "n") == pytest.approx(
        [0] * len(values)
    )


def test_no_empty_clusters_when_most_points_are_identical(spark):
    values = [0.0] * 500 + [1e-9, 1e-6, 1e-3, 1.0, 1e3]
    df = make_df(spark, list(enumerate(values)), "n bigint, x double")
    assert set(collect_column(with_clusters(df, ["x"], 5, "n"), "cluster_id", "n")) == {
        0,
        1,
        2,
        3,
        4,
    }


def test_success_model_log_loss_matches_reference_logistic_regression(
    spark, data, tmp_path
):
    samples_sql = f"""
        SELECT *, lead(price, 20) OVER w > price AS went_up,
               went_up IS NOT NULL AND lead(ts, 20) OVER w < '2019-01-01' AS is_training
        FROM ({STOCKS_WITH_RULE_FLAGS}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
        QUALIFY rsi IS NOT NULL AND ({" OR ".join(FEATURES[1:])}) ORDER BY symbol, ts
    """
    expected = run_sql(samples_sql, data).to_pandas()
    scores = signal_success_model(spark, data, str(tmp_path)).orderBy("symbol", "ts")
    result = to_utc_arrow(scores).to_pandas()
    columns = ["symbol", "ts", "went_up", "is_training"]
    pd.testing.assert_frame_equal(result[columns], expected[columns])

    features = expected[list(FEATURES)].assign(intercept=1).to_numpy(float)
    labels = expected.went_up.to_numpy(float)
    train_mask = expected.is_training.to_numpy()
    x = features[train_mask]
    y = labels[train_mask]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))

    def log_loss(probabilities, mask):
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities))[
            mask
        ].mean()

    report = Outputs(spark, str(tmp_path)).table("success_model_report").read()
    holdout_mask = ~train_mask & ~np.isnan(labels)
    for mask, reported in zip(
        (holdout_mask, train_mask), collect_column(report, "log_loss", "is_training")
    ):
        assert reported == pytest.approx(log_loss(result.probability, mask))
        assert reported <= log_loss(1 / (1 + np.exp(-features @ weights)), mask) + 0.001


def test_success_model_predicts_one_half_without_training_rows(spark, messy_data):
    scores = signal_success_model(spark, messy_data, training_end=date(2000, 1, 1))
    assert set(collect_column(scores, "probability")) == {0.5}


def test_regimes_match_synthetic_ground_truth(spark, tmp_path):
    rng = np.random.default_rng(8)
    days_per_regime = 120
    regimes = {
        "calm": (0, 0.002),
        "trending": (0.006, 0.003),
        "stressed": (-0.005, 0.03),
    }
    signs = np.resize([1, -1], days_per_regime)
    market = np.hstack(
        [drift + volatility * signs for drift, volatility in regimes.values()]
    )
    prices = 50 * np.cumprod(
        1 + market + rng.normal(0, 0.01, (40, len(market))), axis=1
    )
    rows = [row for n, series in enumerate(prices) for row in bars(f"S{n}", series)]
    data_dir = write_inputs(tmp_path / "data", equity_bars=rows)
    output_dir = str(tmp_path / "out")
    scores = (
        market_regimes(spark, data_dir, output_dir)
        .toPandas()
        .set_index(["regime", "rule_name"])
    )

    days = to_utc_arrow(
        Outputs(spark, output_dir).table("market_days").read()
    ).to_pandas()
    expected = [list(regimes)[(ts - day(0)).days // days_per_regime] for ts in days.ts]
    is_warmup = days.ts < day(20)
    assert list(days.regime == "unclassified") == list(is_warmup)
    assert (days.regime == expected)[~is_warmup].mean() >= 0.9
    assert (len(days), len(scores)) == (len(market), 4 * 5)
    overall = scores.xs("ALL", level="rule_name")
    assert overall.n_hits.sum() == 40 * len(days) == 40 * overall.n_days.sum()
    assert overall.mean_return["trending"] > 0 > overall.mean_return["stressed"]
    assert (overall.excess_return == 0).all()


def test_regime_totals_include_all_hits_and_unclipped_returns(spark, small_data):
    scores = market_regimes(spark, small_data).toPandas()
    history = (
        run_sql(STOCKS_WITH_RULE_FLAGS, small_data)
        .to_pandas()
        .sort_values(["symbol", "ts"])
    )
    totals = scores.groupby("rule_name").n_hits.sum()
    assert dict(totals.drop("ALL")) == dict(history[totals.drop("ALL").index].sum())
    prices = history.price.where(history.price > 0)
    returns = prices.groupby(history.symbol).shift(-20) / prices - 1
    overall = scores[scores.rule_name == "ALL"]
    assert returns.max() > 1 and overall.n_days.sum() == history.ts.nunique()
    assert (overall.mean_return * overall.n_measured).sum() == pytest.approx(
        returns.sum()
    )
