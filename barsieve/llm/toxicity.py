"""Toxicity scoring of documents after deobfuscating their text.

A few words can make a whole document toxic, and that signal is diluted in a full-vocabulary model.
The classifier therefore selects a small set of cues (predictive words and prefixes) that cover the
toxic examples, and a logistic regression scores the restored text by its cue count and density.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    flatten,
    log,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
)

from barsieve.llm.deobfuscation import (
    fit_character_model,
    restore_texts,
    with_restored_text,
)
from barsieve.llm.frames import MAX_BROADCAST_ROWS, text_of, with_arrow_columns
from barsieve.llm.logistic import fit_logistic, sigmoid
from barsieve.llm.text import (
    ALPHANUMERIC,
    BYTE_MASKS,
    Texts,
    chunk_slices,
    distinct,
    mix64,
    prefix_sums,
)
from barsieve.sources.scratch import spill

DEFAULT_MAX_EXAMPLES = 20_000
DEFAULT_THRESHOLD = 0.7

STEM_BYTES = np.array([4, 5, 6, 7, 8])
NO_FEATURE = 0

# Several inflections of a stem in one text are stronger evidence than one. Each additional form
# is weighted by this factor relative to the previous one.
FURTHER_FORM = 0.85

# Number of candidate features collected per batch. Does not affect which cues are selected.
CANDIDATES_PER_BATCH = 4096

# Minimum information gain of a cue, in nats, and its minimum precision lift, as a fraction of the
# gap between the toxic base rate and 1.
MIN_GAIN = 4.0
MIN_LIFT = 0.3

# An example's weight is multiplied by this factor for each selected cue that covers it.
EXPLAINED_THRESHOLD = 0.8

# Minimum information gain of a cue after that reweighting.
MIN_MARGINAL_GAIN = MIN_GAIN / 3

# Cues are counted in the densest sliding window of this many words. Any long text has incidental
# matches, which would otherwise add up to a false positive on a clean book.
WINDOW_WORDS = 2000

# By chance alone, the densest of n windows has about `CUES_BY_CHANCE * log(n)` extra cues.
CUES_BY_CHANCE = 0.5

# Prior coefficients for the intercept, log cue count and log cue density.
PRIOR_CURVE = np.array([-3.0, 3.0, 1.0])
PRIOR_STRENGTH = 0.5

HITS_SCHEMA = "hits array<int>, weights array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    character_costs: np.ndarray
    cues: np.ndarray
    cue_weights: np.ndarray
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the `text` of `docs`, using `labels` with `doc_id` and `toxic` (1 or 0).

    The character model is fitted on all documents. The classifier uses at most `max_examples`
    labelled ones, sampled by id hash, with duplicate texts counted once. Null ids and labels are
    ignored. For duplicate ids, the maximum label and maximum text are used. Without toxic examples
    no cues are selected, and every text scores low.
    """
    if not 0 < max_examples <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_examples must be from 1 to {MAX_BROADCAST_ROWS}")
    character_costs = fit_character_model(docs)
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    restored = with_restored_text(texts, character_costs)
    examples = restored.select("restored", "toxic").distinct()
    examples = spill(examples.withColumn("id", monotonically_increasing_id()))
    cues, cue_weights = _select_features(examples)
    return ToxicityModel(
        character_costs,
        cues,
        cue_weights,
        _fit_curve(examples.drop("id"), cues, cue_weights),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column `name` with the probability that each `text` is toxic.

    The score depends only on the full text, of any length. Null or empty text scores as having no
    cues. Duplicate rows get equal scores, other columns are unrestricted, and input may be empty.
    """

    def score_batch(strings: pa.Array) -> list[np.ndarray]:
        restored = restore_texts(strings, model.character_costs)
        return [
            sigmoid(
                _compute_curve_inputs(restored, model.cues, model.cue_weights)
                @ model.curve
            )
        ]

    return with_arrow_columns(docs, f"{name} double", score_batch, text_of("text"))


def _extract_word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row per distinct word, plus each token's row index and text index."""
    words = texts.runs(ALPHANUMERIC)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    token_idx = np.zeros(len(encoded.dictionary), int)
    token_idx[word_ids] = np.arange(len(word_ids))
    stems = mix64(words.heads()[token_idx, None] & BYTE_MASKS[STEM_BYTES])
    stems[(words.ends - words.starts)[token_idx, None] < STEM_BYTES] = NO_FEATURE
    features = np.column_stack([encoded.dictionary.to_numpy(), stems]).view(np.int64)
    return features, word_ids, words.owners()


def _find_feature_indices(features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each feature in `wanted`, or -1 if it is absent."""
    indices = pc.index_in(features.ravel(), pa.array(wanted, pa.int64())).fill_null(-1)
    return indices.to_numpy().reshape(features.shape)


def _extract_feature_hits(texts: Texts) -> tuple[np.ndarray, ...]:
    """Return the distinct features, plus the text index, feature index and weight of each hit.

    A hit's weight grows with the number of distinct words in the text that have the feature.
    """
    features, word_ids, text_ids = _extract_word_features(texts)
    encoded = pa.array(features.ravel()).dictionary_encode()
    text_ids, word_ids = np.divmod(distinct(text_ids << 32 | word_ids), 1 << 32)
    feature_ids = encoded.indices.to_numpy().reshape(features.shape)[word_ids]
    pairs = (text_ids[:, None] << 32 | feature_ids)[features[word_ids] != NO_FEATURE]
    pairs, n_forms = np.unique(pairs, return_counts=True)
    weights = _quantize_weights((1 - FURTHER_FORM**n_forms) / (1 - FURTHER_FORM))
    return encoded.dictionary.to_numpy(), *np.divmod(pairs, 1 << 32), weights


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to multiples of a power of two so that their sum is order-independent."""
    return np.rint(weights * 2**20) / 2**20


def _compute_curve_inputs(
    texts: Texts, cues: np.ndarray, cue_weights: np.ndarray
) -> np.ndarray:
    """Build the logistic regression inputs. Each word takes the weight of its strongest cue."""
    features, word_ids, text_ids = _extract_word_features(texts)
    word_weights = np.append(_quantize_weights(cue_weights), 0.0)[
        _find_feature_indices(features, cues)
    ].max(axis=1)
    hit_idx = np.flatnonzero(word_weights[word_ids])
    positions = hit_idx + text_ids[hit_idx] * WINDOW_WORDS
    cum_weights = np.append(0, word_weights[word_ids[hit_idx]].cumsum())
    window_sums = (
        cum_weights[np.searchsorted(positions, positions + WINDOW_WORDS)]
        - cum_weights[:-1]
    )
    peak_weight = np.zeros(len(texts))
    np.maximum.at(peak_weight, text_ids[hit_idx], window_sums)
    total_weight = np.bincount(
        text_ids[hit_idx], word_weights[word_ids[hit_idx]], len(texts)
    )
    n_words = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    peak_weight = (
        peak_weight - CUES_BY_CHANCE * np.log(np.maximum(n_words / WINDOW_WORDS, 1))
    ).clip(0)
    density_pct = 100 * total_weight / n_words
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(peak_weight), np.log1p(density_pct)]
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["restored"]):
            features, text_ids, feature_ids, weights = _extract_feature_hits(
                Texts.of(batch["restored"][chunk])
            )
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[text_ids]
            increments = (np.ones(len(is_toxic)), is_toxic, weights * ~is_toxic)
            counts = [
                np.bincount(feature_ids, values, len(features)).astype(float)
                for values in increments
            ]
            yield pa.record_batch(
                [features, *counts], ["feature", "n", "n_toxic", "n_clean"]
            )


def _find_candidate_features(
    examples: DataFrame, toxic_ids: np.ndarray, base_rate: float
) -> DataFrame:
    """Return each `feature` overrepresented in toxic examples, with its relevance score `telling`.

    `hits` and `weights` hold the `toxic_ids` indices and hit weights of the examples containing
    the feature. `n_clean` is the total weight of its hits in non-toxic examples.
    """

    def build_inverted_index(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["restored"]):
                texts = Texts.of(batch["restored"][chunk])
                features, text_ids, feature_ids, weights = _extract_feature_hits(texts)
                toxic_idx = np.searchsorted(
                    toxic_ids, batch["id"][chunk].to_numpy()
                ).astype(np.int32)
                offsets = prefix_sums(np.bincount(feature_ids, minlength=len(features)))
                by_feature = (
                    values[np.argsort(feature_ids)]
                    for values in (toxic_idx[text_ids], weights)
                )
                postings = [
                    pa.ListArray.from_arrays(offsets, values) for values in by_feature
                ]
                yield pa.record_batch(
                    [features, *postings], ["feature", "hits", "weights"]
                )

    partial_counts = examples.mapInArrow(
        _count_features, "feature long, n double, n_toxic double, n_clean double"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("n_toxic").alias("n_toxic"),
        try_divide(F.sum("n_toxic"), F.sum("n")).alias("share"),
        F.sum("n_clean").alias("n_clean"),
    )
    n_toxic = col("n_toxic")
    precision = col("share")
    candidates = counts.filter(
        (n_toxic >= 2) & (precision >= base_rate + MIN_LIFT * (1 - base_rate))
    )
    hits = examples.filter("toxic").mapInArrow(
        build_inverted_index, f"feature long, {HITS_SCHEMA}"
    )
    return (
        hits.join(
            candidates.withColumn("telling", n_toxic * log(precision / base_rate)),
            "feature",
        )
        .groupBy("feature", "telling", "n_clean")
        .agg(*(flatten(collect_list(name)).alias(name) for name in ("hits", "weights")))
    )


def _information_gain(
    n_hits: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each feature's gain over the base rate, in nats. Non-decreasing in `n_hits`."""
    precision = np.clip(
        n_hits / np.maximum(n_hits + n_clean, 1e-9), base_rate, 1 - 1e-9
    )
    return n_hits * np.log(precision / base_rate) + n_clean * np.log(
        (1 - precision) / (1 - base_rate)
    )


def _residual_gain(
    candidates: pa.RecordBatch | pa.Table, example_weights: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each candidate's information gain after reweighting the toxic examples."""
    candidate_idx = pc.list_parent_indices(candidates["hits"]).to_numpy()
    hits, weights = (
        pc.list_flatten(candidates[name]).to_numpy() for name in ("hits", "weights")
    )
    weighted_hits = np.bincount(
        candidate_idx, example_weights[hits] * weights, len(candidates)
    ).round(9)
    return _information_gain(weighted_hits, candidates["n_clean"].to_numpy(), base_rate)


def _next_candidate_batch(
    candidates: DataFrame,
    cues: list[int],
    example_weights: np.ndarray,
    base_rate: float,
) -> pa.Table:
    """Collect the eligible candidates with the highest `gain` under the current example weights."""

    def rescore_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            eligible = (
                _residual_gain(batch, np.ones_like(example_weights), base_rate)
                >= MIN_GAIN
            )
            eligible &= (
                _find_feature_indices(
                    batch["feature"].to_numpy(), np.array(cues, np.int64)
                )
                < 0
            )
            gains = _residual_gain(batch, example_weights, base_rate)
            eligible &= gains >= MIN_MARGINAL_GAIN
            names = [*batch.schema.names, "gain"]
            yield pa.record_batch([*batch.columns, gains], names).filter(eligible)

    rescored = candidates.mapInArrow(
        rescore_candidates,
        f"feature long, telling double, n_clean double, {HITS_SCHEMA}, gain double",
    )
    ranked = rescored.orderBy(desc("gain"), desc("telling"), "feature")
    return ranked.limit(CANDIDATES_PER_BATCH).toArrow()


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select cues by information gain until no candidate meets the minimum.

    Each selection downweights the toxic examples it covers, so few benign words are selected from
    a toxic document, however many near-duplicates it has. A cue's weight is the fraction of its
    hits that are toxic.

    Gains never increase, so a batch's best candidate is the global best while its gain exceeds the
    batch's lowest gain at fetch time. After that, all candidates are rescored for the next batch.
    """
    toxic_ids = np.sort(
        examples.filter("toxic").select("id").toArrow()["id"].to_numpy()
    )
    base_rate = (len(toxic_ids) + 1) / (examples.count() + 2)
    candidates = spill(_find_candidate_features(examples, toxic_ids, base_rate))
    cue_weights = {}
    example_weights = np.ones(len(toxic_ids))
    has_more = True
    while has_more:
        batch = _next_candidate_batch(
            candidates, list(cue_weights), example_weights, base_rate
        )
        has_more = len(batch) == CANDIDATES_PER_BATCH
        gain_cutoff = batch["gain"][-1].as_py() if has_more else 0
        batch = batch.sort_by([("telling", "descending"), ("feature", "ascending")])
        gains = batch["gain"].to_numpy()
        is_selected = np.zeros(len(batch), bool)
        while gains.any():
            best = np.argmax(gains)
            hits = batch["hits"][best].values.to_numpy()
            n_clean = batch["n_clean"][best].as_py()
            n_toxic = batch["weights"][best].values.to_numpy().sum()
            cue_weights[batch["feature"][best].as_py()] = n_toxic / (
                n_toxic + n_clean + 1
            )
            is_selected[best] = True
            example_weights[hits] *= EXPLAINED_THRESHOLD
            gains = _residual_gain(batch, example_weights, base_rate)
            gains[
                is_selected | (gains < MIN_MARGINAL_GAIN) | (gains <= gain_cutoff)
            ] = 0
    return np.array(list(cue_weights), np.int64), np.array(list(cue_weights.values()))


def _fit_curve(
    examples: DataFrame, cues: np.ndarray, cue_weights: np.ndarray
) -> np.ndarray:
    """Fit the regression, dropping inputs with negative slopes so more cues never lower a score."""
    featurized = with_arrow_columns(
        examples,
        "constant double, amount double, density double",
        lambda strings: _compute_curve_inputs(Texts.of(strings), cues, cue_weights).T,
        col("restored"),
    )
    is_toxic, *inputs = (
        column.to_numpy() for column in featurized.drop("restored").toArrow().columns
    )
    inputs = np.column_stack(inputs)
    input_mask = np.ones(len(PRIOR_CURVE))
    while True:
        coefficients = fit_logistic(
            inputs * input_mask, is_toxic, PRIOR_CURVE * input_mask, PRIOR_STRENGTH
        )
        if coefficients[1:].min() >= 0:
            return coefficients
        input_mask[1 + coefficients[1:].argmin()] = 0
