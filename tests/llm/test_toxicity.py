"""Test deobfuscation against exhaustive search and scoring on held-out rows, with synthetic insults."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from barsieve.llm import deobfuscation, toxicity
from barsieve.llm.deobfuscation import (
    FILLER,
    IMPOSSIBLE,
    build_lattice,
    restore_texts,
    viterbi,
)
from barsieve.llm.toxicity import fit_toxicity, with_toxicity
from tests.build import make_df
from tests.compare import collect_column
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

INSULTS = ["idiot", "loser", "stupid", "worthless", "moron", "scum"]
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{prose(80, seed)} you are a well known good fellow" for seed in range(400)
    ]
    texts[:60] = [f"{text} {' '.join(rng.sample(INSULTS, 2))}" for text in texts[:60]]
    texts += [texts[0]] * 50
    labels = [(n, int(n < 60 or n >= 400)) for n in range(len(texts))]
    edge_case_labels = [(None, 1), (70, None), (0, 0), (9999, 1)]
    return fit_toxicity(
        make_documents(spark, texts),
        make_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot!"),
        ("a 1o$er", "a loser"),
        ("w0rthl3$$", "worthless"),
        ("you s t u p i d fellow", "you stupid fellow"),
        ("m.o.r.o.n, s-c-u-m", "moron, scum"),
        ("s c u m i d i o t.", "scum idiot."),
        ("STUUUUPID worthlesssss", "stupid worthless"),
        ("m 0 r 0 n", "moron"),
        ("q z x j w   l o s e r", "qzxjw   loser"),
        ("id\u200biot l\u043eser id!ot", "idiot loser idiot"),
        (
            "a good well-known fellow, 2024!!!\n\n",
            "a good well-known fellow, 2024!!!\n\n",
        ),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert (
        restore_texts(pa.array([written]), model.character_costs).data.decode() == meant
    )


def test_viterbi_finds_min_cost_path(model):
    def path_cost(path):
        context = total = 0
        for code_point, cost in [*path, (ord(" "), 0)]:
            total += int(cost) if context or code_point != FILLER else 10**6
            if code_point != FILLER:
                symbol = int(deobfuscation.CODE_POINT_TO_SYMBOL[code_point])
                total += int(model.character_costs[context * 32 + symbol])
                context = symbol and (context * 32 + symbol) % 32**3
        return total

    rng = random.Random(1)
    spans = [
        "".join(rng.choices("iidot10$.! é", k=rng.randint(1, 7))) for _ in range(300)
    ]
    offsets = np.cumsum([0, *map(len, spans)])
    candidates, costs = build_lattice(np.array(list(map(ord, "".join(spans)))), offsets)
    decoded = viterbi(candidates, costs, offsets, model.character_costs)
    lattice = [
        dict(zip(row[c != IMPOSSIBLE], c[c != IMPOSSIBLE]))
        for row, c in zip(candidates, costs)
    ]
    for start, end in zip(offsets, offsets[1:]):
        paths = product(*(choices.items() for choices in lattice[start:end]))
        viterbi_path = [
            (decoded[pos], lattice[pos][decoded[pos]]) for pos in range(start, end)
        ]
        assert path_cost(viterbi_path) == min(map(path_cost, paths))


def test_decodes_long_span_as_single_path(model, monkeypatch):
    rng = random.Random(3)
    words = rng.choices([*INSULTS, "good", "fellow"], k=150)
    texts = [
        " ".join(" ".join(words)),
        " ".join("".join(words)),
        "".join(words).replace("o", "0"),
    ]
    baseline = list(restore_texts(pa.array(texts), model.character_costs))
    assert baseline[0].decode().split() == words and len(texts[1]) > 1000
    monkeypatch.setattr(deobfuscation, "SIDE_BY_SIDE_PLACES", 2500)
    assert list(restore_texts(pa.array(texts), model.character_costs)) == baseline


def test_isolated_toxic_terms_do_not_accumulate_in_long_clean_document(spark, model):
    chapters = [f"{prose(5000, seed)} scum" for seed in range(40)]
    docs = make_documents(spark, [chapters[0], "\n".join(chapters)])
    assert max(collect_column(with_toxicity(docs, model), "score", "doc_id")) < 0.7


def test_obfuscated_insults_score_like_plain_insults_at_any_position(spark, model):
    suffixes = ["good fellow", "stupid idiot", "$tuuupid 1 d 1 0 t"]
    texts = [f"{prose(80, 999)} {suffix}" for suffix in suffixes]
    texts += [prose(80, 0), f"{prose(20_000, 1)} {'m0r0n l0ser ' * 20}"]
    scores = collect_column(
        with_toxicity(make_documents(spark, texts), model), "score", "doc_id"
    )
    clean, plain, obfuscated, duplicated_doc_prefix, toxic_suffix = scores
    assert clean < 0.2 and plain == obfuscated > 0.7
    assert duplicated_doc_prefix < 0.7 < toxic_suffix


def test_learns_inflected_stem_from_two_examples(spark):
    texts = [prose(80, seed % 50) for seed in range(200)]
    texts[:40] = [f"{text} idiot moron" for text in texts[:40]]
    texts[40:42] = [f"{text} grelbo grelbis grelbum grelbant" for text in texts[40:42]]
    texts = [f"{text} {i}" for i, text in enumerate(texts)]
    labels = make_df(
        spark, [(n, int(n < 42)) for n in range(len(texts))], LABELS_SCHEMA
    )
    held_out_df = make_documents(
        spark, [f"{prose(80, 999)} grelbesk grelbys grelbarn", prose(80, 999)]
    )
    scored_df = with_toxicity(
        held_out_df, fit_toxicity(make_documents(spark, texts), labels)
    )
    inflected, clean = collect_column(scored_df, "score", "doc_id")
    assert clean < 0.2 and inflected > 0.7


def fit_with_near_duplicates(spark, n_words):
    """Fit a model where 40 of 100 toxic examples are near-duplicates of a random text with one insult."""
    rng = random.Random(2)
    texts = [prose(80, seed) for seed in range(400)]
    texts[:60] = [f"{text} {' '.join(rng.sample(INSULTS, 2))}" for text in texts[:60]]
    base_text = " ".join(
        "".join(rng.sample(ascii_lowercase, 9)) for _ in range(n_words)
    )
    texts += [f"{base_text} idiot {i}" for i in range(40)]
    labels = make_df(
        spark, [(n, int(n < 60 or n >= 400)) for n in range(len(texts))], LABELS_SCHEMA
    )
    return fit_toxicity(make_documents(spark, texts), labels)


def test_learns_other_insults_despite_long_toxic_near_duplicates(spark):
    suffixes = ["", "stupid loser", "worthless scum", "moron loser"]
    held_out_df = make_documents(
        spark, [f"{prose(80, 999)} {suffix}" for suffix in suffixes]
    )
    scored_df = with_toxicity(held_out_df, fit_with_near_duplicates(spark, 1500))
    clean_score, *toxic_scores = collect_column(scored_df, "score", "doc_id")
    assert min(toxic_scores) > 0.7 and clean_score < 0.2


def test_selected_features_are_independent_of_candidate_batch_size(spark, monkeypatch):
    baseline = fit_with_near_duplicates(spark, 20)
    monkeypatch.setattr(toxicity, "CANDIDATES_PER_BATCH", 5)
    batched = fit_with_near_duplicates(spark, 20)
    assert len(batched.cues) > 5 and batched.cues.tolist() == baseline.cues.tolist()
    assert batched.cue_weights.tolist() == baseline.cue_weights.tolist()


def test_edge_case_rows_score_low_with_or_without_training_labels(spark, model):
    docs = make_edge_case_documents(spark)
    empty_labels = make_df(spark, [], LABELS_SCHEMA)
    for fitted_model in (
        model,
        fit_toxicity(make_empty_documents(spark), empty_labels),
    ):
        scores = with_toxicity(docs, fitted_model).select("doc_id", "score").toPandas()
        assert len(scores) == len(EDGE_CASE_ROWS) and scores.score.between(0, 1).all()
        assert (scores.score < 0.7).all()
    assert with_toxicity(make_empty_documents(spark), model).isEmpty()
