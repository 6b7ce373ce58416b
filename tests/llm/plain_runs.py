"""Brute-force reference implementation that finds periodic runs by trying every period."""

import hashlib

import numpy as np


def reference_runs(words, min_repeats=4, min_words=6):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        lengths = bounds[:, 1] - bounds[:, 0] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(bounds[long_enough, 0].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def remove_run_words(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def reference_report(words):
    runs = reference_runs(words)
    collapsed_words = remove_run_words(words, runs)
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(collapsed_words)
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    longest_run = start, length, period, period and 1000 * length // period
    return (
        len(runs),
        *longest_run,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )
