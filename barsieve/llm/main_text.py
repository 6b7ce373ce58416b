"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier uses each block's text, DOM position and markup hints to estimate the log odds that it
is content, i.e. the difference between its costs as boilerplate and as content. These are the
terminal capacities. Adjacent blocks and sibling blocks are connected by edges that cost more to cut
the closer the blocks are in the tree. The cut alone determines which blocks are kept.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from barsieve.llm.frames import text_of, with_arrow_columns
from barsieve.llm.html_blocks import PROSE_TAGS, Block, extract_text_blocks
from barsieve.llm.logistic import fit_logistic
from barsieve.llm.min_cut import min_cut_source_side
from barsieve.llm.page_hints import DOUBTFUL_NAME, LANDMARK, SURE_NAME

DEFAULT_MAX_PAGES = 2000
DEFAULT_MAX_BLOCKS = 50_000

# Block features and their prior weights, before any training.
PRIOR = {
    "constant": -4.5,
    "log_length": 0.7,
    "log_density": 0.2,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "prose_tag": 1.5,
    "parent_share_of_prose": 1.5,
    "in_marked_content": 3.5,
    "outside_marked_content": -5.0,
    "doubtful_name": -4.0,
    "sure_name": -11.0,
    "landmark": -11.0,
}
PRIOR_WEIGHTS = np.array(list(PRIOR.values()))
PRIOR_STRENGTH_PER_BLOCK = 0.1

# Beyond this many characters, a longer block is no more likely to be content.
LENGTH_CAP = 400

ADJACENT_EDGE_WEIGHT = 3.0
SIBLING_EDGE_WEIGHT = 0.5
# Scales the weight of an edge between blocks with different markup hints.
CROSS_HINT_FACTOR = 0.3
CAPACITY_UNITS = 100

SENTENCE_ENDS = tuple('.!?…。"”')


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = DEFAULT_MAX_PAGES,
    max_blocks: int = DEFAULT_MAX_BLOCKS,
) -> np.ndarray:
    """Fit the classifier weights to a crawl, using an initial minimum cut as pseudo-labels.

    As in GrabCut (Rother et al., 2004), this lets the classifier learn from each block's
    neighbours. About `max_pages` pages are parsed, and at most `max_blocks` of their blocks are
    collected to the driver, both sampled by hash. Returns the prior if there are no examples.
    """

    def build_examples(strings: pa.Array) -> list:
        pages = (_label_blocks(html, PRIOR_WEIGHTS)[1:] for html in strings.to_pylist())
        return [
            [np.column_stack([labels, features]).tolist() for features, labels in pages]
        ]

    sample_modulus = max(1, math.ceil(pages.count() / max_pages))
    hashed_pages = pages.select("html", xxhash64("html").alias("draw"))
    sample = hashed_pages.filter(pmod("draw", lit(sample_modulus)) == 0).distinct()
    parsed = with_arrow_columns(
        sample, "examples array<array<double>>", build_examples, text_of("html")
    )
    blocks = parsed.select("draw", posexplode("examples").alias("place", "example"))
    examples = (
        blocks.orderBy(xxhash64("draw", "place")).limit(max_blocks).toArrow()["example"]
    )
    rows = (
        examples.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(PRIOR_WEIGHTS))
    )
    l2_penalty = PRIOR_STRENGTH_PER_BLOCK * (len(rows) + 1)
    return fit_logistic(rows[:, 1:], rows[:, 0], PRIOR_WEIGHTS, l2_penalty)


def with_main_text(pages: DataFrame, weights: np.ndarray = PRIOR_WEIGHTS) -> DataFrame:
    """Add or replace `text` with the content blocks of `html`, one per line, in page order.

    Null or empty markup and pages without content produce an empty string. Malformed markup is
    parsed on a best-effort basis. A block is dropped if both labels cost the same. Rows are
    processed independently and never truncated, so duplicate rows produce the same text. Other
    columns are passed through, and empty input returns no rows.
    """

    def extract_batch(strings: pa.Array) -> list[list[str]]:
        return [[main_text(html, weights) for html in strings.to_pylist()]]

    return with_arrow_columns(pages, "text string", extract_batch, text_of("html"))


def main_text(html: str, weights: np.ndarray = PRIOR_WEIGHTS) -> str:
    blocks, _, labels = _label_blocks(html, weights)
    lines = defaultdict(set)
    for block in compress(blocks, labels):
        lines[block.line].update(block.pieces)
    line_texts = (
        "".join(data for _, data in sorted(pieces)) for pieces in lines.values()
    )
    return "\n".join(" ".join(line.split()) for line in line_texts)


def _label_blocks(
    html: str, weights: np.ndarray
) -> tuple[list[Block], np.ndarray, list[bool]]:
    """Return a page's blocks, their features and their minimum-cut labels (True for content)."""
    blocks, is_marked = extract_text_blocks(html)
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.parent] += len(block.text) * (1 - block.link_share)
    total = max(prose_chars.total(), 1)
    rows = [
        _block_features(block, prose_chars[block.parent] / total, is_marked)
        for block in blocks
    ]
    features = np.array(rows, float).reshape(-1, len(weights))
    terminal_capacities = (
        np.rint(features @ weights * CAPACITY_UNITS).astype(int).tolist()
    )
    return blocks, features, min_cut_source_side(terminal_capacities, _ties(blocks))


def _block_features(block: Block, parent_share: float, is_marked: bool) -> list[float]:
    """Return the block's feature vector, in the order of `PRIOR`."""
    region, length = block.region, len(block.text)
    return [
        1.0,
        math.log1p(min(length, LENGTH_CAP)),
        math.log1p(min(length / len(block.pieces), LENGTH_CAP)),
        block.link_share,
        block.text.endswith(SENTENCE_ENDS),
        block.tag in PROSE_TAGS,
        parent_share,
        region.is_main,
        is_marked and not region.is_main,
        *(region.hint == hint for hint in (DOUBTFUL_NAME, SURE_NAME, LANDMARK)),
    ]


def _ties(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    def make_edge(u: int, v: int, weight: float) -> tuple[int, int, int]:
        hint_factor = (
            1.0 if blocks[u].region.hint == blocks[v].region.hint else CROSS_HINT_FACTOR
        )
        return u, v, round(CAPACITY_UNITS * weight * hint_factor)

    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            yield make_edge(
                index - 1, index, ADJACENT_EDGE_WEIGHT / max(block.distance, 2)
            )
        if block.parent in last_child:
            yield make_edge(last_child[block.parent], index, SIBLING_EDGE_WEIGHT)
        last_child[block.parent] = index
