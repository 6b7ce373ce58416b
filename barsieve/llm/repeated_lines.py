"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A window is a run of up to `min_lines` lines that meets the line or word threshold. Each window's
minimum line hash is its fingerprint, so identical windows always share one. Positions are joined on
fingerprint and extended in both directions to the windows that selected them. Each extension is
compared by hash against only its earliest occurrence, so even a line in a third of all documents
causes no join explosion. A repeated run is either a window itself or covered by its windows of
`min_lines` lines, so the extensions cover the entire run.

Everything runs in the JVM. Only hashes are shuffled until deletions are joined back to the texts.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barsieve.llm.frames import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    unique_column_name,
)
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

DEFAULT_MIN_LINES = 3
DEFAULT_MIN_WORDS = 50

INLINE_WHITESPACE = " \t\x0b\x0c\r"


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = DEFAULT_MIN_LINES,
    min_words: int = DEFAULT_MIN_WORDS,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_words` words from `text`.

    A run is a duplicate if it appears in a document with a smaller `doc_id`, or earlier in the same
    document without overlapping. Lines are trimmed before comparison. Blank lines are ignored when
    matching and removed only inside a deleted window. Adds or replaces `n_lines` and the sorted,
    zero-based `deleted_lines`, both relative to the original text. Other columns are unchanged.

    There is no length limit. Null text stays null and has zero lines. Rows with a null id cannot be
    ordered, so they are left intact and cause no deletions. Rows sharing an id are deduplicated,
    keeping the maximum text. Empty input yields empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    deletions = _find_duplicate_extensions(
        spill(compute_fingerprints(docs, min_lines, min_words))
    )
    join_key, deleted_col, lines_col = (
        unique_column_name(docs, name) for name in ("owner", "numbers", "lines")
    )
    deletions_by_doc = (
        deletions.select("doc_id", explode(sequence("first", "last")).alias("number"))
        .groupBy(col("doc_id").alias(join_key))
        .agg(sort_array(collect_set("number")).alias(deleted_col))
    )
    joined = docs.join(
        deletions_by_doc.hint("rebalance"), col("doc_id") == col(join_key), "left"
    )
    n_lines = zeroifnull(array_size(lines_col))
    kept_indices = array_except(sequence(lit(0), n_lines - 1), col(deleted_col))
    deduplicated_text = array_join(
        transform(kept_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": when(col(deleted_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": n_lines,
        "deleted_lines": coalesce(col(deleted_col), array().cast("array<int>")),
    }
    docs_with_lines = joined.withColumn(lines_col, split("text", "\n"))
    return docs_with_lines.withColumns(output_columns).drop(
        join_key, deleted_col, lines_col
    )


def compute_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the line hash) and `extensions` for each winnowed line.

    An extension is a window in which the line has the minimum hash. It holds the window's `first`
    and `last` line numbers and the `digest` of its lines.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    radius = min_lines - 1
    hashed = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", _hashed_lines(min_words).alias("lines")
    )
    # Collect each line's neighbours before exploding, so no output row carries a whole document.
    neighbourhoods = transform(
        "lines",
        lambda _, i: array(
            *(get("lines", i + offset) for offset in range(-radius, radius + 1))
        ),
    )
    lines = hashed.select("doc_id", explode(neighbourhoods).alias("near"))
    line_hash = col("near")[radius]["hash"]

    def build_extension(n_before: int, n_after: int) -> Column:
        run = [col("near")[i] for i in range(radius - n_before, radius + n_after + 1)]
        hashes = [line["hash"] for line in run]
        # Null if the run extends past either end of the text.
        n_words = reduce(add, (line["words"] for line in run))
        is_window = n_words >= (0 if len(run) == min_lines else min_words)
        return when(
            is_window & (line_hash == least(line_hash, *hashes)),
            struct(
                run[0]["number"].alias("first"),
                run[-1]["number"].alias("last"),
                xxhash64(*hashes, *(line["check"] for line in run)).alias("digest"),
            ),
        )

    extents = (
        (before, after)
        for before in range(min_lines)
        for after in range(min_lines - before)
    )
    extensions = array_compact(array(*(build_extension(*extent) for extent in extents)))
    fingerprints = lines.select(
        "doc_id", line_hash.alias("fingerprint"), extensions.alias("extensions")
    )
    return fingerprints.filter(size("extensions") > 0)


def _hashed_lines(min_words: int) -> Column:
    """Return each non-blank line's number, hashes and word count (capped at `min_words`).

    The second hash guards against 64-bit hash collisions in large corpora.
    """
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(INLINE_WHITESPACE))
    )

    def build_line_struct(line: Column, line_number: Column) -> Column:
        fields = {
            "number": line_number,
            "hash": xxhash64(line),
            "check": xxhash64(lit(1), line),
            "words": size(split(line, r"\s+", min_words)),
        }
        return when(
            line != "", struct(*(value.alias(name) for name, value in fields.items()))
        )

    return array_compact(transform(trimmed, build_line_struct))


def _find_duplicate_extensions(fingerprints: DataFrame) -> DataFrame:
    """Return extensions that start after the earliest occurrence of the same lines ends."""
    counts = fingerprints.groupBy("fingerprint").count()
    duplicate_fingerprints = counts.filter(col("count") > 1).select("fingerprint")
    matches = lookup_join(
        fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    extensions = spill(matches.select("doc_id", "fingerprint", inline("extensions")))
    join_keys = ["fingerprint", "digest"]
    end = struct("doc_id", col("last").alias("line"))
    earliest = extensions.groupBy(join_keys).agg(F.min(end).alias("earliest_end"))
    start = struct("doc_id", col("first").alias("line"))
    return lookup_join(extensions, earliest, join_keys).filter(
        start > col("earliest_end")
    )


def texts_before_deletion(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` of the `originals` that lost lines, and gained none, in `docs`."""
    hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    original_hashes = originals.select("doc_id", hashes.alias("before"))
    joined = (
        docs.select("doc_id", hashes.alias("after"))
        .distinct()
        .join(original_hashes, "doc_id")
    )
    has_no_added_lines = size(array_except("after", "before")) == 0
    is_shortened = (size("after") < size("before")) & has_no_added_lines
    shortened_ids = broadcast_if_small(
        spill(joined.filter(is_shortened).select("doc_id"))
    )
    return originals.select("doc_id", "text").join(shortened_ids, "doc_id", "left_semi")
