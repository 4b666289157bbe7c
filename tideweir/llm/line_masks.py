"""Match lines that share a skewed segment key, such as templated lines, without pairwise comparison.

An edit changes at most ``NGRAM_CHARS`` n-grams, so two matching lines share one of their few rarest. If that n-gram
is also skewed, the edits must have changed all rarer ones, which limits the possible edit positions. A *mask* is a
line with those positions replaced by wildcards. Matching lines share a mask and all lines with the same mask match,
so one edge per line and mask gives the same connected components as all pairs would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, row_number, size, split

from tideweir.llm.frames import repartition_for_parallelism, checkpoint_step
from tideweir.operators.joins import lookup_join

NGRAM_CHARS = 5

# Slots are a line's edit positions, numbered from 0: even slots are the gaps around characters, odd are characters.
_SLOTS_PER_NGRAM = 2 * NGRAM_CHARS - 1


def find_rarest_ngrams(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``line_id``, ``gram`` and 1-based ``rank`` for enough of a line's rarest n-grams to cover any match.

    A sentinel n-gram is added to all lines, to handle those too short for any n-gram to survive the edits.
    """
    ngrams = _with_ngram_hashes(lines).selectExpr(
        "line_id", "explode(array_union(grams, array(0L))) AS gram"
    )
    return (
        lookup_join(ngrams, ngrams.groupBy("gram").count(), "gram")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("line_id").orderBy("count", "gram")),
        )
        .where(col("rank") <= max_edits * NGRAM_CHARS + 1)
        .select("line_id", "gram", "rank")
    )


def mask_count_upper_bound(rank: Column, n_chars: Column, max_edits: int) -> Column:
    """Return an upper bound on a line's mask count when edits change all n-grams ranked before ``rank``."""
    n_constrained_edits = ceil((rank - 1) / NGRAM_CHARS)
    n_slack_ngrams = n_constrained_edits * NGRAM_CHARS - (rank - 1)
    return F.pow(2.0 * n_slack_ngrams + 1, n_constrained_edits) * F.pow(
        2.0 * n_chars + 1, max_edits - n_constrained_edits
    )


def find_edges_by_mask(
    lines: DataFrame, rarest_ngrams: DataFrame, max_edits: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting matching ``lines`` that share no n-gram before rank ``first_shared``."""
    edited_ngrams = (
        rarest_ngrams.join(lines.select("line_id", "first_shared"), "line_id")
        .groupBy("line_id")
        .agg(expr("collect_list(gram) FILTER (WHERE rank < first_shared) AS lost"))
    )
    masks = checkpoint_step(
        _generate_mask_hashes(lines.join(edited_ngrams, "line_id"), max_edits)
    )
    representatives = (
        masks.groupBy("mask")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .where("dst < last")
    )
    return (
        masks.join(checkpoint_step(representatives.drop("last")), "mask")
        .where("src != dst")
        .select("src", "dst")
    )


def _with_ngram_hashes(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``grams``, the hashes of the n-grams starting at each position. N-grams near the end are shorter."""
    ngram_sql = ", ".join(f"get(chars, n + {offset})" for offset in range(NGRAM_CHARS))
    with_chars = repartition_for_parallelism(
        lines.select("line_id", "line", *extra_cols), "line"
    ).withColumn("chars", split("line", ""))
    return with_chars.withColumn(
        "grams", expr(f"transform(chars, (char, n) -> xxhash64({ngram_sql}))")
    )


def _generate_mask_hashes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash every mask of ``max_edits`` slots that leaves none of the ``lost`` n-grams intact."""
    masks = _with_ngram_hashes(lines, "lost").selectExpr(
        "line_id",
        "line",
        "cast(array() AS array<int>) AS slots",
        "array_compact(transform(grams, (gram, n) -> if(array_contains(lost, gram), 2 * n + 1, NULL))) AS intact",
    )
    # One edit must fall in the first n-gram that is still intact. Once none remain, an edit can be anywhere.
    max_offset = _SLOTS_PER_NGRAM - 1
    candidate_slots = f"sequence(ifnull(get(intact, 0), 0), least(get(intact, 0) + {max_offset}, 2 * length(line)))"
    for n_edits_left in reversed(range(max_edits)):
        masks = masks.withColumn(
            "slot", expr(f"explode({candidate_slots})")
        ).selectExpr(
            "line_id",
            "line",
            "sort_array(array_append(slots, slot)) AS slots",
            f"filter(intact, first -> slot < first OR slot > first + {max_offset}) AS intact",
        )
        masks = masks.where(size("intact") <= n_edits_left * NGRAM_CHARS)
    starts = ["0", *(f"shiftright(slots[{n}] + 1, 1)" for n in range(max_edits))]
    ends = [*(f"shiftright(slots[{n}], 1)" for n in range(max_edits)), "length(line)"]
    substrings_sql = ", ".join(
        f"substring(line, {start} + 1, {end} - {start})"
        for start, end in zip(starts, ends)
    )
    return masks.selectExpr("line_id AS src", f"xxhash64({substrings_sql}) AS mask")
