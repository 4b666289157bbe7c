"""Deduplicate lines across a corpus, by exact match or small edit distance. No Python runs on the executors.

If a line is split into k + 1 segments, k edits must leave one of them intact. So each line is indexed by
its segments and probes the index with the few substrings at the positions such a segment can shift to
(Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011). Lines in the same length
bucket are segmented the same way and share an index, which keeps the probes at under six per line for k = 2.

1. Aggregate exact duplicates. Only digests and segment hashes are shuffled.
2. Filter to candidate lines, which share a segment with another line. Only their text is fetched.
3. Verify the candidates against one pivot line per segment. Matches are connected through the pivot
   and never paired with each other, so a large cluster of near-duplicates costs one comparison per member.
4. Pair the rest with the lines of their segment in salted tiles, where two signatures prune nearly all pairs. A
   skewed segment, such as the fixed part of a template, is first split by each line's rarest n-grams. Keys that
   remain skewed are linked through masks (:mod:`tideweir.llm.line_masks`), so no group has quadratic cost.
5. Cluster the matches into connected components, and keep the first occurrence in each cluster.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    isnull,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tideweir.llm.edit_distance import banded_edit_distance
from tideweir.llm.frames import (
    column,
    document_key,
    evaluate_once,
    unique_column_name,
    checkpoint_step,
)
from tideweir.llm.line_masks import (
    find_edges_by_mask,
    mask_count_upper_bound,
    find_rarest_ngrams,
)
from tideweir.operators.graphs import connected_components
from tideweir.operators.joins import lookup_join

# Lines in the same length bucket share an index.
LENGTH_BUCKET_WIDTH = 16

# Approximate number of lines per tile when salting a segment key.
TILE_LINES = 256

# Skew threshold: above this many lines per segment, counting n-grams is cheaper than comparing signatures.
CROWDED_LINES = 8192

# A line is masked if that saves this many tile comparisons per mask. A small number of masks counts as one, since
# such a line's candidates are too similar for the signature filter and would need verification.
LINES_PER_MASK = 16
MASK_COUNT_THRESHOLD = 128


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if equal, or if both have at least ``min_length`` code points and are within ``max_edits`` edits."""

    max_edits: int = 2
    min_length: int = 24

    def __post_init__(self):
        if not 0 <= self.max_edits < min(self.min_length, LENGTH_BUCKET_WIDTH):
            raise ValueError(
                f"max_edits must be at least 0, and less than min_length and {LENGTH_BUCKET_WIDTH}"
            )


def drop_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_lines",
    matching: LineMatchConfig = LineMatchConfig(),
) -> DataFrame:
    """Keep the first line in each cluster of duplicates, and list the removed line numbers in ``removed_col``.

    Lines are split on ``\\n`` and numbered from 0. A cluster contains all transitively matching lines,
    ordered by document id (nulls last), then by line number. Blank lines are never removed.
    Every row is returned: a null text stays null, and a text with all its lines removed becomes empty.
    Rows with the same id and text are treated as one document and get the same result.
    Lines are never truncated for comparison, empty input gives empty output, and other columns are unchanged.
    """
    key_col = unique_column_name(docs, "document")
    line_nos_col = unique_column_name(docs, "numbers")
    removals = (
        find_duplicate_lines(docs, id_col, text_col, matching)
        .groupBy(col("place.document").alias(key_col))
        .agg(sort_array(collect_set("place.line_no")).alias(line_nos_col))
    )
    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        checkpoint_step(removals), key_col, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), line_nos_col
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    deduped_text = evaluate_once(split(column(text_col), "\n"), rebuild_text)
    output_cols = {
        text_col: when(isnull(line_nos_col), column(text_col)).otherwise(deduped_text),
        removed_col: coalesce(line_nos_col, array().cast("array<int>")),
    }
    return joined.withColumns(output_cols).drop(
        *{key_col, line_nos_col} - {removed_col}
    )


def find_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: LineMatchConfig = LineMatchConfig(),
) -> DataFrame:
    """Return the location (``place``) of each line :func:`drop_duplicate_lines` removes, and of its ``original``.

    A location is a struct of ``document`` (with its ``id``) and ``line_no``.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), column(text_col).alias("text")
    )
    occurrences = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    ).selectExpr(
        "struct(document, line_no) AS place", "line", "unhex(md5(line)) AS digest"
    )
    is_blank = ltrim("line", lit(string.whitespace)) == ""
    lines = checkpoint_step(
        _aggregate_distinct_lines(occurrences.where(~is_blank), matching)
    )
    candidates = checkpoint_step(
        _with_text_and_signature(checkpoint_step(_filter_candidate_lines(lines)), texts)
    )
    clusters = connected_components(
        _find_match_edges(candidates, matching.max_edits)
    ).toDF("line_id", "class_id")

    clustered = candidates.join(clusters, "line_id", "left").selectExpr(
        "digest", "place", "coalesce(class_id, line_id) AS class_id"
    )
    cluster_originals = lookup_join(
        clustered,
        clustered.groupBy("class_id").agg(F.min("place").alias("original")),
        "class_id",
    )
    exact_originals = lines.where("n_copies > 1").selectExpr(
        "digest", "place AS original"
    )
    originals = exact_originals.union(cluster_originals.select("digest", "original"))
    originals = checkpoint_step(
        originals.groupBy("digest").agg(F.min("original").alias("original"))
    )
    return (
        occurrences.join(originals, "digest")
        .where("place != original")
        .select("place", "original")
    )


def _aggregate_distinct_lines(
    occurrences: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return each distinct line's first ``place``, ``n_copies``, ``segments``, ``probes`` and a new ``line_id``."""
    max_edits = matching.max_edits
    min_length = matching.min_length

    def build_segment_sql(start: str, width: str) -> str:
        """Build SQL to extract a segment. ASCII lines are sliced as bytes to avoid scanning for a character offset."""
        return f"coalesce(substring(ascii_bytes, {start}, {width}), binary(substring(line, {start}, {width})))"

    def build_hashes_sql(length_bucket: str, shifts: list[tuple[int, int]]) -> str:
        """Build SQL to hash the segments. The last is anchored to the end of the line, the others to its start."""
        width = f"int(({length_bucket}) div {max_edits + 1})"
        starts = [
            (n, f"-{width}" if n == max_edits else f"{n} * {width} + {1 + shift}")
            for n, shift in shifts
        ]
        keys = [
            f"xxhash64({length_bucket}, {n}, {build_segment_sql(start, width)})"
            for n, start in starts
        ]
        return f"cast(array({', '.join(keys)}) AS array<bigint>)"

    # Some intact segment n has at most n edits before it and max_edits - n after it.
    unshifted = [(n, 0) for n in range(max_edits + 1)]
    shifted = [
        (n, shift) for n in range(max_edits) for shift in range(-n, n + 1) if shift
    ]
    has_min_length = f"n_chars >= {min_length}"
    overlaps_lower_bucket = (
        f"length_class > {min_length} AND n_chars - {max_edits} < length_class"
    )
    lower_bucket_hashes = build_hashes_sql(
        f"length_class - {LENGTH_BUCKET_WIDTH}", unshifted + shifted
    )
    hashed = (
        occurrences.withColumn("n_chars", length("line"))
        .withColumn(
            "ascii_bytes",
            expr("CASE WHEN n_chars = octet_length(line) THEN binary(line) END"),
        )
        .withColumn(
            "length_class",
            expr(f"n_chars - pmod(n_chars - {min_length}, {LENGTH_BUCKET_WIDTH})"),
        )
        .selectExpr(
            "digest",
            "place",
            f"if({has_min_length}, {build_hashes_sql('length_class', unshifted)}, array()) AS segments",
            f"""concat(if({has_min_length}, {build_hashes_sql("length_class", shifted)}, array()),
                       if({overlaps_lower_bucket}, {lower_bucket_hashes}, array())) AS probes""",
        )
    )
    lines = hashed.groupBy("digest").agg(
        F.min("place").alias("place"),
        count("*").alias("n_copies"),
        first("segments").alias("segments"),
        first("probes").alias("probes"),
    )
    return lines.withColumn("line_id", monotonically_increasing_id())


def _explode_blocking_keys(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per line and blocking ``key``. ``is_indexed`` is true for segments, false for probe-only keys."""
    exploded = lines.withColumn("key", explode(array_union("segments", "probes")))
    return exploded.selectExpr(
        "key", "array_contains(segments, key) AS is_indexed", *columns
    )


def _filter_candidate_lines(lines: DataFrame) -> DataFrame:
    entries = _explode_blocking_keys(lines, "line_id")
    shared_keys = (
        entries.groupBy("key")
        .agg(expr("count(*) > 1 AND any(is_indexed) AS is_shared"))
        .where("is_shared")
    )
    matched = entries.join(
        checkpoint_step(shared_keys.select("key")).hint("shuffle_hash"),
        "key",
        "left_semi",
    )
    return lines.join(matched.select("line_id"), "line_id", "left_semi")


def _with_text_and_signature(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` text from its document, and ``outline``: the id and signature that cheaply prune most pairs."""
    lines_by_doc = lines.groupBy("place.document").agg(
        collect_list(struct("*")).alias("wanted")
    )

    def extract_lines(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda record: struct(record, get(doc_lines, record["place"]["line_no"])),
        )

    with_text = (
        texts.join(lines_by_doc, "document")
        .select(inline(evaluate_once(split("text", "\n"), extract_lines)))
        .toDF("known", "line")
    )
    # Deduplicate, since duplicate rows of a document each emit the same lines.
    with_text = with_text.distinct()

    def build_parity_sql(array_sql: str, bit_index_sql: str) -> str:
        return f"aggregate({array_sql}, 0L, (bits, item) -> bits ^ shiftleft(1L, {bit_index_sql} & 63))"

    signature_sql = f"""struct(
        known.line_id AS id,
        length(line) AS n_chars,
        {build_parity_sql("chars", "ascii(item)")} AS characters,
        {build_parity_sql("transform(chars, (char, n) -> hash(char, get(chars, n + 1)))", "item")} AS neighbours)"""
    with_text = with_text.withColumn("chars", split("line", ""))
    return with_text.selectExpr("known.*", "line", f"{signature_sql} AS outline")


def _passes_signature_filter(left: str, right: str, max_edits: int) -> Column:
    """Check whether two signatures allow a match. An edit flips the parity of at most 2 characters and 4 bigrams."""
    length_diff = f"abs({left}.n_chars - {right}.n_chars)"
    return expr(
        f"""{left}.id != {right}.id AND {length_diff} <= {max_edits}
        AND bit_count({left}.characters ^ {right}.characters) <= {2 * max_edits} - {length_diff}
        AND bit_count({left}.neighbours ^ {right}.neighbours) <= {4 * max_edits} - {length_diff}"""
    )


def _find_match_edges(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return a subset of the matching line id pairs (``src``, ``dst``) that preserves the connected components."""
    entries = _explode_blocking_keys(candidates, "outline", "n_copies")
    # Use the most frequent line as the pivot, since the others are most likely variants of it.
    pivot_sql = (
        "min_by(outline, (-n_copies, outline.id)) FILTER (WHERE is_indexed) AS pivot"
    )
    pivots = entries.groupBy("key").agg(expr(pivot_sql), count("*").alias("n_lines"))
    entries = checkpoint_step(
        lookup_join(
            entries.drop("n_copies"),
            pivots.where("n_lines > 1 AND pivot IS NOT NULL"),
            "key",
        )
    )
    entries = entries.selectExpr("*", "outline.id AS src", "pivot.id AS dst")
    pivot_edges = _verify_candidate_pairs(
        entries.where(_passes_signature_filter("outline", "pivot", max_edits)),
        candidates,
        max_edits,
    )

    non_pivots = entries.where("src != dst").join(
        pivot_edges.withColumn("is_linked", lit(True)), ["src", "dst"], "left"
    )
    non_pivots = non_pivots.selectExpr(
        "key", "n_lines", "is_indexed", "outline", "is_linked IS NOT NULL AS is_settled"
    )
    return pivot_edges.union(
        _verify_candidate_pairs(
            _generate_candidate_pairs(
                checkpoint_step(non_pivots), candidates, max_edits
            ),
            candidates,
            max_edits,
        )
    )


def _generate_candidate_pairs(
    entries: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Generate enough candidate pairs to connect all matching lines per key, unless both are ``is_settled``."""
    is_skewed = col("n_lines") > CROWDED_LINES
    if entries.where(is_skewed & ~col("is_settled")).isEmpty():
        return _tiled_pairs(entries, max_edits)
    skewed = entries.where(is_skewed).withColumn("line_id", col("outline.id"))
    rarest_ngrams = checkpoint_step(
        find_rarest_ngrams(candidates.join(skewed, "line_id", "left_semi"), max_edits)
    )
    rekeyed = _split_skewed_keys(skewed, rarest_ngrams, max_edits)
    masked = (
        rekeyed.where("is_masked")
        .groupBy("line_id")
        .agg(F.min("rank").alias("first_shared"))
    )
    tiled = entries.where(~is_skewed).union(
        rekeyed.where("needs_tiles").select(entries.columns)
    )
    return _tiled_pairs(tiled, max_edits).union(
        find_edges_by_mask(candidates.join(masked, "line_id"), rarest_ngrams, max_edits)
    )


def _tiled_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Generate candidate pairs per key with a salted self-join, skipping pairs where both are ``is_settled``."""
    entries = entries.withColumn(
        "n_tiles", ceil(col("n_lines") / TILE_LINES).cast("int")
    )
    salted = entries.selectExpr(
        "key",
        "pmod(hash(outline.id), n_tiles) AS tile",
        "struct(is_indexed, is_settled, outline) AS resident",
    )
    replicated = entries.where("NOT is_settled").selectExpr(
        "key", "explode(sequence(0, n_tiles - 1)) AS tile", "is_indexed", "outline"
    )
    return (
        replicated.join(salted.hint("shuffle_hash"), ["key", "tile"])
        .where(
            "(is_indexed OR resident.is_indexed) AND (resident.is_settled OR outline.id < resident.outline.id)"
        )
        .where(_passes_signature_filter("outline", "resident.outline", max_edits))
        .selectExpr("outline.id AS src", "resident.outline.id AS dst")
    )


def _split_skewed_keys(
    skewed: DataFrame, rarest_ngrams: DataFrame, max_edits: int
) -> DataFrame:
    """Combine each key with its line's rarest n-grams, and set ``is_masked`` for the lines under each new key.

    Like settled lines, masked lines need no pairwise comparison. If a key has more maskable lines than settled
    ones, ``is_settled`` marks the masked lines instead.
    """
    rekeyed = skewed.join(rarest_ngrams, "line_id").withColumn(
        "key", xxhash64("key", "gram")
    )
    rekeyed = checkpoint_step(rekeyed.drop("gram", "n_lines"))
    key_counts = checkpoint_step(
        rekeyed.groupBy("key").agg(count("*").alias("n_lines")).where("n_lines > 1")
    )
    n_masks = mask_count_upper_bound(col("rank"), col("outline.n_chars"), max_edits)
    mask_cost = LINES_PER_MASK * when(
        n_masks > MASK_COUNT_THRESHOLD, n_masks
    ).otherwise(1)
    with_counts = rekeyed.join(key_counts, "key").withColumn(
        "is_maskable", mask_cost <= col("n_lines")
    )
    strategies = with_counts.groupBy("key").agg(
        expr("count_if(is_maskable) > count_if(is_settled) AS uses_masks"),
        expr("NOT (every(is_maskable) OR every(is_settled)) AS needs_tiles"),
    )
    flags = {
        "is_masked": "uses_masks AND is_maskable",
        "is_settled": "if(uses_masks, is_maskable, is_settled)",
    }
    return with_counts.join(checkpoint_step(strategies), "key").withColumns(
        {name: expr(sql) for name, sql in flags.items()}
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    pairs = candidate_pairs.select("src", "dst").distinct()
    for side in ("dst", "src"):
        pairs = pairs.join(
            candidates.selectExpr(f"line_id AS {side}", f"line AS {side}_line"), side
        )
    distance = banded_edit_distance(col("src_line"), col("dst_line"), max_edits)
    return checkpoint_step(pairs.where(distance <= max_edits).select("src", "dst"))
