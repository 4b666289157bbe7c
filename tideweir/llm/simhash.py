"""Near-duplicate detection using SimHash and an anchor-point similarity join.

Anchors are the codewords of the length-63 Hamming code, applied to a fingerprint's lower 63 bits.
The code has covering radius 1, so every fingerprint has one nearest anchor (``home``) at most one bit away.
If two fingerprints differ in at most d bits, each one's nearest anchor is within 1 + d bits of the other.
Each fingerprint is therefore replicated to all anchors within 1 + d bits and compared with the fingerprints
assigned to them (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Fingerprints are deduplicated first. This prevents join key skew on any corpus, since at most 128 fingerprints share
a nearest anchor. The cost is linear in the number of distinct fingerprints, with about 330 replicas each for d = 2.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched, combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tideweir.llm.frames import (
    document_key,
    unique_column_name,
    repartition_for_parallelism,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)
from tideweir.operators.graphs import connected_components
from tideweir.operators.joins import lookup_join

HASH_SEED = 42

PARITY_BITS = 6
CODE_LENGTH = 2**PARITY_BITS - 1
COVERING_RADIUS = 1

# Limits the broadcast table of bit patterns to 637,393 rows and the replicas per fingerprint to about 5,000.
MAX_HAMMING_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in over half of the XXH64 shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted.
    A text shorter than ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    bit_weights = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int(np.packbits(bit_weights > 0).view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    shingle_words: int = 3,
) -> DataFrame:
    """Add a column with the :func:`fingerprint` of each full text. Null text has fingerprint 0."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts):
        return [fingerprint(text, shingle_words) for text in texts.to_pylist()]

    return with_batch_column(
        docs,
        output_col,
        "bigint",
        lambda: fingerprint_batch,
        text_or_empty(text_col).cast("binary"),
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each (``src``, ``dst``) pair within ``max_distance`` bits once."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}")
    assignments = _with_nearest_codeword(
        repartition_for_parallelism(fingerprints.select("fingerprint"), "fingerprint")
    )
    flip_patterns = _build_flip_patterns(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    replicas = (
        assignments.join(broadcast(flip_patterns), "syndrome")
        .withColumn("anchor", expr("word ^ flips"))
        # A pair would match on both fingerprints' nearest anchors; keep only the larger to avoid duplicates.
        .where("anchor >= home")
        .selectExpr("anchor", "fingerprint AS src")
    )
    anchor_members = assignments.selectExpr("home AS anchor", "fingerprint AS dst")
    is_cross_anchor = (
        f"bit_count((src ^ anchor) & {2**CODE_LENGTH - 1}L) > {COVERING_RADIUS}"
    )
    return (
        replicas.join(anchor_members.hint("shuffle_hash"), "anchor")
        .where(
            f"bit_count(src ^ dst) <= {max_distance} AND (src < dst OR {is_cross_anchor})"
        )
        .select("src", "dst")
    )


def _with_nearest_codeword(fingerprints: DataFrame) -> DataFrame:
    """Add the lower 63 bits (``word``), their ``syndrome``, and the syndrome-decoded nearest codeword (``home``)."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(PARITY_BITS)
    ]
    syndrome_expr = " + ".join(
        f"shiftleft(bit_count(fingerprint & {mask}L) & 1, {i})"
        for i, mask in enumerate(parity_masks)
    )
    with_syndrome = fingerprints.selectExpr(
        "*",
        f"fingerprint & {2**CODE_LENGTH - 1}L AS word",
        f"{syndrome_expr} AS syndrome",
    )
    return with_syndrome.withColumn(
        "home", expr("if(syndrome = 0, word, word ^ shiftleft(1L, syndrome - 1))")
    )


def _build_flip_patterns(spark: SparkSession, max_flips: int) -> DataFrame:
    """Build all XOR masks of up to ``max_flips`` bits. Masks with the same syndrome as a word map it to an anchor."""
    bit_combinations = [
        bits
        for n_bits in range(max_flips + 1)
        for bits in combinations(range(CODE_LENGTH), n_bits)
    ]
    syndromes = pa.array(
        [reduce(xor, (bit + 1 for bit in bits), 0) for bits in bit_combinations],
        pa.int32(),
    )
    flip_masks = pa.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], pa.int64()
    )
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "flips": flip_masks}))


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts with
    no words form one group. Rows with null ids are grouped normally, but ``component_id`` is null only if every
    id in the group is null.
    Texts are never truncated, duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _materialize_fingerprints(docs, id_col, text_col, shingle_words)
    return lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance).drop("document"),
        "fingerprint",
    ).select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily. All columns are preserved regardless of name.
    """
    key_col = unique_column_name(docs, "document")
    groups = _find_group_representatives(
        _materialize_fingerprints(docs, id_col, text_col, shingle_words), max_distance
    )
    representatives = groups.where("document = leader").select(
        col("leader").alias(key_col)
    )
    # Cast to the exact type of the stored keys so the join can reuse the partitioning from dropDuplicates.
    keyed_docs = docs.withColumn(
        key_col,
        document_key(id_col, text_col).cast(representatives.schema[key_col].dataType),
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def _materialize_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    return checkpoint_step(
        with_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``document`` key and its group's minimum as ``leader``."""
    deduplicated = checkpoint_step(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(
        checkpoint_step(find_near_duplicate_pairs(deduplicated, max_distance))
    ).toDF("fingerprint", "component")
    groups = deduplicated.join(components, "fingerprint", "left").selectExpr(
        "fingerprint", "document", "coalesce(component, fingerprint) AS component"
    )
    return lookup_join(
        groups,
        groups.groupBy("component").agg(F.min("document").alias("leader")),
        "component",
    )
