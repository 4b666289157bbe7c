from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tideweir.llm.jobs import simhash_groups
from tideweir.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0é \x1c x\x0by\x0cz",
        "ab cd " * 20_000,
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & UINT64_MASK == compute_reference_fingerprint(
        text
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_finds_each_pair_within_hamming_distance_once(spark, max_distance):
    rng, fingerprints = random.Random(3), {0, UINT64_MASK}
    for center in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(12))]:
        bits = [63, *rng.sample(range(63), 6)]
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(30)
        }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(
            [(value,) for value in signed_fingerprints], "fingerprint bigint"
        ),
        max_distance,
    )
    expected = [
        [a, b]
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, pairs_df.collect())) == expected


def test_near_dedup_handles_edge_cases(spark):
    long_text = generate_random_text(random.Random(4), 100_000)
    unrelated_text = "nothing like the rest"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, long_text),
        (4, long_text + " more"),
        (6, "A b"),
        (6, "A b"),
        (None, "a B"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [*rows, (None, unrelated_text), (6, "same id, other text")]
        )
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == sort_rows(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 4),
            (5, 4),
            (6, 6),
            (6, 6),
            (6, 6),
            (None, 6),
            (None, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [
            (1, None),
            (4, long_text + " more"),
            (6, "A b"),
            (6, "same id, other text"),
            (None, unrelated_text),
        ]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_root):
    fingerprints = {
        doc["doc_id"]: compute_reference_fingerprint(doc["text"])
        for doc in read_sample_rows(data_root / "sf0.01", "documents")
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(
        simhash_groups(spark, data_root / "sf0.01")
    ) == sort_rows(expected)
