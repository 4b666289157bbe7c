"""Detect and remove benchmark contamination in training documents.

A suffix automaton is built from the benchmark's normalised words and sent to the executors, which scan each
document once without a shuffle. A benchmark too large for one automaton is split into size-bounded shards.
In that case an extra pass selects candidate texts using a Bloom filter of all benchmark n-grams, and only
those few candidates are scanned by the additional automata.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    md5,
    octet_length,
    pmod,
    xxhash64,
)

from tideweir.llm.frames import (
    column,
    unique_column_name,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)
from tideweir.llm.spans import merge_spans, replaced
from tideweir.llm.suffix_automaton import SuffixAutomaton
from tideweir.llm.window_filter import NgramBloomFilter

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_BYTES_PER_WORD = 5

_OVERLAP_SCHEMA = (
    "struct<spans: array<array<int>>, items: array<string>, longest_match: int>"
)
_REPORT_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, longest_match: bigint, items: array<string>,
    spans: array<struct<start: int, end: int>>, contaminated: boolean, clean_text: string>"""


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the thresholds used to detect contamination.

    An *n-gram* is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A word in a
    document is *matched* if it is part of a benchmark n-gram, and the document is *contaminated* if at least
    ``max_coverage`` of its words are matched. Matching ignores ASCII case, ASCII punctuation and spacing.

    Items without words match nothing, duplicates count once, and items with a null id match but are not
    reported. Each automaton covers about ``shard_bytes`` of items, and at most twice the larger of that and the
    longest item. Its memory footprint is about 150 times the size of its text.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    window_words: int = 13
    max_coverage: Fraction = Fraction(1, 20)
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if self.window_words < 1 or self.shard_bytes < 1:
            raise ValueError("window_words and shard_bytes must be positive")

    def count_shards(self) -> int:
        """Return a shard count (at least one) that keeps every shard within the size limit."""
        item_bytes = octet_length("text")
        total_bytes, max_item_bytes = (
            n_bytes or 0
            for n_bytes in self._dealt(1)
            .agg(F.sum(item_bytes), F.max(item_bytes))
            .first()
        )

        def has_oversized_shard(n_shards: int) -> bool:
            shard_sizes_df = (
                self._dealt(n_shards)
                .groupBy("shard")
                .agg(F.sum(item_bytes).alias("n_bytes"))
            )
            return not shard_sizes_df.where(
                col("n_bytes") > 2 * max(self.shard_bytes, max_item_bytes)
            ).isEmpty()

        n_shards = total_bytes // self.shard_bytes + 1
        while n_shards > 2 and has_oversized_shard(n_shards):
            n_shards *= 2
        return n_shards

    def shards(self, n_shards: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
        """Yield each shard's item ids and normalised words, collecting one shard at a time."""
        for shard in range(n_shards):
            rows = self._dealt(n_shards).where(col("shard") == shard).collect()
            yield [
                (row.item, normalize_and_tokenize(row.text.encode())) for row in rows
            ]

    def _dealt(self, n_shards: int) -> DataFrame:
        items_df = self.items.select(
            column(self.id_col).cast("string"), text_or_empty(self.text_col)
        ).toDF("item", "text")
        return items_df.distinct().withColumn(
            "shard", pmod(xxhash64("item", "text"), n_shards)
        )


def normalize_and_tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def find_contamination(
    docs_df: DataFrame,
    benchmark: Benchmark,
    text_col: str = "text",
    output_col: str = "contamination",
) -> DataFrame:
    """Add a struct column that describes each document's overlap with the benchmark.

    * ``n_words``, ``n_hit``, ``contaminated``: total words, matched words and the flag defined in :class:`Benchmark`.
    * ``items``: the ids of the items with a matching n-gram, as sorted strings.
    * ``spans``: the spans of consecutive matched words, as code point offsets.
    * ``longest_match``: the word count of the longest passage shared with one item, or 0 if below ``window_words``.
    * ``clean_text``: the text with the spans removed, or null if there are none.

    Null or empty text has no words and is not contaminated. Duplicate rows each get their own result.
    Text is never truncated, an empty input produces an empty result, and only ``output_col`` is replaced.
    """
    digest_col = unique_column_name(docs_df, "digest")
    overlaps_col = unique_column_name(docs_df, "earlier")
    text = text_or_empty(text_col).cast("binary")
    n_shards = benchmark.count_shards()
    automata = (
        SuffixAutomaton(shard, benchmark.window_words)
        for shard in benchmark.shards(n_shards)
    )
    if n_shards > 1:
        candidates_df = _find_candidate_texts(
            docs_df.select(text.alias("text")), benchmark, n_shards
        )
        shard_overlap_dfs = [
            _materialize_overlaps(candidates_df, next(automata))
            for _ in range(n_shards - 1)
        ]
        overlaps_df = (
            reduce(DataFrame.union, shard_overlap_dfs)
            .groupBy("digest")
            .agg(collect_list("overlap"))
        )
        enriched_df = docs_df.withColumn(digest_col, md5(text)).join(
            checkpoint_step(overlaps_df.toDF(digest_col, overlaps_col)),
            digest_col,
            "left",
        )
    else:
        enriched_df = docs_df.withColumn(
            overlaps_col, lit(None).cast(f"array<{_OVERLAP_SCHEMA}>")
        )
    build_reports = partial(
        _build_contamination_reports,
        next(automata),
        benchmark.window_words,
        benchmark.max_coverage,
    )
    result_df = with_batch_column(
        enriched_df,
        output_col,
        _REPORT_SCHEMA,
        lambda: build_reports,
        text,
        col(overlaps_col),
    )
    return result_df.drop(*{digest_col, overlaps_col} - {output_col})


def remove_contamination(
    docs_df: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Drop contaminated documents and remove matched words from the rest.

    Texts with no matches, including null and empty texts, are left unchanged.
    """
    report_col = unique_column_name(docs_df, "contamination")
    uncontaminated_df = find_contamination(
        docs_df, benchmark, text_col, report_col
    ).where(f"NOT {report_col}.contaminated")
    return uncontaminated_df.withColumn(
        text_col, coalesce(f"{report_col}.clean_text", column(text_col))
    ).drop(report_col)


def _find_candidate_texts(
    texts: DataFrame, benchmark: Benchmark, n_shards: int
) -> DataFrame:
    """Return the distinct texts that may contain a benchmark n-gram, according to a Bloom filter."""
    bloom_filter = NgramBloomFilter(
        benchmark.window_words, n_shards * benchmark.shard_bytes // _BYTES_PER_WORD
    )
    for shard in benchmark.shards(n_shards):
        for _, words in shard:
            bloom_filter.add(words)

    def flag_candidates(batch: pa.Array) -> list[bool]:
        return [
            bloom_filter.may_occur_in(normalize_and_tokenize(text))
            for text in batch.to_pylist()
        ]

    flagged_df = with_batch_column(
        texts, "is_suspect", "boolean", lambda: flag_candidates, col("text")
    )
    return checkpoint_step(flagged_df.where("is_suspect").select("text").distinct())


def _materialize_overlaps(texts: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    def find_overlaps(batch: pa.Array) -> list[tuple | None]:
        overlaps = (
            automaton.overlap(normalize_and_tokenize(text))
            for text in batch.to_pylist()
        )
        return [
            (
                (merge_spans(spans), sorted(item_ids - {None}), longest_match)
                if spans
                else None
            )
            for spans, item_ids, longest_match in overlaps
        ]

    overlaps_df = with_batch_column(
        texts, "overlap", _OVERLAP_SCHEMA, lambda: find_overlaps, col("text")
    )
    return checkpoint_step(
        overlaps_df.where("overlap IS NOT NULL").selectExpr(
            "md5(text) AS digest", "overlap"
        )
    )


def _build_contamination_reports(
    automaton: SuffixAutomaton,
    window_words: int,
    max_coverage: Fraction,
    texts: pa.Array,
    earlier: pa.Array,
) -> list[tuple]:
    reports = []
    for text, other_shard_overlaps in zip(texts.to_pylist(), earlier.to_pylist()):
        words = normalize_and_tokenize(text)
        spans, item_ids, longest_match = automaton.overlap(words)
        for overlap in other_shard_overlaps or ():
            spans += map(tuple, overlap["spans"])
            item_ids.update(overlap["items"])
            longest_match = max(longest_match, overlap["longest_match"])
        word_spans = merge_spans(spans)
        n_matched = sum(end - start for start, end in word_spans)
        char_spans, clean_text = (
            _remove_word_spans(text.decode(), word_spans) if word_spans else ([], None)
        )
        is_contaminated = n_matched > 0 and n_matched >= max_coverage * len(words)
        longest_match = longest_match if longest_match >= window_words else 0
        reports.append(
            (
                len(words),
                n_matched,
                longest_match,
                sorted(item_ids - {None}),
                char_spans,
                is_contaminated,
                clean_text,
            )
        )
    return reports


def _remove_word_spans(
    text: str, word_spans: list[tuple[int, int]]
) -> tuple[list[tuple[int, int]], str]:
    """Return the character offsets of ``word_spans`` and the text with those spans removed."""
    word_offsets = [match.span() for match in _WORD_PATTERN.finditer(text)]
    char_spans = [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in word_spans
    ]
    return char_spans, replaced(text, [(start, end, "") for start, end in char_spans])
