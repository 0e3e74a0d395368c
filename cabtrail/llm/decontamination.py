"""Benchmark contamination detection using word-level approximate matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces. Each edit affects at most one piece,
so every match contains at least one exact piece. An Aho-Corasick automaton finds all pieces in a
single pass over a text, and Myers' bit-parallel algorithm verifies the edit distance around each
hit. There are no false negatives or false positives with respect to the edit threshold.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    IDENTITY_COLUMNS,
    wrap_input_columns,
    build_identity_columns,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.llm.words import text_batches
from cabtrail.plans.joins import stage_lookup_table
from cabtrail.plans.scratch import stage
from cabtrail.plans.workers import WorkerSingleton, shipped, small_batches

# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_MATCH_FIELDS = ["item_id", "edits", "item_words", "end_word"]
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in IDENTITY_COLUMNS + _MATCH_FIELDS]
)


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds and benchmark block size for leak detection.

    An item of ``n`` words allows ``n * edit_percent // 100`` word insertions, deletions or
    substitutions. Items under ``min_item_words`` words are skipped as too generic to indicate a leak.
    """

    edit_percent: int = 20
    min_item_words: int = 5
    block_chars: int = 4_000_000


def extract_normalized_words(text: str) -> list[str]:
    """Extract case-folded alphanumeric tokens so matching ignores whitespace and punctuation."""
    return _WORD.findall(text.casefold())


def find_closest_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm (J. ACM 46, 1999). Each column of the edit distance matrix is encoded as
    two bit vectors, which mark the rows with positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = diag_zero & (horiz_pos << 1) & full_mask
        best = min(best, (distance, end))
    return best


def _merged(starts: Iterable[int], length: int) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent fixed-length ranges so repetitive text is verified only once."""
    range_start, *remaining_starts = sorted(starts)
    range_end = range_start + length
    for start in remaining_starts:
        if start > range_end:
            yield max(range_start, 0), range_end
            range_start = start
        range_end = start + length
    yield max(range_start, 0), range_end


class _PieceIndex:
    """Aho-Corasick index over the pieces of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], edit_percent: int, min_item_words: int
    ):
        self._items = []
        postings_by_piece = defaultdict(list)
        for item_id, text in items:
            words = extract_normalized_words(text)
            if len(words) < max(min_item_words, 1):
                continue
            max_edits = len(words) * edit_percent // 100
            bounds = [len(words) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for start, end in pairwise(bounds):
                postings_by_piece[f" {' '.join(words[start:end])} "].append(
                    (len(self._items), end)
                )
            self._items.append((item_id, words, max_edits))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def _alignments(self, words: list[str]) -> dict[int, set[int]]:
        """Map each item with a matching piece to its candidate start offsets, assuming no edits."""
        padded_text = f" {' '.join(words)} "
        starts = defaultdict(set)
        prev_pos = word_offset = 0
        for end_pos, postings in (
            self._automaton.iter(padded_text) if self._items else ()
        ):
            word_offset += padded_text.count(" ", prev_pos, end_pos)
            prev_pos = end_pos
            for item_idx, piece_end in postings:
                starts[item_idx].add(word_offset - piece_end)
        return starts

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        words = extract_normalized_words(text)
        for item_idx, starts in self._alignments(words).items():
            item_id, pattern, max_edits = self._items[item_idx]
            candidates = []
            for low, high in _merged(
                (start - max_edits for start in starts), len(pattern) + 2 * max_edits
            ):
                edits, end = find_closest_match(pattern, words[low:high])
                candidates.append((edits, low + end))
            edits, end = min(candidates)
            if edits <= max_edits:
                yield item_id, edits, len(pattern), end


def _search(
    index: WorkerSingleton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        rows = [
            (*doc_identity, *match)
            for *doc_identity, text in zip(*batch.to_pydict().values())
            for match in index.get().matches(text)
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), _MATCH_SCHEMA)


def _matches(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Scan all documents once per item block, collecting and broadcasting one block at a time."""
    if not 0 <= rules.edit_percent < 100:
        raise ValueError("edit_percent must be at least 0 and under 100")
    items = benchmark.select(
        F.col("item_id").cast("long"), null_to_empty("text")
    ).distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / rules.block_chars)
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    texts = docs.select(*build_identity_columns(), null_to_empty("text"))
    schema = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)

    def scan_for_block(block_id: int) -> DataFrame:
        block_items = [
            tuple(item) for item in items.filter(item_block_id == block_id).collect()
        ]
        index = WorkerSingleton(
            docs.sparkSession,
            _PieceIndex,
            block_items,
            rules.edit_percent,
            rules.min_item_words,
        )
        return stage(texts.mapInArrow(shipped(partial(_search, index)), schema))

    with small_batches(docs.sparkSession):
        return reduce(DataFrame.union, map(scan_for_block, range(num_blocks)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array to each document.

    ``benchmark`` has an integer ``item_id`` and a ``text``. ``leaks`` has one entry per matched item,
    sorted by ``item_id``, with ``edits`` (minimum edit distance), ``item_words`` (item length) and
    ``end_word`` (word offset of the end of the match). Ties resolve to the earliest match.

    Null or empty documents and items never match, and long texts are never truncated. Items are
    deduplicated, duplicate documents get the same result, and either id may be null. An empty
    benchmark flags no documents, and empty input gives empty output. Other columns pass through
    unless overwritten by an output column of the same name.
    """
    leaks = F.sort_array(F.collect_set(F.struct(*_MATCH_FIELDS))).alias("leaks")
    doc_leaks = _matches(docs, benchmark, rules).groupBy(*IDENTITY_COLUMNS).agg(leaks)
    joined = wrap_input_columns(docs, *build_identity_columns()).join(
        stage_lookup_table(doc_leaks, F.size("leaks")), IDENTITY_COLUMNS, "left"
    )
    return restore_input_columns(
        joined, contaminated=F.isnotnull("leaks"), leaks=F.coalesce("leaks", F.array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that :func:`find_leaks` would flag and return the rest unchanged."""
    leak_keys = stage_lookup_table(
        _matches(docs, benchmark, rules).select(*IDENTITY_COLUMNS).distinct()
    )
    return restore_input_columns(
        wrap_input_columns(docs, *build_identity_columns()).join(
            leak_keys, IDENTITY_COLUMNS, "left_anti"
        )
    )
