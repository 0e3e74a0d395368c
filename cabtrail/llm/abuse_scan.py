"""Match abuse lexicon terms in texts and weight each match by its context."""

import re
import string
from bisect import bisect
from collections.abc import Collection, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabtrail.llm.fuzzy_lexicon import FuzzyLexicon
from cabtrail.llm.words import TokenizedTexts, split_words

# A single symbol inside a word may stand for a letter, as in "st*pid".
_WORD = re.compile(r"\w+(?:[*@$!]\w+)*")
_PUNCTUATION = string.punctuation.replace("_", "")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_QUOTATION = re.compile(
    r"""(?m)"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“\n]{1,300}“|«[^»\n]{1,300}»"""
    r"""|(?<!\w)['‘][^'’\n]{1,80}['’](?!\w)|^>.*"""
)
# Every quotation begins with one of these characters.
_OPENING_QUOTES = "\"“„«'‘>"
# Context words indicating that a term is reported or discussed, or is directed at the reader.
_REPORTED_SPEECH_WORDS = frozenset(
    "called insult quote quoted said says slur term word wrote nannte sagte wort insulte mot"
    " dijo insulto palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir bist toi vous eres usted".split()
)
_QUOTED_FACTOR = 0.15
_REPORTED_FACTOR = 0.4
_ADDRESSED_FACTOR = 1.5
_REMEMBERED_WORDS = 500_000


def words_of(text: str) -> list[str]:
    """Tokenize a text into lowercase words."""
    lower = text.lower()
    return [lower] if lower.isalnum() else _WORD.findall(lower)


def tokenize_batch(texts: pa.Array) -> TokenizedTexts:
    """Tokenize a batch of non-null texts. Vectorized equivalent of :func:`words_of`.

    Words never contain spaces, so each distinct space-delimited chunk is processed only once. Most
    chunks are a single ASCII word with surrounding punctuation and need no regular expression.
    """
    chunks = split_words(texts)
    trimmed = pc.ascii_lower(pc.ascii_trim(chunks.vocabulary, _PUNCTUATION))
    needs_fallback = pc.invert(pc.ascii_is_alnum(trimmed))
    fallback_chunks = trimmed.filter(needs_fallback).to_numpy(zero_copy_only=False)
    retokenized = pa.array(
        [" ".join(words_of(chunk)) for chunk in fallback_chunks], trimmed.type
    )
    words = split_words(pc.replace_with_mask(trimmed, needs_fallback, retokenized))
    ids = pa.ListArray.from_arrays(words.offsets, words.ids).take(chunks.ids)
    return TokenizedTexts(
        words.vocabulary,
        ids.flatten().to_numpy(),
        ids.offsets.to_numpy()[chunks.offsets],
    )


def _find_quote_boundaries(text: str) -> list[int]:
    """Return the word offsets at which each quotation starts and ends."""
    if not any(quote in text for quote in _OPENING_QUOTES):
        return []
    lower = text.lower()
    offsets = [
        offset for match in _QUOTATION.finditer(lower) for offset in match.span()
    ]
    return list(
        accumulate(len(_WORD.findall(lower, *span)) for span in pairwise([0, *offsets]))
    )


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed when matching a term.

    Short terms must match exactly, since a single edit turns them into ordinary words.
    """
    return min(len(term) // 5, 2)


class Hit(NamedTuple):
    """A word that matches a lexicon term, with its zero-based position and abuse weight."""

    position: int
    word: str
    term: str
    edits: int
    quoted: bool
    weight: float


class AbuseScanner:
    """Scans texts for ``terms``, which maps each term to its exact and fuzzy match weights.

    Words in ``allowlist`` are harmless lookalikes and are excluded from fuzzy matching.
    """

    def __init__(
        self,
        terms: Mapping[str, tuple[float, float]],
        allowlist: Collection[str],
        window: int,
    ):
        self._terms = terms
        self._innocent = frozenset(allowlist)
        self._window = window
        self._lexicon = FuzzyLexicon({term: max_edit_distance(term) for term in terms})
        self._seen: set[str] = set()
        self._matches: dict[str, tuple[int, str]] = {}

    def match(self, word: str) -> tuple[int, str] | None:
        """Return the edit distance and matching term for a word, or None if there is no match.

        Leetspeak substitutions and runs of three or more of a character do not count as edits.
        """
        if word in self._terms:
            return 0, word
        if word in self._innocent:
            return None
        normalized = (
            word
            if word.isalpha() or word.isdigit()
            else word.translate(_LEETSPEAK_TABLE)
        )
        best_match = self._lexicon.closest(normalized)
        if best_match is None and _REPEATED_CHARS.search(normalized):
            return self._lexicon.closest(_REPEATED_CHARS.sub(r"\1", normalized))
        return best_match

    def _matches_among(self, words: set[str]) -> set[str]:
        if len(self._seen) + len(words) > _REMEMBERED_WORDS:
            self._seen &= words
            self._matches = {
                word: self._matches[word] for word in self._matches.keys() & words
            }
        for word in words - self._seen:
            self._seen.add(word)
            if best_match := self.match(word):
                self._matches[word] = best_match
        return self._matches.keys() & words

    def _context_factor(self, words: np.ndarray, position: int, quoted: bool) -> float:
        context = words[max(position - self._window, 0) : position + self._window + 1]
        factor = 1.0 if _REPORTED_SPEECH_WORDS.isdisjoint(context) else _REPORTED_FACTOR
        if quoted:
            return factor * _QUOTED_FACTOR
        return (
            factor
            if _SECOND_PERSON_WORDS.isdisjoint(context)
            else factor * _ADDRESSED_FACTOR
        )

    def _weighed(self, text: str, words: np.ndarray, positions: list[int]) -> list[Hit]:
        quote_boundaries = _find_quote_boundaries(text)
        hits = []
        for position in positions:
            word = words[position]
            edits, term = self._matches[word]
            quoted = bisect(quote_boundaries, position) % 2 == 1
            weight = self._terms[term][word != term]
            weight *= self._context_factor(words, position, quoted)
            hits.append(Hit(position, word, term, edits, quoted, weight))
        return hits

    def hits(self, texts: pa.Array) -> list[list[Hit]]:
        """Return all term matches for each text. Texts must be non-null."""
        words = tokenize_batch(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        matched_words = self._matches_among(set(vocabulary))
        is_match = np.array([word in matched_words for word in vocabulary], bool)
        results = []
        for text, (start, end) in zip(texts, pairwise(words.offsets.tolist())):
            ids = words.ids[start:end]
            indices = np.flatnonzero(is_match[ids]).tolist()
            results.append(
                self._weighed(text.as_py(), vocabulary[ids], indices) if indices else []
            )
        return results
