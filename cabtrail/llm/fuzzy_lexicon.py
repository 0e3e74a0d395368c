"""Fuzzy lexicon lookup using Levenshtein automata.

The Levenshtein automata of all terms are intersected with the lexicon's trie, so common prefixes
are processed once. Each state of the product automaton is the set of trie nodes reachable from the
input so far, each with its minimum edit distance. States are built lazily and cached, so matching
costs one dictionary lookup per character, and most words are rejected after a few characters.

Allowing all edits near the trie's root would keep most of the lexicon active and cause state
explosion. However, any match has at most half of its edits in one half of the term. Words are
therefore scanned in both directions, each time with a tighter edit limit on the leading half.
"""

from collections.abc import Mapping

_MAX_STATES = 100_000


class _State:
    __slots__ = ("active", "match", "moves")

    def __init__(self, active: tuple, match: tuple[int, str] | None):
        self.active = active
        self.match = match
        self.moves = {}


class _Automaton:
    """Single-direction matcher that applies a tighter edit limit to the leading half of a term."""

    def __init__(self, max_edits_by_term: Mapping[str, int], backwards: bool):
        self._budgets = max_edits_by_term
        self._step = -1 if backwards else 1
        self._children: list[dict[str, int]] = [{}]
        self._term_at: dict[int, str] = {}
        # Maximum edits allowed at each node by any term in its subtree.
        self._reach = [0]
        for term, max_edits in max_edits_by_term.items():
            # A word that exceeds the limits of both halves also exceeds max_edits.
            if backwards:
                prefix_len = (len(term) + 1) // 2
                prefix_limit = (max_edits - 1) // 2
            else:
                prefix_len = len(term) // 2
                prefix_limit = max_edits // 2
            node = 0
            for depth, char in enumerate(term[:: self._step]):
                self._reach[node] = max(
                    self._reach[node], prefix_limit if depth < prefix_len else max_edits
                )
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
            self._reach[node] = max(self._reach[node], max_edits)
            self._term_at[node] = term
        self._forget()

    def _forget(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state([(0, 0)])

    def _state(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                if edits < self._reach[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        # Parallel tuples of nodes and edit counts use far less memory than one pair per node.
        active = tuple(zip(*sorted(min_edits.items())))
        if active not in self._states:
            candidates = (
                (min_edits[node], self._term_at[node])
                for node in min_edits
                if node in self._term_at
            )
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._budgets[term]
            ]
            self._states[active] = _State(active, min(matches, default=None))
        return self._states[active]

    def _move(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in zip(*state.active):
            children = self._children[node]
            if edits < self._reach[node]:
                frontier += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if char in children:
                frontier.append((children[char], edits))
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def closest(self, word: str) -> tuple[int, str] | None:
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for char in word[:: self._step]:
            state = state.moves.get(char) or self._move(state, char)
            if not state.active:
                return None
        return state.match


class FuzzyLexicon:
    """Lexicon with a maximum Levenshtein distance for each term."""

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self._forwards = _Automaton(max_edits_by_term, backwards=False)
        self._backwards = _Automaton(max_edits_by_term, backwards=True)

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return the closest ``(distance, term)`` within its edit limit. Ties break lexically."""
        forward = self._forwards.closest(word)
        backward = self._backwards.closest(word)
        return min(forward, backward) if forward and backward else forward or backward
