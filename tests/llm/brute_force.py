"""Pure-Python reference implementations of the corpus algorithms, for small inputs."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import tokenize_lowercase


def find_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in components:
                components[node] = root
                frontier += neighbours[node]
    return components


def shingles(text, size):
    """Return the distinct ``size``-word shingles. A shorter, non-empty text is a single shingle."""
    words = tokenize_lowercase(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def find_duplicate_groups(texts, shingle_size, threshold_pct):
    """Map each document ID to (shingle count, group ID) using exact pairwise Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = find_connected_components(
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    return {
        doc_id: (len(doc_shingles), groups.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    }
