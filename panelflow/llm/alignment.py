"""Chain exact matches (anchors) between two texts and compute word-level alignments."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise, product, starmap
from operator import add
from typing import NamedTuple

# Penalty for each word a chain skips in either text; a matched word scores 1.
_GAP_COST = 0.25
_MAX_EDITS_WITHOUT_GAIN = 3
# Edit cost for lenient extension, which continues while at least every other word matches.
_RAGGED_COST = 1.999
# Extensions can be capped because a longer matching span has its own anchors.
_MAX_EXTENSION_WORDS = 256
_NO_CHAIN = (float("-inf"), -1)


class Anchor(NamedTuple):
    """An exact match of `length` words at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def stop(self) -> int:
        return self.start + self.length

    @property
    def source_stop(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """An aligned word span ``[start, stop)`` and its number of edits relative to the source."""

    start: int
    stop: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries. Entries can only increase."""

    def __init__(self, size: int):
        self.nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, position: int, entry: tuple) -> None:
        node = position + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], entry)
            node += node & -node

    def best_before(self, position: int) -> tuple:
        best = _NO_CHAIN
        while position:
            best = max(best, self.nodes[position])
            position &= position - 1
        return best


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor of the best chain ending at each anchor.

    Anchors must be sorted in ascending order. A predecessor ends before the anchor starts in both
    texts; -1 means none. The gap cost splits into a term for the predecessor's end and a term for
    the anchor's start, so a sweep over the text finds the best predecessor as a prefix maximum over
    the source, in O(n log n) (Abouelhoda and Ohlebusch, 2005).
    """
    source_stops = sorted(anchor.source_stop for anchor in anchors)
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].stop)
    tree = _MaxFenwickTree(len(anchors))
    scores = []
    predecessors = []
    for anchor in anchors:
        while anchors[pending[-1]].stop <= anchor.start:
            index = pending.pop()
            candidate = anchors[index]
            priority = scores[index] + _GAP_COST * (
                candidate.stop + candidate.source_stop
            )
            tree.offer(
                bisect_left(source_stops, candidate.source_stop), (priority, index)
            )
        priority, index = tree.best_before(
            bisect_right(source_stops, anchor.source_start)
        )
        gain = priority - _GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition anchors, sorted in ascending order, into chains. Yield the best chain first."""
    scores, predecessors = score_chains(anchors)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(first: Sequence, second: Sequence) -> int:
    for edits, wavefront in enumerate(_wavefronts(first, second)):
        if wavefront.get(len(second) - len(first)) == len(first):
            return edits


def find_best_extension(
    first: Sequence, second: Sequence, edit_cost: float
) -> tuple[int, int]:
    """Return (length, edits) for the prefix of `first` that best aligns with a prefix of `second`.

    Each word scores 1 and each edit costs `edit_cost`. The search stops after a few edits without
    an improvement.
    """
    best_length, best_edits = 0, 0
    for edits, wavefront in enumerate(_wavefronts(first, second)):
        if (length := max(wavefront.values())) - best_length > edit_cost * (
            edits - best_edits
        ):
            best_length, best_edits = length, edits
        if edits - best_edits >= _MAX_EDITS_WITHOUT_GAIN or best_length == len(first):
            return best_length, best_edits


def max_allowed_edits(length: int, min_identity: float) -> int:
    return int(length / _edit_cost(min_identity))


def max_insertions(source_length: int, min_identity: float) -> int:
    """Return the maximum number of words by which an extension can exceed the source length."""
    if min_identity <= 0:
        return _MAX_EXTENSION_WORDS
    return min(
        int(source_length / min_identity) + 1 - source_length, _MAX_EXTENSION_WORDS
    )


def _edit_cost(min_identity: float) -> float:
    """Return the words required per edit, reduced slightly so rounding cannot reject exact ties."""
    return 1 / (1 - min_identity + 1e-12)


def align(
    chain: Sequence[Anchor],
    text: list,
    source: list,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends, yielding alignments that satisfy `min_identity`.

    The chain is split at any gap that exceeds `max_gap` words or needs too many edits. Ends are
    extended while the score improves. An alignment that can reach `min_words` also uses lenient
    extensions, or falls back to the extensions needed to reach that length.
    """
    edit_cost = _edit_cost(min_identity)
    max_edits = min(max_allowed_edits(2 * min_words, min_identity), max_gap)

    def extend_alignment(first: Anchor, last: Anchor, edits: int) -> Alignment:
        before = _reversed_words_before(text, first.start), _reversed_words_before(
            source, first.source_start
        )
        after = _words_after(text, last.stop), _words_after(source, last.source_stop)

        def apply_extensions(
            left: tuple[int, int], right: tuple[int, int]
        ) -> Alignment:
            (left_length, left_edits), (right_length, right_edits) = left, right
            total_edits = left_edits + edits + right_edits
            return Alignment(
                first.start - left_length, last.stop + right_length, total_edits
            )

        def score(alignment: Alignment) -> float:
            return alignment.stop - alignment.start - edit_cost * alignment.edits

        strict_extensions = [
            find_best_extension(*side, edit_cost) for side in (before, after)
        ]
        words_needed = min_words - (last.stop - first.start)

        def find_valid_alignments(
            left_extensions: list, right_extensions: list
        ) -> list[Alignment]:
            eligible_pairs = (
                pair
                for pair in product(left_extensions, right_extensions)
                if pair[0][0] + pair[1][0] >= words_needed
            )
            return [
                alignment
                for alignment in starmap(apply_extensions, eligible_pairs)
                if score(alignment) >= 0
            ]

        def compute_bounds() -> tuple[list[int], list[int]]:
            return _extension_bounds(*before, max_edits), _extension_bounds(
                *after, max_edits
            )

        bounds = None
        if strict_extensions[0][0] + strict_extensions[1][0] < words_needed:
            left_bounds, right_bounds = bounds = compute_bounds()
            if max(map(add, left_bounds, reversed(right_bounds))) < words_needed:
                return apply_extensions(*strict_extensions)
        lenient_extensions = [
            find_best_extension(*side, _RAGGED_COST) for side in (before, after)
        ]
        if candidates := find_valid_alignments(
            *zip(strict_extensions, lenient_extensions, strict=True)
        ):
            return max(
                candidates, key=lambda alignment: alignment.stop - alignment.start
            )
        base_score = score(apply_extensions((0, 0), (0, 0)))
        left_bounds, right_bounds = _max_extension_edits(
            *(bounds or compute_bounds()), words_needed, base_score, edit_cost
        )
        candidates = find_valid_alignments(
            _find_extension_ends(*before, left_bounds),
            _find_extension_ends(*after, right_bounds),
        )
        return max(candidates, key=score, default=apply_extensions(*strict_extensions))

    first, edits = chain[0], 0
    for left, right in pairwise(chain):
        gaps = (
            text[left.stop : right.start],
            source[left.source_stop : right.source_start],
        )
        gap_edits = (
            edit_distance(*gaps) if max(map(len, gaps)) <= max_gap else float("inf")
        )
        if (edits + gap_edits) * edit_cost <= right.stop - first.start:
            edits += gap_edits
        else:
            yield extend_alignment(first, left, edits)
            first, edits = right, 0
    yield extend_alignment(first, chain[-1], edits)


def _extension_bounds(first: list, second: list, max_edits: int) -> list[int]:
    """Return an upper bound on the extension length for each edit count from 0 to `max_edits`.

    Each word of `first` that is missing from `second` requires an edit.
    """
    second_words = set(second)
    unmatched_positions = (
        position for position, word in enumerate(first) if word not in second_words
    )
    bounds = list(islice(unmatched_positions, max_edits + 1))
    return bounds + [len(first)] * (max_edits + 1 - len(bounds))


def _max_extension_edits(
    left_bounds: list[int],
    right_bounds: list[int],
    words_needed: int,
    base_score: float,
    edit_cost: float,
) -> tuple[int, int]:
    """Return the maximum edits per side for which `_extension_bounds` allows a valid alignment."""
    max_left_edits = max_right_edits = 0
    for (left_edits, left_length), (right_edits, right_length) in product(
        enumerate(left_bounds), enumerate(right_bounds)
    ):
        length = left_length + right_length
        # Allow one word of tolerance so rounding cannot reject exact ties.
        if length >= words_needed and base_score + length + 1 >= edit_cost * (
            left_edits + right_edits
        ):
            max_left_edits = left_edits
            max_right_edits = max(max_right_edits, right_edits)
    return max_left_edits, max_right_edits


def _find_extension_ends(
    first: list, second: list, max_edits: int
) -> list[tuple[int, int]]:
    """Return (length, minimum edits) for prefixes of `first` that align with a prefix of `second`.

    An extension must end on a matching word. With more than one edit, it also needs another match
    within the previous two words, because an isolated match may be coincidental.
    """
    edits_by_length = {0: 0}
    for edits, wavefront in enumerate(
        islice(_wavefronts(first, second), max_edits + 1)
    ):
        for diagonal, first_stop in wavefront.items():
            second_stop = first_stop + diagonal
            if (
                min(first_stop, second_stop) > 0
                and first[first_stop - 1] == second[second_stop - 1]
            ):
                preceding_words = set(first[max(first_stop - 3, 0) : first_stop - 1])
                if edits <= 1 or not preceding_words.isdisjoint(
                    second[max(second_stop - 3, 0) : second_stop - 1]
                ):
                    edits_by_length.setdefault(first_stop, edits)
    return list(edits_by_length.items())


def _reversed_words_before(words: list, position: int) -> list:
    return words[max(position - _MAX_EXTENSION_WORDS, 0) : position][::-1]


def _words_after(words: list, position: int) -> list:
    return words[position : position + _MAX_EXTENSION_WORDS]


def _wavefronts(first: Sequence, second: Sequence) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in `first` for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: -1}
    first_length = len(first)
    second_length = len(second)
    for edits in count():
        get_previous, wavefront = wavefront.get, {}
        min_diagonal = max(-edits, -first_length)
        lower = get_previous(min_diagonal - 1, -2)
        current = get_previous(min_diagonal, -2)
        for diagonal in range(min_diagonal, min(edits, second_length) + 1):
            upper = get_previous(diagonal + 1, -2)
            offset = max(current + 1, upper + 1, lower)
            limit = min(first_length, second_length - diagonal)
            while offset < limit and first[offset] == second[offset + diagonal]:
                offset += 1
            wavefront[diagonal], lower, current = (
                offset if offset < limit else limit,
                current,
                upper,
            )
        yield wavefront
