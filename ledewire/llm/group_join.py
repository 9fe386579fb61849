"""Set similarity join within one task, using grouped prefixes (Bouros, Ge and Mamoulis, 2012).

Under a global token order, two similar sets must share a token in their prefixes. Sets with the
same size and prefix pass or fail every filter together, so they are collapsed into one group. Group
pairs are pruned by prefix, length and positional filters before being expanded into candidate
pairs for verification. Sets already in the same connected component are not compared again.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from ledewire.llm.arrays import lengths_to_offsets, concat_ranges, row_sums


class JaccardThreshold(NamedTuple):
    """A Jaccard threshold as an exact fraction. Its checks accept scalars, arrays and columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> Self:
        """Create a threshold from a float in the range (0, 1]."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` tokens and any similar set."""
        return -(-size * self.numerator // self.denominator)

    def slack(self, size, overlap):
        """Return ``numerator`` times the maximum size of a similar set with this ``overlap``."""
        return overlap * (self.numerator + self.denominator) - self.numerator * size

    def holds(self, size, other_size, overlap):
        """Return whether two sets with ``overlap`` tokens in common meet the threshold."""
        return self.numerator * other_size <= self.slack(size, overlap)


class TokenSet(NamedTuple):
    """A set of ``size`` tokens. ``tokens`` lists, in order, those that may occur in other sets."""

    node: int
    size: int
    tokens: np.ndarray


class _Group(NamedTuple):
    """Sets with equal size and prefix. ``left`` is the suffix length at each prefix position."""

    size: int
    prefix: np.ndarray
    left: np.ndarray
    members: list[int]


class _PrefixIndex:
    """Inverted index of group prefixes, limited to tokens needed to match equal or larger sets."""

    def __init__(
        self, groups: Sequence[_Group], n_indexed: int, threshold: JaccardThreshold
    ):
        self.similarity = threshold
        self.n_groups = len(groups)
        self.group_of_host = np.empty(n_indexed, np.intp)
        for group_id, group in enumerate(groups):
            self.group_of_host[group.members] = group_id
        group_ids = np.repeat(
            np.arange(len(groups)), [len(group.prefix) for group in groups]
        )
        sizes = np.array([group.size for group in groups])[group_ids]
        tokens = np.concatenate([group.prefix for group in groups])
        suffix_lengths = np.concatenate([group.left for group in groups])
        entries = np.stack([tokens, group_ids, sizes, suffix_lengths])[
            :, threshold.holds(sizes, sizes, suffix_lengths)
        ]
        self.tokens, *self.details = entries[:, np.argsort(entries[0])].copy()

    def candidates(self, group: _Group) -> np.ndarray:
        """Return the positions of indexed sets up to ``group.size`` that pass all filters."""
        starts = np.searchsorted(self.tokens, group.prefix)
        match_counts = np.searchsorted(self.tokens, group.prefix, side="right") - starts
        match_indices = concat_ranges(starts, match_counts)
        group_ids, sizes, suffix_lengths = (
            column[match_indices] for column in self.details
        )
        max_overlap = np.minimum(suffix_lengths, np.repeat(group.left, match_counts))
        passes_filters = (sizes <= group.size) & self.similarity.holds(
            sizes, group.size, max_overlap
        )
        is_candidate = np.zeros(self.n_groups, bool)
        is_candidate[group_ids[passes_filters]] = True
        return np.flatnonzero(is_candidate[self.group_of_host])


def find_spanning_edges(
    indexed_sets: Sequence[TokenSet],
    probe_sets: Sequence[TokenSet],
    threshold: JaccardThreshold,
    among_hosts: bool,
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect each probe set to all similar indexed sets of equal or smaller size.

    If ``among_hosts`` is true, the indexed sets (hosts) are also self-joined. Indexed sets with the
    same node are treated as already connected. The edges form a spanning forest, so there are
    fewer edges than sets.
    """
    if not indexed_sets:
        return
    sets = [*indexed_sets, *probe_sets]
    indexed_groups = _group_token_sets(sets, range(len(indexed_sets)), threshold)
    probe_groups = _group_token_sets(
        sets, range(len(indexed_sets), len(sets)), threshold
    )
    index = _PrefixIndex(indexed_groups, len(indexed_sets), threshold)
    components = np.array([token_set.node for token_set in sets])
    for group in indexed_groups * among_hosts + probe_groups:
        candidates = index.candidates(group)
        for member in group.members:
            # Start with small batches: in a cluster of duplicates, one match prunes most others.
            pending, batch_size = candidates, 1
            while len(pending := pending[components[pending] != components[member]]):
                batch, pending, batch_size = (
                    pending[:batch_size],
                    pending[batch_size:],
                    4 * batch_size,
                )
                for match_idx in batch[
                    _verify_candidates(
                        sets[member], [sets[idx] for idx in batch], threshold
                    )
                ]:
                    if components[match_idx] != components[member]:
                        components[components == components[member]] = components[
                            match_idx
                        ]
                        yield sets[member].node, sets[match_idx].node


def _group_token_sets(
    sets: Sequence[TokenSet], indices: range, threshold: JaccardThreshold
) -> list[_Group]:
    members_by_key = defaultdict(list)
    for idx in indices:
        _, size, tokens = sets[idx]
        prefix = tokens[: len(tokens) - threshold.least_shared(size) + 1]
        members_by_key[size, prefix.tobytes()].append(idx)
    groups = []
    for (size, prefix_bytes), members in members_by_key.items():
        prefix = np.frombuffer(prefix_bytes, np.int64)
        suffix_lengths = len(sets[members[0]].tokens) - np.arange(len(prefix))
        groups.append(_Group(size, prefix, suffix_lengths, members))
    return groups


def _verify_candidates(
    probe: TokenSet, candidates: Sequence[TokenSet], threshold: JaccardThreshold
) -> np.ndarray:
    probe_tokens = np.sort(probe.tokens)
    candidate_tokens = np.concatenate([candidate.tokens for candidate in candidates])
    is_shared = (
        probe_tokens.take(np.searchsorted(probe_tokens, candidate_tokens), mode="clip")
        == candidate_tokens
    )
    overlaps = row_sums(
        is_shared,
        lengths_to_offsets([len(candidate.tokens) for candidate in candidates]),
    )
    return threshold.holds(
        np.array([candidate.size for candidate in candidates]), probe.size, overlaps
    )
