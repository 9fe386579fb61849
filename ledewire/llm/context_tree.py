"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions. A node represents one decision, conditioned on the
earlier bits of its byte and the previous ``d`` bytes, for every ``d`` from 0 to the depth. Each node
averages the Krichevsky-Trofimov (KT) estimate of its observed bits with the product of its
children, whose contexts are one byte longer. The estimate depends only on counts, not on bit order,
so the tree can be built from counts aggregated in parallel.

A *gram* is a byte n-gram packed into one integer, with the most recent context byte in the highest
position and the predicted byte in the lowest. Grams that share their two most recent context bytes
form an independent *branch*. Only the two *top levels* above the branches depend on all grams, and
they have a fixed size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledewire.llm.arrays import unpack

BRANCH_DEPTH, MAX_DEPTH = 2, 6
# Marks the end of a text and pads the context before its start. UTF-8 never uses this byte.
BOUNDARY_BYTE = b"\xff"
TOP_LEVEL_NODES = 2**16


class TreeLevel(NamedTuple):
    """Nodes at one depth: keys (context, bit prefix), 0/1 counts and children's log probability."""

    keys: np.ndarray
    counts: np.ndarray
    below: np.ndarray


class TopLevels(NamedTuple):
    """Mixture terms per depth-1 node: ``P(bit) = own[bit] + rest * P_branch(bit)``."""

    own: np.ndarray
    rest: np.ndarray


def text_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and end-of-text marker, along with the offsets of the texts."""
    padded = pc.binary_join_element_wise(
        BOUNDARY_BYTE * depth, texts.cast(pa.binary()), BOUNDARY_BYTE, b""
    )
    stream, offsets = unpack(padded, "u1")
    gram_bytes = np.zeros((len(stream), 8), np.uint8)
    gram_bytes[:, 0] = stream
    for lag in range(1, depth + 1):
        gram_bytes[lag:, depth + 1 - lag] = stream[:-lag]
    is_target = np.ones(len(stream), bool)
    is_target[offsets[:-1, None] + np.arange(depth)] = False
    return gram_bytes.view("<i8").ravel()[is_target], offsets - depth * np.arange(
        len(offsets)
    )


def branch_shift(depth: int) -> int:
    """Return the right shift, in bits, that extracts the branch id from a gram."""
    return 8 * (depth + 1 - BRANCH_DEPTH)


def sum_branches(grams: np.ndarray, counts: np.ndarray, depth: int) -> TreeLevel:
    """Aggregate complete branches into partial sums for the depth-1 nodes."""
    *_, (level_one, _) = _iter_levels(grams, counts, depth)
    return level_one


def build_top_levels(branch_sums: TreeLevel) -> TopLevels:
    """Compute the top two levels' mixture terms from :func:`sum_branches` over all branches."""
    level_one = TreeLevel(
        np.arange(TOP_LEVEL_NODES),
        np.zeros((2, TOP_LEVEL_NODES)),
        np.zeros(TOP_LEVEL_NODES),
    )
    level_one.counts[:, branch_sums.keys], level_one.below[branch_sums.keys] = (
        branch_sums.counts,
        branch_sums.below,
    )
    roots, root_indices = _build_parent_level(level_one)
    root_posterior = _leaf_posterior(roots)[root_indices]
    posterior = _leaf_posterior(level_one)
    root_term = root_posterior * _next_bit_probabilities(roots.counts)[:, root_indices]
    level_one_term = (
        (1 - root_posterior) * posterior * _next_bit_probabilities(level_one.counts)
    )
    return TopLevels(root_term + level_one_term, (1 - root_posterior) * (1 - posterior))


def code_lengths(
    grams: np.ndarray, counts: np.ndarray, depth: int, top_levels: TopLevels
) -> np.ndarray:
    """Return the code length, in bits, of each gram's predicted byte.

    ``grams`` must contain complete branches. Pass unseen grams with a count of 0.
    """
    bits = _unpack_bits(grams)
    *levels, (level_one, level_one_indices) = _iter_levels(grams, counts, depth)
    leaves, leaf_indices = levels[0]
    probability = _next_bit_probabilities(leaves.counts)[bits, leaf_indices]
    for nodes, node_indices in levels[1:]:
        posterior = _leaf_posterior(nodes)[node_indices]
        probability = (
            posterior * _next_bit_probabilities(nodes.counts)[bits, node_indices]
            + (1 - posterior) * probability
        )
    level_one_keys = level_one.keys[level_one_indices]
    probability = (
        top_levels.own[bits, level_one_keys]
        + top_levels.rest[level_one_keys] * probability
    )
    return -np.log2(probability).reshape(-1, 8).sum(axis=1)


def _unpack_bits(grams: np.ndarray) -> np.ndarray:
    return np.unpackbits(grams.astype(np.uint8))


def _iter_levels(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[TreeLevel, np.ndarray]]:
    """Yield each level from the leaves up to depth 1, with the node index of each predicted bit."""
    prefixes = (grams[:, None] & 255 | 256) >> np.arange(8, 0, -1)
    keys, node_indices = np.unique(
        (grams[:, None] & ~255 | prefixes).ravel(), return_inverse=True
    )
    bit_counts = np.bincount(
        2 * node_indices + _unpack_bits(grams), np.repeat(counts, 8), 2 * len(keys)
    )
    bit_counts = bit_counts.reshape(-1, 2).T
    # Use each leaf's own KT estimate as its child term, so that weighting has no effect on it.
    nodes = TreeLevel(keys, bit_counts, _log_kt_estimate(bit_counts))
    yield nodes, node_indices
    for _ in range(depth - 1):
        nodes, parent_indices = _build_parent_level(nodes)
        node_indices = parent_indices[node_indices]
        yield nodes, node_indices


def _build_parent_level(nodes: TreeLevel) -> tuple[TreeLevel, np.ndarray]:
    """Drop the oldest context byte and return the parent level and each node's parent index."""
    keys, parent_indices = np.unique(
        nodes.keys >> 16 << 8 | nodes.keys & 255, return_inverse=True
    )
    weighted_log_probs = np.logaddexp(
        _log_kt_estimate(nodes.counts), nodes.below
    ) - math.log(2)
    counts = np.stack(
        [
            np.bincount(parent_indices, bit_counts, len(keys))
            for bit_counts in nodes.counts
        ]
    )
    return (
        TreeLevel(
            keys, counts, np.bincount(parent_indices, weighted_log_probs, len(keys))
        ),
        parent_indices,
    )


def _leaf_posterior(nodes: TreeLevel) -> np.ndarray:
    """Return the posterior probability that each node is a leaf, i.e. needs no longer context."""
    log_estimate = _log_kt_estimate(nodes.counts)
    return np.exp(log_estimate - np.logaddexp(log_estimate, nodes.below))


def _next_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts.sum(axis=0) + 1)


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a bit sequence with these counts."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=0)
    return log_numerator - _log_gamma(counts.sum(axis=0) + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]
