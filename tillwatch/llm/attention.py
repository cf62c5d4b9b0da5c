"""A small causal self-attention language model in numpy, with manual backpropagation.

One attention head and one feed-forward layer, each with a residual connection, map a window of
symbols to a hidden state per position. A hierarchical softmax predicts the next symbol's group and
then its index in that group (Goodman, 2001), at the square root of the cost of a flat softmax. The
last group holds all rare symbols in a tree with one leaf per symbol, and the hidden state predicts
the branch at each internal node (a "fork"). Every symbol also has its own input embedding.

Windows overlap. The first positions of a window are context only and the rest are predicted, so
each token is predicted exactly once and always has at least the overlap as context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

from tillwatch.llm import arrays

# Logits up to this magnitude can be exponentiated directly, which avoids computing the maximum.
_MAX_SAFE_LOGIT = 40
# If the sum of exponentials is within this range, clipping the logits had a negligible effect.
_SAFE_EXP_SUM_RANGE = math.exp(-_MAX_SAFE_LOGIT / 2), math.exp(_MAX_SAFE_LOGIT - 1)

# Start with distinct embeddings, near-uniform attention and output independent of the hidden state.
_INITIAL_SCALES = {
    "symbol": 2,
    "position": 2,
    "query": 0.3,
    "group": 0,
    "member": 0,
    "branch": 0,
}


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. The defaults are small enough to train on a full corpus without GPUs."""

    width: int = 8
    hidden: int = 8
    # Window length. Predictions are made at the last ``stride`` positions.
    context: int = 16
    stride: int = 12
    # Branching factor: the number of groups, members per group and children per internal node.
    branches: int = 16
    # Vocabulary size, if larger than ``branches**2``.
    vocabulary: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("the stride must be from 1 to the context")

    @property
    def symbols(self) -> int:
        return max(self.vocabulary, self.branches**2)

    @property
    def common(self) -> int:
        """The number of common symbols. IDs below this value are outside the last group."""
        return self.branches * (self.branches - 1)

    @property
    def forks(self) -> int:
        """The number of internal nodes in the last group. They precede its leaves in heap order.

        The first nodes are the group's members, and node n's children start at (n + 1) * branches.
        """
        return math.ceil((self.symbols - self.branches**2) / (self.branches - 1))

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return weight shapes. With one head, query/key and value/output are each one matrix."""
        width, branches = self.width, self.branches
        return {
            "position": (self.context, width),
            "query": (width, width),
            "value": (width, width),
            "widen": (width, self.hidden),
            "narrow": (self.hidden, width),
            "group": (branches, width),
            "group_bias": (branches, 1),
            "gate": (branches, width),
            "member": (branches, width),
            "member_bias": (branches, branches),
            "branch": (branches, width),
            # Lookup tables come last. Each "fork" row holds a node's gate followed by its biases.
            "symbol": (self.symbols, width),
            "fork": (self.forks, width + branches),
        }

    def unpack(self, parameters: np.ndarray) -> dict[str, np.ndarray]:
        """Return the weight matrices as views into the flat parameter array."""
        matrices, end = {}, 0
        for name, shape in self.shapes().items():
            start, end = end, end + math.prod(shape)
            matrices[name] = parameters[start:end].reshape(shape)
        return matrices

    def initial_parameters(
        self, symbol_counts: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return random weights, with biases set so the model starts as a unigram model."""
        size = sum(math.prod(shape) for shape in self.shapes().values())
        parameters = (
            np.random.default_rng(seed).normal(0, self.width**-0.5, size).astype("f4")
        )
        weights = self.unpack(parameters)
        node_counts = np.zeros((self.forks + 1, self.branches))
        node_counts.ravel()[self.forks :][: self.symbols - self.common] = symbol_counts[
            self.common :
        ]
        for node in reversed(range(self.forks)):
            node_counts.ravel()[node] = node_counts[node + 1].sum()
        branch_probs = node_counts[1:] / node_counts[1:].sum(axis=1, keepdims=True)
        weights["fork"][:, self.width :] = np.log(
            np.where(branch_probs > 0, branch_probs, 1)
        )
        counts = np.append(symbol_counts[: self.common], node_counts[0]).reshape(
            self.branches, -1
        )
        weights["group_bias"][:, 0] = np.log(counts.sum(axis=1) / counts.sum())
        weights["member_bias"][:] = np.log(counts.T / counts.sum(axis=1))
        for name, scale in _INITIAL_SCALES.items():
            weights[name] *= scale
        weights["gate"] += 1
        weights["fork"][:, : self.width] += 1
        return parameters


class ContextWindows:
    """Sliding windows over a batch of documents. Windows never cross document boundaries."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, pad_id: int, arch: Architecture
    ):
        self.shape, lengths = arch, np.diff(offsets)
        left_pad = arch.context - arch.stride + 1
        window_counts = (lengths + arch.stride - 1) // arch.stride
        padded = np.insert(symbols, np.repeat(offsets[:-1], left_pad), pad_id)
        self._stream = np.append(
            padded, np.full(arch.context + 1, pad_id, symbols.dtype)
        )
        relative_starts = (
            arrays.concat_ranges(np.zeros_like(window_counts), window_counts)
            * arch.stride
        )
        self._starts = (
            np.repeat(
                offsets[:-1] + left_pad * np.arange(len(window_counts)), window_counts
            )
            + relative_starts
        )
        self._left = np.repeat(lengths, window_counts) - relative_starts
        # Offset of each document's first window.
        self.offsets = arrays.lengths_to_offsets(window_counts)

    def __len__(self) -> int:
        return len(self._starts)

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows, each with its next symbol, and a mask of in-document targets."""
        all_windows = np.lib.stride_tricks.sliding_window_view(
            self._stream, self.shape.context + 1
        )
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            target_mask = np.arange(self.shape.stride) < self._left[indices, None]
            yield all_windows[self._starts[indices]], target_mask


class Network:
    def __init__(self, arch: Architecture, parameters: np.ndarray):
        self.shape = arch
        self.parameters = parameters
        self.weights = arch.unpack(parameters)

    def run(self, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(self, windows)


class ForwardPass:
    """One forward pass over a batch of windows, with activations cached for the backward pass.

    Vectors and distributions are stored as columns, one per prediction, because numpy is much
    faster on a few long rows than on many short ones. Only the keys are stored as rows, so that no
    small matmul has a transposed right operand, for which BLAS has no fast kernel.
    """

    def __init__(self, network: Network, windows: np.ndarray):
        self.network = network
        arch = network.shape
        weights = network.weights
        self.inputs = windows[:, :-1].astype(np.intp)
        next_symbols = windows[:, -arch.stride :].astype(np.intp).ravel()
        targets, self.forking, nodes = _hierarchical_softmax_paths(next_symbols, arch)
        group = targets // arch.branches
        num_targets = len(targets)
        # Indices of each prediction's target group and member in the flattened distributions.
        self.true_group = group * num_targets + np.arange(num_targets)
        self.true_member = (targets - group * arch.branches) * num_targets + np.arange(
            num_targets
        )
        self.in_group = np.zeros((arch.branches, num_targets), network.parameters.dtype)
        self.in_group.ravel()[self.true_group] = 1

        self.keys = weights["symbol"].take(self.inputs, axis=0)
        self.keys += weights["position"]
        self.own = _rows(self.keys[:, -arch.stride :]).T.copy()
        self.queries = weights["query"].T @ self.own
        mask = _causal_mask(arch.context, arch.stride, len(windows))
        self.attention = _softmax(self._match(self.queries), mask)
        self.gathered = self._gather(self.attention)
        self.mixed = _add_in_place(weights["value"].T @ self.gathered, self.own)
        self.wide = weights["widen"].T @ self.mixed
        self.is_active = (self.wide > 0).astype(self.wide.dtype)
        self.wide *= self.is_active
        self.state = _add_in_place(weights["narrow"].T @ self.wide, self.mixed)

        self.gate = weights["gate"].T @ self.in_group
        self.gated = self.state * self.gate
        self.groups = _softmax(
            _add_in_place(weights["group"] @ self.state, weights["group_bias"])
        )
        member_bias = weights["member_bias"] @ self.in_group
        self.members = _softmax(
            _add_in_place(weights["member"] @ self.gated, member_bias)
        )

        self.forks, branch = np.divmod(nodes - arch.branches, arch.branches)
        self.true_branch = branch * len(nodes) + np.arange(len(nodes))
        fork_weights = weights["fork"].take(self.forks, axis=0).T.copy()
        self.fork_gate = fork_weights[: arch.width]
        fork_bias = fork_weights[arch.width :]
        self.fork_state = self.state.take(self.forking, axis=1)
        logits = _add_in_place(
            weights["branch"] @ (self.fork_state * self.fork_gate), fork_bias
        )
        # The last internal node may have fewer children than the others.
        branch_limit = arch.forks + arch.symbols - arch.common - (nodes - branch)
        self.branches = _softmax(
            logits, np.arange(arch.branches)[:, None] < branch_limit
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of the next symbol per window and predicted position."""
        group_probs = self.groups.take(self.true_group)
        member_probs = self.members.take(self.true_member)
        log_probs = np.log(group_probs) + np.log(member_probs)
        np.add.at(log_probs, self.forking, np.log(self.branches.take(self.true_branch)))
        return log_probs.reshape(len(self.inputs), -1)

    def places(self) -> np.ndarray:
        """Return the parameter indices for this pass, skipping unused rare symbols and forks."""
        weights = self.network.weights
        start = len(self.network.parameters) - sum(
            weights[name].size for name in self._used_rows
        )
        indices = [np.arange(start)]
        for name, rows in self._used_rows.items():
            width = weights[name].shape[1]
            indices.append((start + rows[:, None] * width + np.arange(width)).ravel())
            start += weights[name].size
        return np.concatenate(indices)

    def gradient(self, target_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over ``target_mask``.

        It is given at ``places()`` and is 0 elsewhere. Overwrites activations, consuming the pass.
        """
        arch = self.network.shape
        weights = self.network.weights
        grads = {
            name: np.empty_like(weights[name])
            for name in weights
            if name not in self._used_rows
        }

        d_groups = self.groups
        d_members = self.members
        pad_indices = np.flatnonzero(~target_mask)
        for d_logits, target_indices in (d_groups, self.true_group), (
            d_members,
            self.true_member,
        ):
            d_logits.ravel()[target_indices] -= 1
            d_logits[:, pad_indices] = 0
        grads["group"][:] = d_groups @ self.state.T
        grads["group_bias"][:, 0] = d_groups.sum(axis=1)
        grads["member"][:] = d_members @ self.gated.T
        grads["member_bias"][:] = d_members @ self.in_group.T
        d_gated = weights["member"].T @ d_members
        grads["gate"][:] = self.in_group @ (d_gated * self.state).T
        d_gated *= self.gate
        d_state = _add_in_place(weights["group"].T @ d_groups, d_gated)

        d_branches = self.branches
        d_branches.ravel()[self.true_branch] -= 1
        d_branches *= target_mask.take(self.forking)
        grads["branch"][:] = d_branches @ (self.fork_state * self.fork_gate).T
        d_gated = weights["branch"].T @ d_branches
        d_forks = np.concatenate([d_gated * self.fork_state, d_branches])
        flat_indices = np.arange(arch.width)[:, None] * d_state.shape[1] + self.forking
        np.add.at(
            d_state.ravel(), flat_indices.ravel(), (d_gated * self.fork_gate).ravel()
        )

        grads["narrow"][:] = self.wide @ d_state.T
        d_wide = weights["narrow"] @ d_state
        d_wide *= self.is_active
        grads["widen"][:] = self.mixed @ d_wide.T
        d_mixed = _add_in_place(weights["widen"] @ d_wide, d_state)

        grads["value"][:] = self.gathered @ d_mixed.T
        d_gathered = weights["value"] @ d_mixed
        d_scores = self._match(d_gathered)
        d_scores -= np.einsum("dp,dp->p", d_gathered, self.gathered)
        d_scores *= self.attention
        d_queries = self._gather(d_scores)
        grads["query"][:] = self.own @ d_queries.T
        d_keys = self._by_window(self.attention) @ self._as_rows(d_gathered)
        d_keys += self._by_window(d_scores) @ self._as_rows(self.queries)
        d_keys[:, -arch.stride :] += self._as_rows(
            _add_in_place(weights["query"] @ d_queries, d_mixed)
        )

        grads["position"][:] = d_keys.sum(axis=0)
        grads["symbol"] = self._sum_by_row(
            "symbol", self.inputs.ravel(), _rows(d_keys).T
        )
        grads["fork"] = self._sum_by_row("fork", self.forks, d_forks)
        return np.concatenate([grads[name].ravel() for name in weights])

    @cached_property
    def _used_rows(self) -> dict[str, np.ndarray]:
        arch = self.network.shape
        symbol_mask = np.zeros(arch.symbols, bool)
        fork_mask = np.zeros(arch.forks, bool)
        symbol_mask[: arch.branches**2] = symbol_mask[self.inputs] = fork_mask[
            self.forks
        ] = True
        return {
            "symbol": np.flatnonzero(symbol_mask),
            "fork": np.flatnonzero(fork_mask),
        }

    def _sum_by_row(
        self, table: str, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Scatter-add column vectors by row index, returning one sum per used row of the table."""
        used_rows = self._used_rows[table]
        row_to_index = np.empty(len(self.network.weights[table]), np.intp)
        row_to_index[used_rows] = np.arange(len(used_rows))
        sums = np.zeros((len(columns), len(used_rows)), columns.dtype)
        indices = row_to_index.take(rows)
        for component, updates in zip(sums, columns):
            np.add.at(component, indices, updates)
        return sums.T

    def _match(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each prediction's vector with every key in its window."""
        return self._per_window(self.keys, vectors)

    def _gather(self, key_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the keys in each prediction's window."""
        return self._per_window(self.keys.mT, key_weights)

    def _per_window(self, matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Multiply each window's matrix by the column vectors of its predictions."""
        products = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
        np.matmul(matrices, self._by_window(columns), out=self._by_window(products))
        return products

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view with axes (window, component, prediction)."""
        return columns.reshape(len(columns), len(self.inputs), -1).swapaxes(0, 1)

    def _as_rows(self, columns: np.ndarray) -> np.ndarray:
        """Copy to axes (window, prediction, component). BLAS transposes faster than numpy."""
        rows = columns.T @ np.eye(len(columns), dtype=columns.dtype)
        return rows.reshape(len(self.inputs), -1, len(columns))


def _hierarchical_softmax_paths(
    symbols: np.ndarray, arch: Architecture
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's group slot, plus the input index and child node of each branch taken."""
    slots = symbols.copy()
    rare_indices = np.flatnonzero(symbols >= arch.common)
    nodes = symbols[rare_indices] - arch.common + arch.forks
    input_indices = [rare_indices[:0]]
    child_nodes = [nodes[:0]]
    while len(rare_indices):
        slots[rare_indices] = arch.common + nodes
        has_parent = nodes >= arch.branches
        rare_indices = rare_indices[has_parent]
        nodes = nodes[has_parent]
        input_indices.append(rare_indices)
        child_nodes.append(nodes)
        nodes = nodes // arch.branches - 1
    return slots, np.concatenate(input_indices), np.concatenate(child_nodes)


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _add_in_place(target: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add ``other`` to ``target`` in place and return ``target``."""
    return np.add(target, other, out=target)


@lru_cache(maxsize=4)
def _causal_mask(context: int, stride: int, windows: int) -> np.ndarray:
    """Return a (key, prediction) mask that is 1 for keys at or before the query position."""
    return np.tile(np.tri(context, dtype=np.float32)[-stride:].T, windows)


def _softmax(logits: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
    """Apply softmax to each column. Entries where ``mask`` is 0 get exactly zero probability."""
    exps = _masked_exp(logits, mask)
    totals = exps.sum(axis=0)
    if len(
        unstable_cols := np.flatnonzero(totals != totals.clip(*_SAFE_EXP_SUM_RANGE))
    ):
        col_logits = logits[:, unstable_cols]
        col_mask = None if mask is None else mask[:, unstable_cols]
        max_logits = col_logits.max(
            axis=0, initial=-np.inf, where=col_mask is None or col_mask > 0
        )
        exps[:, unstable_cols] = shifted_exps = _masked_exp(
            col_logits - max_logits, col_mask
        )
        totals[unstable_cols] = shifted_exps.sum(axis=0)
    exps *= 1 / totals
    return exps


def _masked_exp(logits: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
    exps = logits.clip(-_MAX_SAFE_LOGIT, _MAX_SAFE_LOGIT)
    np.exp(exps, out=exps)
    if mask is not None:
        exps *= mask
    return exps
