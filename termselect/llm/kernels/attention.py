"""A small causal self-attention language model over token ids, with manual backpropagation.

A single attention head with a learned relative position bias and a residual connection feeds a
hierarchical softmax whose bias depends on the previous token. Texts are split into blocks. Each
window covers one block plus the end of the previous block, so windows overlap, but each token is
predicted only once, in the window of its own block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from termselect.llm.kernels import ragged
from termselect.llm.kernels.pair_bias import BigramBias
from termselect.llm.kernels.token_tree import TokenTree

_TOKENS_PER_STEP = 8192
_TOKENS_SCORED_AT_ONCE = 2**18
_TARGETS_PER_BUNDLE = 16
_BRANCHES_AT_ONCE = 2**17
_BLOCKS_PER_RUN = 8
_LEARNING_RATE = 0.3
_MAX_LOGIT = 30


@dataclass(frozen=True)
class Shape:
    """Model size hyperparameters. The cost per token grows with ``dimensions`` and ``window``.

    Attributes:
        dimensions: Embedding size. Must be even.
        window: Number of tokens in an attention window.
        stride: Tokens predicted per window, at least half of ``window``. The rest are context only.
    """

    dimensions: int = 8
    window: int = 24
    stride: int = 16

    def __post_init__(self):
        if self.dimensions % 2 or not 0 < self.stride <= self.window <= 2 * self.stride:
            raise ValueError(
                "dimensions must be even, and the stride half to all of the window"
            )


class TokenBlocks(NamedTuple):
    """Blocks of ``inputs`` and next-token ``targets`` (-1 padded). ``begins`` flags text starts."""

    inputs: np.ndarray
    targets: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, offsets: np.ndarray, block_size: int, end_token: int
    ) -> TokenBlocks:
        """Split texts into blocks. The end token is each text's first input and last target."""
        counts = np.diff(offsets)
        starts = ragged.bounds_of(counts // block_size + 1) * block_size
        ends = starts[:-1] + counts
        is_text = np.ones(starts[-1], bool)
        tokens = np.full(starts[-1], end_token, np.int32)
        padding_indices = ragged.concat_ranges(ends, starts[1:] - ends)
        is_text[padding_indices] = False
        tokens[is_text] = ids
        inputs = np.roll(tokens, 1)
        tokens[padding_indices], tokens[ends] = -1, end_token
        is_start = np.zeros(starts[-1] // block_size, bool)
        is_start[starts[:-1] // block_size] = True
        return cls(
            inputs.reshape(-1, block_size), tokens.reshape(-1, block_size), is_start
        )

    def batch(self, rows: np.ndarray) -> TokenBlocks:
        """Select ``rows`` and prepend one input row as context. Context resets after a gap."""
        input_rows = np.append(rows[0] - 1, rows)
        is_start = self.begins[rows] | (rows != input_rows[:-1] + 1)
        return TokenBlocks(
            self.inputs.take(input_rows, 0), self.targets.take(rows, 0), is_start
        )


class _WeightViews(NamedTuple):
    """Per-layer views into a matrix with one row per weight vector."""

    embeddings: np.ndarray
    nodes: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray


class _Activations(NamedTuple):
    """Forward pass outputs. ``tokens`` and ``states`` have a row per token, the rest a column."""

    tokens: np.ndarray
    windows: np.ndarray
    odds: np.ndarray
    normalisers: np.ndarray
    attended: np.ndarray
    states: np.ndarray


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row by multiplying by ones, which is much faster than NumPy's sum on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > _MAX_LOGIT:
        np.minimum(logits, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add each vector to its row. Viewing float pairs as complex numbers halves the iterations."""
    complex_dtype = np.result_type(matrix, np.complex64)
    for column, values in zip(
        matrix.view(complex_dtype).T, vectors.view(complex_dtype).T
    ):
        np.add.at(column, rows, values)


def _reshape_to_blocks(columns: np.ndarray, stride: int) -> np.ndarray:
    """View a matrix with one column per token as a stack of per-block matrices."""
    return columns.reshape(len(columns), -1, stride).transpose(1, 0, 2)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def _padded_segment_indices(offsets: np.ndarray) -> np.ndarray:
    """Split each segment's indices into fixed-width rows, padding with the segment's last index."""
    n_rows = -(-np.diff(offsets) // _TARGETS_PER_BUNDLE)
    starts = offsets[:-1].repeat(n_rows) + _TARGETS_PER_BUNDLE * ragged.concat_ranges(
        0, n_rows
    )
    indices = starts[:, None] + np.arange(_TARGETS_PER_BUNDLE)
    return np.minimum(indices, offsets[1:].repeat(n_rows)[:, None] - 1, out=indices)


class AttentionModel:
    """Language model over tokens with the given ``counts``. The last token marks the end of text.

    An untrained model predicts from the unigram counts alone.

    Attributes:
        weights: All weights, stored as the rows of one matrix.
        squares: Per-row sum of squared gradients, which Adagrad uses to decay the learning rate.
        pair_bias: The bigram term of the output bias, to be set from counts before training.
    """

    def __init__(self, counts: np.ndarray, shape: Shape):
        self._tree = TokenTree(counts)
        self._end_token = len(counts) - 1
        self._shape = shape
        self.pair_bias = BigramBias(self._tree)
        dim = shape.dimensions
        self._cuts = np.cumsum([len(counts), len(counts), dim, dim])
        n_rows = self._cuts[-1] + math.ceil(shape.window / dim)
        initial_weights = np.random.default_rng(0).normal(
            0, 0.5 / math.sqrt(dim), (n_rows, dim)
        )
        self.weights = initial_weights.astype(np.float32)
        self.squares = np.ones(n_rows, np.float32)
        self._layers(self.weights).nodes[:] = 0
        positions = np.arange(shape.window)
        self._distances = positions[-shape.stride :] - positions[:, None]

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end token."""
        blocks = TokenBlocks.of(ids, offsets, self._shape.stride, self._end_token)
        layers = self._layers(self.weights)
        losses = np.empty(len(blocks.begins))
        for rows in self._portions(np.arange(len(losses)), _TOKENS_SCORED_AT_ONCE):
            batches = map(blocks.batch, self._portions(rows, _TOKENS_PER_STEP))
            states = np.concatenate(
                [self._forward(layers, batch).states for batch in batches]
            )
            span = slice(rows[0], rows[-1] + 1)
            inputs = blocks.inputs[span].ravel()
            targets = blocks.targets[span].ravel()
            token_losses = self._losses(layers, states, inputs, targets)
            losses[rows] = _row_sums(token_losses.reshape(len(rows), -1))
        text_offsets = np.append(np.flatnonzero(blocks.begins), len(losses))
        return ragged.segment_sums(losses, text_offsets) / -math.log(10)

    def learn(
        self, ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on every token once, visiting short runs of consecutive blocks in random order."""
        blocks = TokenBlocks.of(ids, offsets, self._shape.stride, self._end_token)
        starts = rng.permutation(np.arange(0, len(blocks.begins), _BLOCKS_PER_RUN))
        order = ragged.concat_ranges(
            starts, np.minimum(len(blocks.begins) - starts, _BLOCKS_PER_RUN)
        )
        gradients = np.zeros_like(self.weights)
        layers = self._layers(self.weights)
        layer_grads = self._layers(gradients)
        for rows in self._portions(order, _TOKENS_PER_STEP):
            batch = blocks.batch(rows)
            branches = self._tree.random_branches(
                batch.targets.ravel().clip(0, dtype=np.intp), rng
            )
            updated_rows = self._backward(layers, layer_grads, batch, branches)
            updates = gradients.take(updated_rows, 0)
            gradients[updated_rows] = 0
            self.squares[updated_rows] += (
                _row_sums(updates * updates) / self._shape.dimensions
            )
            updates *= (_LEARNING_RATE / np.sqrt(self.squares[updated_rows]))[:, None]
            self.weights[updated_rows] = self.weights.take(updated_rows, 0) - updates

    def _layers(self, matrix: np.ndarray) -> _WeightViews:
        return _WeightViews(*np.split(matrix, self._cuts))

    def _portions(self, rows: np.ndarray, n_tokens: int) -> Iterator[np.ndarray]:
        n_chunks = min(len(rows), math.ceil(len(rows) * self._shape.stride / n_tokens))
        return iter(np.array_split(rows, n_chunks) if n_chunks else ())

    def _forward(self, layers: _WeightViews, batch: TokenBlocks) -> _Activations:
        """Compute masked attention over all windows of a batch at once."""
        dim = self._shape.dimensions
        window = self._shape.window
        stride = self._shape.stride
        embedded = layers.embeddings.take(batch.inputs.ravel(), 0)
        # Append a row of ones so one matmul gives both the weighted sum and the softmax denominator.
        columns = np.empty((dim + 1, len(embedded)), embedded.dtype)
        columns[:-1], columns[-1] = embedded.T, 1
        shape = (len(batch.begins), dim + 1, window)
        byte_strides = _reshape_to_blocks(columns, stride).strides
        windows = as_strided(columns[:, 2 * stride - window :], shape, byte_strides)
        # With a single head, the query and key projections can be fused into one matrix.
        queries = layers.query_key.T @ columns[:-1, stride:]
        exp_scores = _exp_in_place(
            windows[:, :-1].mT @ _reshape_to_blocks(queries, stride)
        )
        exp_scores *= np.exp(layers.distance_bias.take(self._distances)) * (
            self._distances >= 0
        )
        exp_scores[batch.begins, : window - stride] = 0
        sums = np.empty((dim + 1, queries.shape[1]), embedded.dtype)
        np.matmul(windows, exp_scores, out=_reshape_to_blocks(sums, stride))
        attended = sums[:-1]
        normalisers = 1 / (sums[-1] + math.exp(-_MAX_LOGIT))
        attended *= normalisers
        tokens = embedded[stride:]
        states = attended.T @ layers.value
        states += tokens
        return _Activations(tokens, windows, exp_scores, normalisers, attended, states)

    def _losses(
        self,
        layers: _WeightViews,
        states: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute each target's exact loss, sorting to group by tree depth, target and input."""
        tree = self._tree
        n_tokens = self._end_token + 1
        shift = len(targets).bit_length()
        pairs = tree.ranks.take(targets) * n_tokens + inputs
        pairs[targets < 0] = -1
        # Sorting keys with the index packed into the low bits is several times faster than argsort.
        keys = np.sort(pairs << shift | np.arange(len(pairs)))
        offsets = np.searchsorted(keys, tree.depth_bounds * n_tokens << shift)
        losses = np.zeros(len(targets), np.float32)
        for depth in np.flatnonzero(np.diff(offsets)):
            depth_keys = keys[offsets[depth] : offsets[depth + 1]]
            n_chunks = math.ceil(len(depth_keys) * depth / _BRANCHES_AT_ONCE)
            for chunk in np.array_split(depth_keys, n_chunks):
                positions, logits = self._logits(
                    layers, states, chunk >> shift, chunk & 2**shift - 1
                )
                odds = _exp_in_place(logits.reshape(-1, depth))
                odds += 1
                losses[positions.ravel()] = _row_sums(np.log(odds, out=odds))
        return losses

    def _logits(
        self,
        layers: _WeightViews,
        states: np.ndarray,
        pairs: np.ndarray,
        places: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of same-depth targets and the log odds against each path branch.

        ``pairs`` holds sorted (target rank, input token) keys, and ``places`` their positions.
        Identical pairs share a bias lookup, and each bundle of identical targets shares a matmul.
        """
        pair_offsets = _run_bounds(pairs)
        ranks, prev_tokens = np.divmod(
            pairs.take(pair_offsets[:-1]), self._end_token + 1
        )
        target_offsets = _run_bounds(ranks)
        branches = self._tree.paths(
            self._tree.by_depth.take(ranks.take(target_offsets[:-1]))
        )
        nodes = branches >> 1
        signs = (1 - 2 * (branches & 1)).astype(np.float32)
        target_indices = ragged.parent_indices(target_offsets)
        bias = self.pair_bias.at(
            nodes.astype(np.intp).take(target_indices, 0), prev_tokens[:, None]
        )
        bias += self._tree.log_odds.take(nodes).take(target_indices, 0)
        bias *= signs.take(target_indices, 0)

        bundles = _padded_segment_indices(pair_offsets.take(target_offsets))
        places = places.take(bundles)
        pair_indices = ragged.parent_indices(pair_offsets).take(bundles)
        vectors = layers.nodes.take(nodes, 0).mT * signs[:, None]
        logits = states.take(places, 0) @ vectors.take(
            target_indices.take(pair_indices[:, 0]), 0
        )
        logits += bias.take(pair_indices, 0)
        return places, logits

    def _backward(
        self,
        layers: _WeightViews,
        layer_grads: _WeightViews,
        batch: TokenBlocks,
        branches: np.ndarray,
    ) -> np.ndarray:
        """Write loss gradients to ``layer_grads`` (must be zeroed) and return the rows written.

        Each target's loss is an unbiased estimate: one sampled branch's loss times the path length.
        """
        dim = self._shape.dimensions
        stride = self._shape.stride
        overlap = self._shape.window - stride
        activations = self._forward(layers, batch)
        inputs = batch.inputs.ravel().astype(np.intp)
        nodes = (branches >> 1).astype(np.intp)
        node_vectors = layers.nodes.take(nodes, 0)
        targets = batch.targets.ravel()
        logits = _row_sums(
            activations.states * node_vectors
        ) + self._tree.log_odds.take(nodes)
        logits += self.pair_bias.at(nodes, inputs[stride:])
        errors = 1 / (1 + _exp_in_place(-logits)) - (branches & 1).astype(logits.dtype)
        errors *= self._tree.depths.take(targets) * (targets >= 0)
        grad_logits = errors.repeat(dim).reshape(-1, dim)
        _scatter_add(layer_grads.nodes, nodes, grad_logits * activations.states)

        grad_states = grad_logits * node_vectors
        layer_grads.value[:] = activations.attended @ grad_states
        grad_sums = np.empty((dim + 1, len(grad_states)), logits.dtype)
        np.multiply(
            layers.value @ grad_states.T, activations.normalisers, out=grad_sums[:-1]
        )
        grad_sums[-1] = -np.einsum("ij,ij->j", grad_sums[:-1], activations.attended)
        grad_scores = activations.windows.mT @ _reshape_to_blocks(grad_sums, stride)
        grad_scores *= activations.odds
        grad_position_bias = _row_sums(grad_scores.reshape(len(grad_scores), -1).T)
        np.add.at(
            layer_grads.distance_bias.ravel(),
            self._distances.ravel(),
            grad_position_bias,
        )
        grad_queries = np.empty_like(activations.attended)
        np.matmul(
            activations.windows[:, :-1],
            grad_scores,
            out=_reshape_to_blocks(grad_queries, stride),
        )
        layer_grads.query_key[:] = (grad_queries @ activations.tokens).T

        # Small matmuls run twice as fast when the right operand is not a transposed view.
        grad_windows = grad_scores @ (activations.tokens @ layers.query_key).reshape(
            -1, stride, dim
        )
        grad_windows += activations.odds @ grad_sums[:-1].T.copy().reshape(
            -1, stride, dim
        )
        grad_states += grad_queries.T @ layers.query_key.T.copy()
        grad_tokens = grad_states.reshape(-1, stride, dim)
        grad_embedded = np.zeros((*batch.inputs.shape, dim), logits.dtype)
        np.add(grad_tokens, grad_windows[:, overlap:], out=grad_embedded[1:])
        grad_embedded[:-1, stride - overlap :] += grad_windows[:, :overlap]
        _scatter_add(layer_grads.embeddings, inputs, grad_embedded.reshape(-1, dim))

        has_grad = np.zeros(len(self.weights), bool)
        has_grad[inputs] = has_grad[self._cuts[0] + nodes] = has_grad[
            self._cuts[1] :
        ] = True
        return np.flatnonzero(has_grad)
