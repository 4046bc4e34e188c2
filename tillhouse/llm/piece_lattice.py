"""Vectorized sampling of segmentations from a SentencePiece lattice (Kudo, 2018).

The lattice has a node at every byte boundary and an edge for every matching piece. Forward filtering sums the weights
of all paths into each node. Backward sampling then starts from the end and picks each edge in proportion to its share
of the node's total, which samples a full path with probability proportional to its weight.

No edge can span a byte pair that occurs in no piece. Texts are split at those boundaries into independent *units*,
mostly words, so the forward pass runs once per distinct unit and only backward sampling runs for every occurrence.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    from_utf8_buffer,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    mix64,
    iter_batch_ranges,
    to_utf8_buffer,
)

SPACE_MARK = "▁"

_BYTES_PER_LATTICE = 2 << 20
# One vectorized step costs about as much as a dozen scalar node updates, so it does not pay off for rare, very long units.
_DEEPEST_ARRAY_STEP = 8192
_FEWEST_WALKS_IN_STEP = 16


class _Lattice(NamedTuple):
    """The edges of a batch of units, grouped by end node and ordered longest first."""

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    #: Cumulative probability of the node's edges up to and including this one. Infinite for a node's last edge.
    chance_so_far: np.ndarray


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as bytes with their log probabilities.

    Unigram models provide the probabilities directly. BPE models only rank their pieces, so a Zipf distribution is used.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self._byte_pieces.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        self._prefix = b" " if processor.normalize("a").startswith(SPACE_MARK) else b""

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        self._build_trie(piece_bytes)
        piece_bytes.update(
            {
                piece: bytes([byte])
                for byte, piece in enumerate(self._byte_pieces.tolist())
            }
        )
        self._spelling, self._spelling_offsets = to_utf8_buffer(
            pa.array([piece_bytes.get(piece, b"") for piece in ids])
        )
        self._lengths = np.diff(self._spelling_offsets)

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if (scores == np.rint(scores)).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text and return the piece counts and the flattened piece ids.

        Null texts are treated as empty. The draw at a node depends only on the text's seed and the node's position.
        """
        texts = texts.cast(pa.large_binary())
        prefix = pa.scalar(self._prefix, texts.type)
        empty = pa.scalar(b"", texts.type)
        prefixes = pc.if_else(pc.equal(texts, empty), empty, prefix)
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(prefixes, texts, empty)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        streams = seeds - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        unit_streams = np.repeat(streams, np.diff(np.searchsorted(boundaries, offsets)))
        piece_ending_at = np.full(len(data) + 1, -1, np.int32)
        for start, stop in iter_batch_ranges(
            boundaries, _BYTES_PER_LATTICE, len(boundaries)
        ):
            units = pc.dictionary_encode(
                from_utf8_buffer(data, boundaries[start : stop + 1])
            )
            lattice = self._filter_forward(*to_utf8_buffer(units.dictionary), alpha)
            nodes = lattice.last_node[units.indices.to_numpy()]
            self._sample_backward(
                lattice,
                nodes,
                boundaries[start + 1 : stop + 1],
                unit_streams[start:stop],
                piece_ending_at,
            )
        ends = np.flatnonzero(piece_ending_at >= 0)
        return np.diff(np.searchsorted(ends, offsets, "right")), piece_ending_at[ends]

    def spell(self, sizes: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode piece ids to the bytes of each text, inverting :meth:`sample`. Control pieces produce no output."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._lengths):
            raise ValueError("a piece id lies outside the vocabulary")
        pieces = from_utf8_buffer(self._spelling, self._spelling_offsets).take(
            pa.array(ids)
        )
        data, piece_offsets = to_utf8_buffer(pieces)
        texts = from_utf8_buffer(data, piece_offsets[sizes_to_offsets(sizes)])
        stripped = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), stripped, texts)

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the piece trie. Inner states are numbered first, so only they need transition rows. State 0 is the root."""
        inner_prefixes = sorted(
            {
                token[:length]
                for token in piece_bytes.values()
                for length in range(len(token))
            }
        )
        states = {
            prefix: state
            for state, prefix in enumerate(
                dict.fromkeys([*inner_prefixes, *piece_bytes.values()])
            )
        }
        self._n_inner_states = len(inner_prefixes)
        self._transitions = np.zeros(
            len(inner_prefixes) * 256, np.min_scalar_type(len(states))
        )
        transition_indices = [
            states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix
        ]
        self._transitions[transition_indices] = range(1, len(states))
        self._piece_of_state = np.full(len(states), -1, np.int32)
        self._piece_of_state[[states[token] for token in piece_bytes.values()]] = list(
            piece_bytes
        )

        never_adjacent = np.ones((256, 256), bool)
        never_adjacent[:, 0x80:0xC0] = False
        self._never_adjacent = never_adjacent.ravel()
        self._never_adjacent[
            [prefix[-2] << 8 | prefix[-1] for prefix in states if len(prefix) > 1]
        ] = False

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last-byte positions and piece ids of all edges, grouped by edge length starting at 1.

        A character with no piece of its own gets one byte-fallback edge per byte.
        """
        is_unit_start = np.zeros(len(data) + 1, bool)
        is_unit_start[offsets] = True
        char_index = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        is_covered = np.zeros(len(data), bool)

        edges = []
        positions = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(positions):
            state = self._transitions[state * 256 + data[positions]].astype(np.int64)
            piece = self._piece_of_state[state]
            matches = np.flatnonzero(piece >= 0)
            last_pos = positions[matches]
            if len(edges) < 4:
                single_char_ends = last_pos[
                    char_index[last_pos] == char_index[last_pos - len(edges)]
                ]
                is_covered[single_char_ends[:, None] - np.arange(len(edges) + 1)] = True
            edges.append((last_pos, piece[matches]))
            active = np.flatnonzero(
                (state > 0)
                & (state < self._n_inner_states)
                & ~is_unit_start[positions + 1]
            )
            positions = positions[active] + 1
            state = state[active]

        uncovered = np.flatnonzero(~is_covered)
        edges[0] = np.append(edges[0][0], uncovered), np.append(
            edges[0][1], self._byte_pieces[data[uncovered]]
        )
        return edges

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Build the lattice for a batch of units and run the forward pass.

        Nodes are ordered by depth within their unit, so each depth is one vectorized step over a contiguous slice.
        Node 0 is the shared start node of all units.
        """
        lengths = np.diff(offsets)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        depth_starts = 1 + sizes_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        node_after = depth_starts[
            concat_ranges(np.zeros(len(lengths), np.int64), lengths)
        ] + np.repeat(rank, lengths)
        node_before = np.append(0, node_after[:-1])
        node_before[offsets[:-1]] = 0

        edges = self._edges(data, offsets)
        n_edges = np.bincount(
            node_after[np.concatenate([last_pos for last_pos, _ in edges])],
            minlength=len(data) + 1,
        )
        first_edge = sizes_to_offsets(n_edges)
        source, piece, write_pos = (
            *np.empty((2, first_edge[-1]), np.int32),
            first_edge[1:].copy(),
        )
        for extra_bytes, (last_pos, pieces) in enumerate(edges):
            nodes = node_after[last_pos]
            write_pos[nodes] = slots = write_pos[nodes] - 1
            source[slots], piece[slots] = node_before[last_pos - extra_bytes], pieces

        log_weights = alpha * self.log_probabilities
        log_sums = np.zeros(len(data) + 1)
        probs = np.empty(len(piece))
        step_bounds = np.append(
            depth_starts[:-1][: _DEEPEST_ARRAY_STEP + 1], depth_starts[-1]
        )
        for depth, (start, stop) in enumerate(zip(step_bounds, step_bounds[1:])):
            if depth == _DEEPEST_ARRAY_STEP:
                _sum_paths_sequentially(
                    range(start, stop), first_edge, source, log_weights[piece], log_sums
                )
            incoming = slice(first_edge[start], first_edge[stop])
            segment_ids = sizes_to_segment_ids(n_edges[start:stop])
            segment_starts = first_edge[start:stop] - first_edge[start]
            path_scores = log_sums[source[incoming]] + log_weights[piece[incoming]]
            max_scores = np.maximum.reduceat(
                np.append(path_scores, -np.inf), segment_starts
            )
            weights = np.exp(path_scores - max_scores[segment_ids])
            sums = np.bincount(segment_ids, weights, stop - start)
            log_sums[start:stop], probs[incoming] = (
                max_scores + np.log(np.maximum(sums, 1)),
                weights / sums[segment_ids],
            )

        nodes = np.flatnonzero(n_edges)
        last_edges = first_edge[nodes + 1] - 1
        edge = first_edge[nodes] + 1
        probs[last_edges] = np.inf
        while len(edge):
            active = edge < last_edges
            edge = edge[active]
            last_edges = last_edges[active]
            probs[edge] += probs[edge - 1]
            edge += 1
        return _Lattice(node_after[offsets[1:] - 1], first_edge, source, piece, probs)

    def _sample_backward(
        self,
        lattice: _Lattice,
        nodes: np.ndarray,
        ends: np.ndarray,
        streams: np.ndarray,
        piece_ending_at: np.ndarray,
    ) -> None:
        """Sample a path backward through all unit occurrences in lockstep, writing the pieces to ``piece_ending_at``."""
        while len(nodes) >= _FEWEST_WALKS_IN_STEP:
            draws = _uniform_draws(streams, ends)
            edge = lattice.first_edge[nodes]
            pending = np.flatnonzero(draws >= lattice.chance_so_far[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[
                    draws[pending] >= lattice.chance_so_far[edge[pending]]
                ]
            piece_ending_at[ends] = pieces = lattice.piece[edge]
            nodes = lattice.source[edge]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            ends = (ends - self._lengths[pieces])[active]
            streams = streams[active]

        _, first_edge, source, piece, cumulative_probs, lengths = map(
            memoryview, (*lattice, self._lengths)
        )
        for node, end, stream in zip(nodes.tolist(), ends.tolist(), streams):
            window_start = end + 1
            while node:
                if end < window_start:
                    window_start = max(end - _DEEPEST_ARRAY_STEP, 0)
                    draws = memoryview(
                        _uniform_draws(stream, np.arange(window_start, end + 1))
                    )
                edge = first_edge[node]
                while draws[end - window_start] >= cumulative_probs[edge]:
                    edge += 1
                piece_ending_at[end] = piece[edge]
                node = source[edge]
                end = end - lengths[piece[edge]]


def _uniform_draws(streams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (
        mix64(streams + ends.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
    ) * 2.0**-53


def _sum_paths_sequentially(nodes: range, *arrays: np.ndarray) -> None:
    """Fill in ``log_sums`` for nodes spanning many depths, so one vectorized step can compute their edge probabilities."""
    first_edge, source, log_weights, log_sums = map(memoryview, arrays)
    for node in nodes:
        path_scores = [
            log_sums[source[edge]] + log_weights[edge]
            for edge in range(first_edge[node], first_edge[node + 1])
        ]
        max_score = max(path_scores, default=-math.inf)
        log_sums[node] = max_score + math.log(
            sum([math.exp(score - max_score) for score in path_scores]) or 1
        )
