"""Subword segmentation lattices and marginalisation over their paths.

A word is represented as a leading space followed by its UTF-8 bytes. A piece can contain a space
only at its start, so a text's lattice is the concatenation of its word lattices, and its probability
is the product of the word probabilities.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tickloom.llm.batches import lengths_to_offsets

# The symbol that SentencePiece models use for a space.
SPACE_MARKER = "▁"


class _Edges(NamedTuple):
    """Lattice edges for a batch of words, one per piece occurrence. An n-byte word has n + 1 nodes."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the pieces of a SentencePiece model and convert their scores to probabilities.

    Unigram scores are log probabilities. BPE scores are only ranks, so they are converted using
    Zipf's law. Missing single bytes are added as fallback pieces so that any word can be segmented.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        is_text = not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        )
        if is_text and b" " not in piece[1:]:
            scores[piece] = processor.get_score(piece_id)
    pieces = sorted(scores, key=scores.get, reverse=True)
    if all(score.is_integer() for score in scores.values()):
        weights = 1 / np.arange(1, len(pieces) + 1)
    else:
        weights = np.exp([scores[piece] for piece in pieces])
    missing_bytes = [
        bytes([byte]) for byte in range(256) if bytes([byte]) not in scores
    ]
    weights = np.append(weights, [weights.min()] * len(missing_bytes))
    return pieces + missing_bytes, weights / weights.sum()


class Lattice:
    """The forward-backward algorithm in log space, vectorised over a batch of words."""

    def __init__(self, pieces: list[bytes], probabilities: np.ndarray) -> None:
        self._log_weights = np.log(probabilities)
        children, piece_by_node = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            piece_by_node[node] = piece_id
        self._children = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        edges = self._edges(words)
        return self._forward(edges)[edges.last_nodes]

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``counts``."""
        edges = self._edges(words)
        reversed_edges = edges._replace(
            sources=edges.targets,
            targets=edges.sources,
            first_nodes=edges.last_nodes,
            last_nodes=edges.first_nodes,
        )
        log_alpha = self._forward(edges)
        log_beta = self._forward(reversed_edges)
        log_joint = (
            log_alpha[edges.sources]
            + self._log_weights[edges.pieces]
            + log_beta[edges.targets]
        )
        posteriors = np.exp(log_joint - log_alpha[edges.last_nodes][edges.words])
        return np.bincount(
            edges.pieces, posteriors * counts[edges.words], len(self._log_weights)
        )

    def _edges(self, words: pa.Array) -> _Edges:
        """Build the lattice edges by traversing the piece trie from every byte offset at once."""
        lengths = pc.binary_length(words).to_numpy() + 1
        data = np.frombuffer(
            b" ".join([b"", *words.cast(pa.binary()).to_pylist(), b""]), np.uint8
        )
        starts = np.arange(len(data) - 1)
        nodes, matches = np.zeros_like(starts), []
        while len(starts):
            nodes = (
                self._children.get_indexer(nodes * 256 + data[starts + len(matches)])
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            pieces = self._piece_at[nodes]
            match_starts = starts[pieces >= 0]
            matches.append(
                (match_starts, match_starts + len(matches) + 1, pieces[pieces >= 0])
            )
        sources, targets, pieces = map(np.concatenate, zip(*matches))
        word_indices = np.repeat(np.arange(len(words)), lengths)[sources]
        offsets = lengths_to_offsets(lengths + 1)
        boundary_nodes = offsets[:-1], offsets[1:] - 1
        return _Edges(
            sources + word_indices,
            targets + word_indices,
            pieces,
            word_indices,
            *boundary_nodes
        )

    def _forward(self, edges: _Edges) -> np.ndarray:
        """Compute the log of the total weight of all paths to each node from its word's first node.

        Edges that start at the same depth never share a target, so they are processed in one step.
        """
        log_alpha = np.full(
            max(edges.first_nodes[-1], edges.last_nodes[-1]) + 1, -np.inf
        )
        log_alpha[edges.first_nodes] = 0
        depths = np.abs(edges.sources - edges.first_nodes[edges.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sources = edges.sources[order]
        targets = edges.targets[order]
        weights = self._log_weights[edges.pieces[order]]
        offsets = lengths_to_offsets(np.bincount(depths))
        for step in map(slice, offsets[:-1], offsets[1:]):
            step_targets = targets[step]
            log_alpha[step_targets] = np.logaddexp(
                log_alpha[step_targets], log_alpha[sources[step]] + weights[step]
            )
        return log_alpha
