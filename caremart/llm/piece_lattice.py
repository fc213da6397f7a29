"""Sample a subword segmentation of each text from a SentencePiece vocabulary (Kudo, 2018).

A segmentation's probability is proportional to the product of its piece weights. Sampling uses forward filtering
and backward sampling over UTF-8 bytes: the forward pass sums the weights of all segmentations of each prefix, and
the backward pass samples one piece at a time from the end.

No piece can span a byte pair that never occurs in the vocabulary, so texts are split at those pairs into
independent chunks, mostly words. The forward pass runs once per distinct chunk in a batch, and each occurrence is
sampled independently.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from caremart.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

_SPACE_MARK = "▁"


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Unigram models provide log-probabilities. BPE models only rank their pieces, so probabilities are assigned
    using Zipf's law. The model's normalization is never applied, because decoding could not reverse it.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece_id) for piece_id in self.byte_ids.tolist()):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_texts = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in regular_ids
        }
        piece_bytes = {
            piece_id: piece.encode() for piece_id, piece in piece_texts.items()
        }
        self._trie = _Trie(piece_bytes)
        self._joinable = _build_byte_adjacency(piece_bytes)
        piece_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }

        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.is_character = np.array(
            [len(piece_texts.get(piece_id, "")) == 1 for piece_id in ids]
        )
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
        )
        scores = np.array([model.get_score(piece_id) for piece_id in regular_ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[regular_ids] = scores

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text as piece ids. Deterministic given the text, its seed and ``alpha``."""
        texts = texts.cast(pa.binary())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        data, offsets = get_utf8_buffers(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        lattice = _Lattice(self, *get_utf8_buffers(chunks.dictionary), alpha)

        text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        rng_streams = _splitmix64(seeds.view(np.uint64))[text_indices] - offsets[
            text_indices
        ].astype(np.uint64)
        piece_id_by_offset = lattice.sample(
            chunks.indices.to_numpy(), boundaries[1:], rng_streams, len(data)
        )
        piece_starts = np.flatnonzero(piece_id_by_offset >= 0)
        return to_list_array(
            piece_id_by_offset[piece_starts],
            np.diff(np.searchsorted(piece_starts, offsets)),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping null, special and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        piece_bytes = self.spellings.take(
            pa.array(flat_ids, mask=~in_vocabulary)
        ).fill_null(b"")
        decoded = pc.binary_join(
            to_list_array(
                piece_bytes, pc.list_value_length(ids).fill_null(0).to_numpy()
            ),
            b"",
        )
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-byte offset and id of each piece in ``data`` that fits ``max_lengths`` at that offset.

        Characters without a piece of their own use byte fallback.
        """
        last_offsets, piece_ids = self._trie.matches(data, max_lengths)
        char_indices = np.cumsum(data >> 6 != 0b10)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_indices[last_offsets[self.is_character[piece_ids]]]] = True
        fallback_offsets = np.flatnonzero(~has_piece[char_indices])
        return np.concatenate([last_offsets, fallback_offsets]), np.concatenate(
            [piece_ids, self.byte_ids[data[fallback_offsets]]]
        )


class _Trie:
    """An array-backed trie of reversed pieces. A node's child for a byte is ``cells[base[node] + byte]``.

    Each node only allocates cells from its smallest to its largest child byte. Any other byte indexes into
    another node's cells, which is detected by checking ``parent``.
    """

    def __init__(self, piece_bytes: dict[int, bytes]):
        children: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for piece in piece_bytes.values():
            node = 0
            for byte in reversed(piece):
                node = children.setdefault((node, byte), len(children) + 1)
            terminal_nodes.append(node)
        parents, labels = np.array(list(children), np.int32).T
        self.parent = np.insert(parents, 0, -1)
        self.piece = np.full_like(self.parent, -1)
        self.piece[terminal_nodes] = list(piece_bytes)

        min_labels = np.full_like(self.parent, 255)
        max_labels = np.zeros_like(self.parent)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        cell_offsets = 256 + sizes_to_offsets(
            np.maximum(max_labels - min_labels + 1, 0)
        )
        self.base = cell_offsets[:-1] - min_labels
        self.cells = np.zeros(cell_offsets[-1] + 256, np.int32)
        self.cells[self.base[parents] + labels] = list(children.values())

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match backwards from all offsets at once, up to ``max_lengths``. Return last-byte offsets and piece ids."""
        last_offsets = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matched_offsets = [last_offsets[:0]]
        matched_ids = [nodes[:0]]
        while len(last_offsets):
            length = len(matched_offsets)
            children = self.cells.take(
                self.base.take(nodes) + data.take(last_offsets - (length - 1))
            )
            active = np.flatnonzero(
                (self.parent.take(children) == nodes)
                & (max_lengths.take(last_offsets) >= length)
            )
            last_offsets = last_offsets.take(active)
            nodes = children.take(active)
            piece_ids = self.piece.take(nodes)
            terminal_indices = np.flatnonzero(piece_ids >= 0)
            matched_offsets.append(last_offsets.take(terminal_indices))
            matched_ids.append(piece_ids.take(terminal_indices))
        return np.concatenate(matched_offsets), np.concatenate(matched_ids)


class _Lattice:
    """A segmentation lattice over chunks. Each edge is a piece with its probability of ending its prefix."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        self.offsets = offsets
        self.depths = concat_ranges(1, np.diff(offsets))
        end_nodes, piece_ids = vocabulary.matches(data, self.depths)
        # Sort edges by prefix length so the forward pass can process all chunks together, one length at a time.
        depth_order = np.argsort(
            self.depths.astype(np.min_scalar_type(self.depths.max(initial=0))),
            kind="stable",
        )
        ranks = np.empty_like(depth_order)
        ranks[depth_order] = np.arange(len(data))
        edges = np.sort(ranks[end_nodes] << 32 | piece_ids)
        end_nodes = depth_order[edges >> 32]
        self.pieces = edges & 0xFFFFFFFF
        self.lengths = vocabulary.lengths[self.pieces]

        first_edges = np.flatnonzero(np.diff(end_nodes, prepend=-1))
        self.first_edge = np.zeros(len(data), np.int64)
        self.first_edge[end_nodes[first_edges]] = first_edges
        self.chances = self._filter(
            end_nodes, first_edges, alpha * vocabulary.log_probabilities[self.pieces]
        )
        # Set each node's last edge to probability 1 so rounding error cannot push a draw past it.
        self.chances[first_edges - 1] = 1

    def sample(
        self,
        chunk_ids: np.ndarray,
        end_offsets: np.ndarray,
        rng_streams: np.ndarray,
        num_bytes: int,
    ) -> np.ndarray:
        """Sample the chunks ending at ``end_offsets``. Return the id of the piece starting at each byte, or -1."""
        piece_id_by_offset = np.full(num_bytes, -1, np.int32)
        nodes = self.offsets[chunk_ids + 1] - 1
        while len(nodes):
            edges = self.first_edge[nodes]
            draws = (
                _splitmix64(rng_streams + end_offsets.astype(np.uint64)) >> 11
            ) / 2**53 - self.chances[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self.chances[edges[pending]]
                pending = pending[draws[pending] >= 0]
            lengths = self.lengths[edges]
            end_offsets = end_offsets - lengths
            piece_id_by_offset[end_offsets] = self.pieces[edges]
            active = np.flatnonzero(lengths < self.depths[nodes])
            nodes = (nodes - lengths)[active]
            end_offsets = end_offsets[active]
            rng_streams = rng_streams[active]
        return piece_id_by_offset

    def _filter(
        self, end_nodes: np.ndarray, first_edges: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        nodes = end_nodes[first_edges]
        # The extra last element is a sentinel for the empty prefix of every chunk.
        log_forward = np.zeros(len(self.depths) + 1)
        start_nodes = np.where(
            self.lengths == self.depths[end_nodes], -1, end_nodes - self.lengths
        )
        edge_offsets = np.append(first_edges, len(end_nodes))
        for start, end in pairwise(
            sizes_to_offsets(np.bincount(self.depths[nodes])).tolist()
        ):
            if start < end:
                edges = slice(edge_offsets[start], edge_offsets[end])
                log_weights[edges] += log_forward[start_nodes[edges]]
                log_totals = np.logaddexp.reduceat(
                    log_weights[edges], first_edges[start:end] - edges.start
                )
                log_forward[nodes[start:end]] = log_totals
        return np.exp(log_weights - log_forward[end_nodes])


def _build_byte_adjacency(piece_bytes: dict[int, bytes]) -> np.ndarray:
    """Build a mask of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    for pair in {pair for piece in piece_bytes.values() for pair in pairwise(piece)}:
        adjacency[pair] = True
    adjacency[:, 0x80:0xC0] = True
    return adjacency.ravel()


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    """Generate pseudorandom bits for each counter using the SplitMix64 constants (Steele, Lea and Flood, 2014)."""
    bits = counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
