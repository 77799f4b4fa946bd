"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds all vocabulary pieces in a text, and a Viterbi pass keeps only the
best score and its token count for each position. Both passes are vectorised across many texts, so
each step takes only a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tieout.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    extend_schema,
    map_batches,
    split_text_batches,
)
from tieout.llm.documents import text_or_empty
from tieout.storage.files import AnyPath, Location

# From SentencePiece: the penalty for an unknown character relative to the lowest piece score, and
# the magnitude above which a running score is reset to 0 to preserve float32 precision.
UNKNOWN_PENALTY = 10
RECENTRE_THRESHOLD = 100_000

_BLOCK_BYTES = 12 << 20
_LANE_BYTES = 2048


def count_tokens(docs: DataFrame, model_file: AnyPath) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens`` using a SentencePiece model's pieces and scores.

    The counts match SentencePiece's unigram encoder: the same normalisation, the same 32-bit sums,
    and ties broken in favour of the path whose last piece is longest. A BPE model is also treated
    as a unigram model, so its counts differ from those of BPE merging. User-defined pieces use
    their stored score.

    A null or empty text has no tokens. Ids are passed through unchanged, and there is no shuffle.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Location(spark, model_file).read_bytes())

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counter = _get_cached_counter(model.value)
        for block in split_text_batches(batches, _BLOCK_BYTES):
            yield block["doc_id"], counter.count(block["text"].to_pylist())

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts_df,
        count_partition,
        extend_schema(docs.select("doc_id").schema, "n_tokens bigint"),
    )


class PieceMatcher:
    """An Aho-Corasick automaton over the reversed UTF-8 bytes of the pieces.

    It scans a text backwards, so its state at a character identifies all pieces that *begin* there:
    ``scores[n - 1, state]`` is the score of the piece with n characters, or -inf if there is none.
    """

    def __init__(self, piece_scores: dict[str, float]):
        piece_by_path = {piece.encode()[::-1]: piece for piece in piece_scores}
        paths = sorted(
            {key[:size] for key in piece_by_path for size in range(len(key) + 1)},
            key=len,
        )
        state_by_path = {path: state for state, path in enumerate(paths)}
        self._reach = len(paths[-1])
        self._next = np.zeros((len(paths), 256), np.min_scalar_type(len(paths)))
        scores = np.full((len(paths), max(map(len, piece_scores))), -np.inf, np.float32)
        children: list[list[tuple[int, int]]] = [[] for _ in paths]
        for state, path in enumerate(paths[1:], 1):
            children[state_by_path[path[:-1]]].append((path[-1], state))

        # In BFS order, inherit transitions and matches via the failure link (longest proper suffix).
        failure = [0] * len(paths)
        for state, path in enumerate(paths):
            self._next[state], scores[state] = (
                self._next[failure[state]],
                scores[failure[state]],
            )
            if piece := piece_by_path.get(path):
                scores[state, len(piece) - 1] = piece_scores[piece]
            for byte, child in children[state]:
                failure[child], self._next[state, byte] = self._next[state, byte], child
        self.scores = np.ascontiguousarray(scores.T)

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state at each byte, scanning parallel lanes that overlap by the longest piece."""
        num_lanes = len(data) // _LANE_BYTES + 1
        span = _LANE_BYTES + self._reach
        padded = np.pad(data, (0, num_lanes * _LANE_BYTES + self._reach - len(data)))
        lane_states = np.empty((num_lanes, span), self._next.dtype)
        state = np.zeros(num_lanes, self._next.dtype)
        for step in reversed(range(span)):
            lane_states[:, step] = state = self._next[
                state, padded[step::_LANE_BYTES][:num_lanes]
            ]
        return lane_states[:, :_LANE_BYTES].ravel()[: len(data)]


class UnigramCounter:
    """Counts the pieces on the Viterbi path through each text."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        piece_scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._spells_bytes = any(map(processor.is_byte, ids))
        self._finder = PieceMatcher(piece_scores)
        self._is_unknown = np.isinf(self._finder.scores[0])
        self._scores = self._finder.scores.copy()
        self._scores[0, self._is_unknown] = min(piece_scores.values()) - UNKNOWN_PENALTY

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        states, widths, lengths = self._characters(texts)
        order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)[order]
        # Row n holds the best path ending n characters ahead. Its count is stored as 2 * tokens,
        # plus 1 if it ends in an unknown token, so that consecutive unknowns can be merged.
        scores = np.full((len(self._scores) + 1, len(texts)), -np.inf, np.float32)
        counts = np.zeros(scores.shape, np.uint32)
        scores[0] = 0
        num_processed = 0
        for lanes, length in zip(
            range(len(texts), 0, -1), lengths[order][::-1].tolist()
        ):
            active_scores = scores[:, :lanes]
            active_counts = counts[:, :lanes]
            active_offsets = offsets[:lanes]
            for _ in range(length - num_processed):
                self._advance(
                    active_scores,
                    active_counts,
                    states[active_offsets],
                    widths[active_offsets],
                )
                active_offsets += 1
            num_processed = length
        return (counts[0] // 2).astype(np.int64)[np.argsort(order)]

    def _characters(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each normalised character's state and byte width, and each text's character count.

        A match that extends into the next text is harmless, since no path ends there.
        """
        texts = [self._model.normalize(text) for text in texts]
        data = np.frombuffer(b"".join(map(str.encode, texts)), np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        lead_bytes = data[is_lead_byte]
        widths = (
            np.uint8(1)
            + (lead_bytes >= 0xC0)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
        return (
            self._finder.states(data)[is_lead_byte],
            widths,
            np.fromiter(map(len, texts), np.int64),
        )

    def _advance(
        self,
        scores: np.ndarray,
        counts: np.ndarray,
        states: np.ndarray,
        widths: np.ndarray,
    ):
        """Score the pieces that begin at each text's current character, then advance by one."""
        shift = scores[0] * (np.abs(scores[0]) > RECENTRE_THRESHOLD)
        existing_scores = scores[1:] - shift
        candidate_scores = self._scores.take(states, axis=1) + (scores[0] - shift)
        # The strict comparison breaks ties in favour of the piece that began first.
        improved = candidate_scores > existing_scores
        next_counts = np.where(improved, (counts[0] | 1) + 1, counts[1:])
        is_unknown = self._is_unknown[states] & improved[0]
        if is_unknown.any():
            increment = (
                2 * widths if self._spells_bytes else np.where(counts[0] & 1, 0, 3)
            )
            next_counts[0, is_unknown] = (counts[0] + increment)[is_unknown]
        np.maximum(candidate_scores, existing_scores, out=scores[:-1])
        counts[:-1] = next_counts


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> UnigramCounter:
    """Return a cached counter, so that the automaton is built once per Python worker."""
    return UnigramCounter(model)
