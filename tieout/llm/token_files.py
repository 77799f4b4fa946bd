"""Write training files by packing documents into token id matrices with best-fit decreasing.

Each Parquet row is one batch, ready for variable-length attention:

``matrix_id``     a unique id
``n_rows``, ``n_columns``, ``dtype``  the shape and NumPy type of both matrices
``input_ids``     the token ids in row-major order; rows are right-padded with ``end_id``
``position_ids``  each token's position in its segment, so positions restart with every piece
``cu_seqlens``    the cumulative segment lengths, from 0 to the size of the matrix
``doc_ids``, ``starts``  each segment's document and its token offset in that document; padding is
                  a segment whose start is null

Spark's writer commits the files, so a lost executor cannot leave a partial or duplicate matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count, groupby, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    lengths_to_offsets,
    map_batches,
    segment_indices,
)
from tieout.llm.packing import IDS_PER_GROUP, PIECES_PER_GROUP, Bins, group_token_pieces
from tieout.llm.tokens import TokenFormat
from tieout.storage.files import AnyPath, Location

_PIECES_PER_BATCH = 1000
_IDS_PER_BATCH = 1 << 23
_MATRIX_SCHEMA = (
    "matrix_id bigint, n_rows int, n_columns int, dtype string, input_ids binary,"
    " position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>"
)


class BestFitPacker(Bins):
    """Chooses the smallest gap that fits a piece, using a segment tree over the gap sizes.

    Each node counts the open sequences in its subtree, so a search is O(log capacity) regardless of
    how many are open (Ding et al., "Fewer truncations improve language modeling", 2024).
    """

    def __init__(self, capacity: int):
        super().__init__(capacity)
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)

    def choose_gap(self, length: int) -> int | None:
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def count(self, gap: int, delta: int) -> None:
        node = self._leaves + gap
        while node:
            self._tree[node] += delta
            node >>= 1


def write_token_matrices(
    docs: DataFrame,
    token_format: TokenFormat,
    folder: AnyPath,
    rows_per_matrix: int = 32,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Write the documents as matrices to a new ``folder`` and return a DataFrame that reads them.

    Long documents are split, not truncated. Every input row is written, including duplicates and
    rows with a null id. A null or empty text yields only ``end_id``. Empty input yields no matrices.
    """
    if token_format.sequence_length - 1 > np.iinfo(token_format.dtype).max:
        raise ValueError(
            f"the positions of a sequence do not fit the type {token_format.dtype}"
        )
    pieces_df = group_token_pieces(docs, token_format, pieces_per_group).drop("piece")
    batch_size = max(
        1, _IDS_PER_BATCH // (rows_per_matrix * token_format.sequence_length)
    )
    matrices_df = map_batches(
        pieces_df,
        lambda batches: rows_to_batches(
            _build_matrices(token_format, rows_per_matrix, batches), batch_size
        ),
        _MATRIX_SCHEMA,
    )
    target = Location(docs.sparkSession, folder)
    matrices_df.write.parquet(target.path, compression="zstd")
    return target.read_rows(matrices_df.schema)


def load_matrix(row: Mapping) -> dict[str, np.ndarray]:
    """Deserialise a stored row into the input arrays for a training step."""
    shape = row["n_rows"], row["n_columns"]
    return {
        "input_ids": np.frombuffer(row["input_ids"], row["dtype"]).reshape(shape),
        "position_ids": np.frombuffer(row["position_ids"], row["dtype"]).reshape(shape),
        "cu_seqlens": np.array(row["cu_seqlens"], np.int32),
    }


def extract_pieces(matrices_df: DataFrame) -> DataFrame:
    """Return each piece's ``doc_id``, ``start``, ``length``, ``ids`` and location in its matrix."""
    segment = F.col("segment")
    begin = F.get("cu_seqlens", segment)
    end = F.get("cu_seqlens", segment + 1)
    itemsize = (
        F.octet_length("input_ids") / (F.col("n_rows") * F.col("n_columns"))
    ).cast("int")
    return (
        matrices_df.select("*", F.posexplode("starts").alias("segment", "start"))
        .filter(F.isnotnull("start"))
        .select(
            F.get("doc_ids", segment).alias("doc_id"),
            "start",
            (end - begin).cast("bigint").alias("length"),
            F.substring(
                "input_ids", begin * itemsize + 1, (end - begin) * itemsize
            ).alias("ids"),
            "matrix_id",
            F.floor(begin / F.col("n_columns")).cast("int").alias("row"),
            (begin % F.col("n_columns")).alias("offset"),
        )
    )


def _pack_sequences(
    token_format: TokenFormat, pieces: Iterable[tuple]
) -> Iterator[list[tuple]]:
    """Pack one group and yield each sequence's segments. Full sequences are emitted immediately."""
    packer = BestFitPacker(token_format.sequence_length)
    open_sequences = defaultdict(list)
    for doc_id, start, length, ids, _ in pieces:
        sequence_id, offset = packer.place(length)
        open_sequences[sequence_id].append((doc_id, start, length, ids))
        if offset + length == token_format.sequence_length:
            yield open_sequences.pop(sequence_id)
    for segments in open_sequences.values():
        pad_length = token_format.sequence_length - sum(
            length for _, _, length, _ in segments
        )
        yield [
            *segments,
            (
                None,
                None,
                pad_length,
                np.full(pad_length, token_format.end_id, token_format.dtype).tobytes(),
            ),
        ]


def _build_matrices(
    token_format: TokenFormat, rows_per_matrix: int, batches: Batches
) -> Iterator[tuple]:
    for group, pieces in groupby(
        batches_to_rows(batches, _PIECES_PER_BATCH), lambda piece: piece[-1]
    ):
        sequences = _pack_sequences(token_format, pieces)
        matrix_ids = count(group * IDS_PER_GROUP)
        while rows := list(islice(sequences, rows_per_matrix)):
            doc_ids, starts, lengths, ids = zip(*chain.from_iterable(rows))
            positions = (
                segment_indices(np.array(lengths))[1]
                .astype(token_format.dtype)
                .tobytes()
            )
            header = (
                next(matrix_ids),
                len(rows),
                token_format.sequence_length,
                token_format.dtype,
            )
            payload = (
                b"".join(ids),
                positions,
                lengths_to_offsets(lengths).tolist(),
                doc_ids,
                starts,
            )
            yield *header, *payload
