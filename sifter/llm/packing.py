"""Packing documents into training windows by multiway differencing.

Documents become token ids; what fills whole windows is cut off, and the rest of
many documents is shared out over windows by the Karmarkar-Karp method: start
with partial partitions of one piece a window, in order of size, and keep merging
the two most uneven ones with their sums in opposite order, which leaves
near-equal windows. When the fullest window exceeds the capacity, the number of
windows rises by one. Rests are cut into quarters of a window first, as a few
large pieces a window can't be balanced.

Work is done where the documents are read, for as many documents at a time as
fill ``windows_at_once`` windows, so there is no shuffle, and padding is a small
part of each such block.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import default_tokenizer, documents, map_texts
from sifter.llm.tokens import Encoder, id_bytes

ID_BYTES = 4


def difference(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` shared out over ``n_windows`` lists of near-equal sums."""
    heap = []
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for at in range(0, len(order), n_windows):
        own = order[at : at + n_windows]
        sums = np.zeros(n_windows, np.int64)
        sums[: len(own)] = [sizes[i] for i in own]
        members = [[i] for i in own] + [[] for _ in range(n_windows - len(own))]
        heapq.heappush(heap, (-int(sums[0] - sums[-1]), at, sums, members))
    while len(heap) > 1:
        _, at, sums, members = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums = sums + other[::-1]
        members = [a + b for a, b in zip(members, reversed(others), strict=True)]
        down = np.argsort(-sums, kind="stable")
        sums = sums[down]
        heapq.heappush(heap, (-int(sums[0] - sums[-1]), at, sums, [members[i] for i in down]))
    return heap[0][3] if heap else []


def share_out(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, each a list of indexes of ``sizes``."""
    n_windows = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, n_windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return [w for w in windows if w]
        n_windows += 1


class _Packer:
    """Collects pieces until they fill a block of windows, then places them."""

    def __init__(self, capacity: int, windows_at_once: int, first_sequence: int):
        self.capacity, self.most = capacity, capacity * windows_at_once
        self.sequence = first_sequence
        self.rest: list[tuple] = []
        self.rest_ids = 0
        self.placed: list[tuple] = []

    def _place(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            length = len(ids) // ID_BYTES
            self.placed.append((doc_id, start, length, doc_tokens, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES], total)])
        step = max(1, self.capacity // 4)
        for start in range(whole, total, step):
            self.rest.append((doc_id, start, ids[start * ID_BYTES : (start + step) * ID_BYTES], total))
        self.rest_ids += total - whole
        if self.rest_ids >= self.most:
            self.flush()

    def flush(self) -> None:
        for window in share_out([len(ids) // ID_BYTES for _, _, ids, _ in self.rest], self.capacity):
            self._place([self.rest[i] for i in sorted(window)])
        self.rest, self.rest_ids = [], 0

    def take(self) -> dict[str, list]:
        columns = list(zip(*self.placed, strict=True)) or [[]] * len(PIECE_COLUMNS)
        self.placed = []
        return dict(zip(PIECE_COLUMNS, columns, strict=True))


PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    windows_at_once: int = 256,
    rows_at_once: int = 500,
) -> DataFrame:
    """Pack the token ids of all rows into windows of at most ``capacity`` ids.

    Every text's ids are followed by ``end_id``; a NULL or empty text has that id
    alone. Returns one row per piece: doc_id, start (the document's ids before the
    piece), length, doc_tokens (the document's ids), sequence_id, offset (in its
    sequence, without gaps) and ids (little-endian unsigned 32-bit numbers). Each id
    lies in exactly one piece. Repeated rows and NULL ids are packed like others;
    other columns are not read. sequence_id holds the task's number above bit 36.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches):
        encoder = Encoder(definition.value)
        packer = _Packer(capacity, windows_at_once, TaskContext.get().partitionId() << 36)
        end = np.asarray([end_id], "<u4").tobytes()
        for doc_ids, texts in batches:
            for i in range(0, len(doc_ids), rows_at_once):
                for doc_id, text in zip(doc_ids[i : i + rows_at_once], texts[i : i + rows_at_once], strict=True):
                    packer.add(doc_id, id_bytes(encoder.ids(text or "")) + end)
                yield packer.take()
        packer.flush()
        yield packer.take()

    return map_texts(docs, {id_col: "bigint", text_col: "string"}, rows, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    placed = pack_documents(documents(spark, folder), default_tokenizer())
    return placed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
