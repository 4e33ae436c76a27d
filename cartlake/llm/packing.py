"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from struct import pack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm.word_pieces import WordSplitter
from cartlake.llm.worker_memory import hold

#: Words whose ids a Python worker remembers; the memory is emptied when full.
REMEMBERED = 1_000_000
#: Tokens that a task gathers before it packs them.
GATHERED = 8_000_000
ID_BYTES = 4
SEQUENCE_BITS = 33

Piece = tuple[object, int, bytes, int]  # document, start, ids, the document's tokens
SCHEMA = "`{}` {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class TokenIds:
    """Little-endian 32-bit ids of texts, as the ``tokenizers`` library gives them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.splitter = WordSplitter.from_json(definition)
        of_words = json.loads(definition) | {"normalizer": None, "added_tokens": []}
        of_words["pre_tokenizer"] = of_words["pre_tokenizer"]["pretokenizers"][-1]
        self.of_words = Tokenizer.from_str(json.dumps(of_words))  # for words that are cut and normalised
        self.words: dict[str, bytes] = {}
        self.runs: dict[bytes, bytes] = {}

    def _learn(self, runs: set[bytes]) -> None:
        """Encode the new words among runs of bytes without white space; a worker's memory is emptied when full."""
        for known in (self.words, self.runs):
            if len(known) >= REMEMBERED:
                known.clear()
        parts = {run: self.splitter.split(run.decode()) for run in runs}
        new = list({word for words in parts.values() for word in words if word not in self.words})
        for word, found in zip(new, self.of_words.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.words[word] = pack(f"<{len(ids)}I", *ids)
        for run, words in parts.items():
            self.runs[run] = b"".join([self.words[word] for word in words])

    def of(self, text: bytes) -> bytes:
        """Ids of a text (UTF-8).

        No token spans white space, so what stands between it is encoded once and
        then looked up. A text with a special string goes to the library whole.
        """
        if b"<" in text and self.splitter.special.search(text):
            ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        runs = text.split()
        try:
            return b"".join([self.runs[run] for run in runs])
        except KeyError:
            full = len(self.runs) >= REMEMBERED
            self._learn({run for run in runs if full or run not in self.runs})
            return b"".join([self.runs[run] for run in runs])


class OpenWindows:
    """Windows with room left, found by a segment tree over the remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open windows below each node
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of ``need`` or more, and its room."""
        node = need + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """Best-fit decreasing: the items of each window, and each window's remaining room."""
    open_windows, windows, rooms = OpenWindows(capacity), [], []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = open_windows.take(lengths[item]) or (len(windows), capacity)
        if window == len(windows):
            windows.append([])
            rooms.append(capacity)
        windows[window].append(item)
        rooms[window] = room - lengths[item]
        if rooms[window]:
            open_windows.put(window, rooms[window])
    return windows, rooms


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:length * ID_BYTES], total), (doc, start + length, ids[length * ID_BYTES:], total)


def _refill(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Cut pieces so that windows are full; the rest fills windows of a power of two each, which need no padding."""
    left = sum(len(p[2]) for p in pieces) // ID_BYTES
    pieces = pieces[::-1]
    while left:
        size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left, window = left - size, []
        while size:
            piece = pieces.pop()
            if (length := len(piece[2]) // ID_BYTES) > size:
                piece, rest = _cut(piece, size)
                pieces.append(rest)
                length = size
            window.append(piece)
            size -= length
        yield window


def packed(documents: Iterable[tuple[object, bytes]], capacity: int, gathered: int = GATHERED) -> Iterator[list[Piece]]:
    """Sequences of pieces from (document, ids) pairs, holding about ``gathered`` tokens at a time.

    Full windows are cut off long documents first. What is left of them and the
    short documents go by best fit, longest first. Windows that this leaves under
    99% full are taken apart and filled up with cut pieces.
    """
    pieces: list[Piece] = []
    held = 0

    def flush() -> Iterator[list[Piece]]:
        windows, rooms = best_fit([len(p[2]) // ID_BYTES for p in pieces], capacity)
        loose: list[Piece] = []
        for window, room in zip(windows, rooms):
            if room:
                loose += [pieces[i] for i in window] if room > capacity // 100 else []
            if room <= capacity // 100:
                yield [pieces[i] for i in window]
        yield from _refill(loose, capacity)

    for doc, ids in documents:
        total = len(ids) // ID_BYTES
        full = total - total % capacity
        for start in range(0, full, capacity):
            yield [(doc, start, ids[start * ID_BYTES:(start + capacity) * ID_BYTES], total)]
        if full < total:
            pieces.append((doc, full, ids[full * ID_BYTES:], total))
            held += total - full
        if held >= gathered:
            yield from flush()
            pieces, held = [], 0
    yield from flush()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, add ``end_id`` and pack the pieces into sequences of up to ``capacity`` tokens.

    Returns a row per piece: the id, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (with the end
    id), ``sequence_id`` and ``offset`` there. Sequences are at least 99% full or a
    power of two long. A null or empty text is its end id alone. Other columns are
    ignored; rows that repeat an id are packed each. Each task packs its own
    partition, so nothing is shuffled; a ``sequence_id`` starts with the task's
    partition, which a repeated task keeps.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = SCHEMA.format(id_col, rows.schema[0].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        ids_of = hold((TokenIds, definition.value), lambda: TokenIds(definition.value)).of
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        names: list[str] = []
        kinds: list[pa.DataType] = []

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                kinds[:] = [batch.schema.types[0], *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
                names[:] = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                for doc, text in zip(batch.column(0), batch.column(1)):
                    yield doc.as_py(), ids_of(text.as_py()) + end

        out: list[tuple] = []
        for window in packed(documents(), capacity):
            offset = 0
            for doc, start, ids, total in window:
                length = len(ids) // ID_BYTES
                out.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1
            if len(out) >= 2000:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                out = []
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return rows.mapInArrow(run, schema)
