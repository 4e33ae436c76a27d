"""Counting the tokens of texts under a byte-pair encoding, without making the tokens."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.word_pieces import WordSplitter
from cartlake.llm.worker_memory import hold

#: Words whose counts a Python worker remembers; the memory is emptied when full.
REMEMBERED = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the file's merges: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter(dict):
    """Tokens of each run of bytes between white space; those not seen lately are merged when asked for."""

    def __init__(self, definition: dict):
        super().__init__()
        self.splitter = WordSplitter(definition)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(definition["model"]["merges"])}
        self.suffix = definition["model"]["end_of_word_suffix"] or ""
        self.letters = _byte_letters()
        self.words: dict[str, int] = {}

    def __missing__(self, run: bytes) -> int:
        for known in (self, self.words):
            if len(known) >= REMEMBERED:
                known.clear()
        count = 0
        for word in self.splitter.split(run.decode()):
            if (symbols := self.words.get(word)) is None:
                self.words[word] = symbols = self.merged(word)
            count += symbols
        self[run] = count
        return count

    def merged(self, word: str) -> int:
        """Symbols left of a word: its bytes less the merges that apply.

        The symbols form a linked list. A heap holds the adjacent pairs that can
        merge; the pair of the lowest rank, the leftmost first, is merged each time
        and its new neighbours join the heap. Entries whose symbols have changed
        since are skipped.
        """
        symbols: list[str | None] = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        size = len(symbols)
        after = [*range(1, size), -1]
        before = [*range(-1, size - 1)]
        ranks = self.ranks
        heap = [(rank, i) for i in range(size - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if right < 0 or symbols[left] is None or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = following = after[right]
            merges += 1
            if following >= 0:
                before[following] = left
                if (new := ranks.get((symbols[left], symbols[following]))) is not None:
                    heapq.heappush(heap, (new, left))
            if (previous := before[left]) >= 0 and (new := ranks.get((symbols[previous], symbols[left]))) is not None:
                heapq.heappush(heap, (new, previous))
        return size - merges

    def count(self, text: bytes) -> int:
        """Tokens of a whole text (UTF-8); a special string in it is one token."""
        parts = self.splitter.special.split(text) if b"<" in text else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, part.split())) for part in parts)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without begin or end tokens.

    Null and empty texts have 0 of both. Other columns are ignored and rows that
    repeat an id are counted each. ``tokenizer_file`` is a ``tokenizers`` JSON file
    of a byte-level BPE with word ends; the driver reads it and Spark ships it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = hold((TokenCounter, definition.value), lambda: TokenCounter(json.loads(definition.value)))
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                  [id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), text.cast("binary").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
