"""Removing passages of lines that repeat across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.id_filter import with_filter
from cartlake.llm.worker_memory import release
from cartlake.llm.workspace import Workspace

#: Words of a repeated passage of two lines or more, and of a single repeated line.
PASSAGE_WORDS, LINE_WORDS = 25, 50
#: Words of the run of lines from which one chunk is taken.
RUN_WORDS = 40
_FACTOR, _ALL = 0x9E3779B97F4A7C15, (1 << 64) - 1


def chunks(lines: list[bytes], passage_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS,
           run_words: int = RUN_WORDS) -> dict[int, tuple[int, int]]:
    """Cut chunks out of a text where its content says so: first line -> end and hash.

    A chunk is the shortest passage from a line on that is long enough to be removed. Of the
    chunks in each run of lines with ``run_words``, the one with the smallest hash is taken. It
    depends on nothing outside that run, so every passage of that many words, in two lines or
    more, yields the same chunk wherever it stands. A chunk's hash rolls over its lines' hashes.
    """
    rows, total, rolled = [], 0, 0  # written lines with the words and the hash before them
    for at, line in enumerate(lines):
        if n := len(line.split()):
            rows.append((at, total, rolled))
            total, rolled = total + n, (rolled * _FACTOR + xxhash.xxh64_intdigest(line) + 1) & _ALL
    rows.append((len(lines), total, rolled))
    powers, passages, end = [1], [], 0
    for at in range(len(rows) - 1):
        end = max(end, at + 1)
        while end < len(rows) and rows[end][1] - rows[at][1] < (passage_words if end > at + 1 else line_words):
            end += 1
        if end == len(rows):
            break
        while len(powers) <= end - at:
            powers.append(powers[-1] * _FACTOR & _ALL)
        passages.append((((rows[end][2] - rows[at][2] * powers[end - at]) * _FACTOR) & _ALL, at, end))
        if end == at + 2:
            end -= 1  # the next line may be a passage by itself
    found: dict[int, tuple[int, int]] = {}
    best: tuple[int, int, int] | None = None
    reach = end = 0
    for at, (_, _, own_end) in enumerate(passages):
        end = max(end, own_end)
        while end < len(rows) and rows[end][1] - rows[at][1] < run_words:
            end += 1
        if end == len(rows):
            break
        if best and best[1] < at:
            best, reach = None, at
        while reach < len(passages) and passages[reach][2] <= end:
            best = min(best or passages[reach], passages[reach])
            reach += 1
        found[rows[best[1]][0]] = rows[best[2] - 1][0] + 1, best[0]
    return found


def _excerpt(lines: list[bytes], first: int, end: int, context: int) -> tuple[int, bytes]:
    """Lines of a text with up to ``context`` words on both sides, and the number of the first one."""
    start, stop, words = first, end, 0
    while start and words < context:
        start -= 1
        words += len(lines[start].split())
    words = 0
    while stop < len(lines) and words < context:
        words += len(lines[stop].split())
        stop += 1
    return start, b"\n".join(lines[start:stop])


def _without(text: bytes, known: list[dict], passage_words: int, line_words: int) -> bytes:
    """A text without the passages whose lines equal those of earlier ones."""
    lines, drop = text.splitlines(), set()
    for k in known:
        copy, begin = k["copy"].split(b"\n"), k["begin"] + k["shift"]
        at, stop = max(begin, 0), min(begin + len(copy), len(lines))
        while at < stop:
            end = at
            while end < stop and lines[end] == copy[end - begin]:
                end += 1
            written = [i for i in range(at, end) if lines[i].strip()]
            if written and sum(len(lines[i].split()) for i in written) >= (passage_words if len(written) > 1 else line_words):
                drop.update(range(written[0], written[-1] + 1))  # blank lines at the edges still part what stays
            at = end + 1
    if not drop:
        return text
    rest = b"".join(line for at, line in enumerate(text.splitlines(keepends=True)) if at not in drop)
    return rest if rest.strip() else b""


def remove_repeated_passages(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage of lines.

    Returns every row with its own columns; only the text changes, and a text of nothing but
    repeated passages becomes empty. The first occurrence is the one with the smallest id, then
    the earliest in the text. A passage is a run of equal lines with ``passage_words`` or more, or
    one line with ``line_words``. Chunks with equal hashes show where a text may be like the first
    one with the chunk; what goes is decided by comparing the bytes of all lines around it, apart
    from the line ends. So no run of ``line_words`` or more stays that an earlier text has; fewer
    words may, if the lines beside them occur still earlier. Null and
    empty texts stay as they are. Ids must be unique: of rows that repeat one, each keeps or loses
    the same passages. Rows with a null id stay unchanged.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "id is not null and text is not null")
    kind = keyed.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            rows = [(row, first, end - first, hashed - (1 << 63)) for row, text in enumerate(batch.column("text"))
                    for first, (end, hashed) in chunks(text.as_py().splitlines(), passage_words, line_words).items()]
            at, starts, sizes, hashes = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([batch.column("id").take(pa.array(at, pa.int64())), pa.array(starts, pa.int32()),
                                   pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64())], ["id", "start", "size", "chunk"])

    found = work.keep(keyed.mapInArrow(cut, f"id {kind}, start int, size int, chunk long"))
    place = F.struct("id", "start")
    repeated = (found.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select("chunk", F.col("first.id").alias("source"), F.col("first.start").alias("first")))
    alike = work.keep(
        found.join(repeated, "chunk").where("id != source or start != first")
        .groupBy("id", "source", (F.col("start") - F.col("first")).alias("shift"))
        .agg(F.min("first").alias("first"), F.max(F.col("first") + F.col("size")).alias("end")))
    places = work.keep(alike.select("source", "first", "end").distinct())

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted"))):
                lines = text.as_py().splitlines()
                rows += [(row, w["first"], w["end"], *_excerpt(lines, w["first"], w["end"], line_words)) for w in wanted.as_py()]
            at, firsts, ends, begins, copies = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array(firsts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(begins, pa.int32()), pa.array(copies, pa.binary())], ["source", "first", "end", "begin", "copy"])

    # Only texts that hold or supply a repeated chunk are shuffled.
    wanted = places.groupBy(F.col("source").alias("id")).agg(F.collect_list(F.struct("first", "end")).alias("wanted"))
    sources = with_filter(keyed, places.select("source")).where("may_match").select("id", "text")
    copies = sources.join(wanted, "id").mapInArrow(
        excerpts, f"source {kind}, first int, end int, begin int, copy binary").dropDuplicates(["source", "first", "end"])
    known = (alike.join(copies, ["source", "first", "end"]).groupBy("id")
             .agg(F.collect_list(F.struct("shift", "begin", "copy")).alias("known")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() and (_without(text.as_py(), known.as_py(), passage_words, line_words) if known.is_valid else text.as_py())
                     for text, known in zip(batch.column("text"), batch.column("known"))]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.binary())], ["row", "text"])

    others = [c for c in docs.columns if c != text_col]
    rows = with_filter(docs.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")),
                       alike.select("id"))
    changed = rows.where("may_match").select("id", "row", "text").join(known, "id", "left").select("row", "text", "known")
    changed = changed.mapInArrow(cleaned, f"row {changed.schema['row'].dataType.simpleString()}, text binary")
    return (rows.where("not may_match").select("row", "text").unionByName(changed)
            .select("row.*", F.col("text").cast("string").alias(text_col)).select(*docs.columns))
