"""Texts rearranged for fill-in-the-middle training, cut and joined as compressed frames."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a frame; a unit longer than this has a frame of its own.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of texts that are rearranged, and percent of these whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the units of a UTF-8 text begin: runs of A-Z and a-z, and every other code point."""
    data = np.frombuffer(text, np.uint8)
    letter, starts = _LETTER[data], (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def _code_points(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def frames_of(text: bytes, size: int = FRAME_BYTES) -> Iterator[tuple[bytes, int, int]]:
    """Cut a text into pieces of whole units; gives each with its units and code points."""
    at = 0
    while at < len(text):
        reach = size
        while True:
            part = text[at:at + reach]
            starts = unit_starts(part)
            if at + reach >= len(text):
                break
            if len(starts) > 1:  # the last unit may go on beyond the part
                part, starts = part[:starts[-1]], starts[:-1]
                break
            reach *= 2
        yield part, len(starts), _code_points(part)
        at += len(part)


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store whole texts as independent zstandard frames that can be read from any unit on.

    Returns the id, ``frames`` (each with its ``data`` and the ``units`` and ``chars`` of
    the text up to its end) and ``marked``, whether the text itself holds a marker. Null
    and empty texts have no frames. Other columns are ignored and rows that repeat an id
    are stored each.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    frame = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            stored, marked = [], []
            for value in batch.column(1):
                text, frames, units, chars = value.as_py(), [], 0, 0
                for part, n, c in frames_of(text):
                    units, chars = units + n, chars + c
                    frames.append({"data": compress(part), "units": units, "chars": chars})
                stored.append(frames)
                marked.append(any(m in text for m in (PREFIX, SUFFIX, MIDDLE)))
            yield pa.record_batch([batch.column(0), pa.array(stored, pa.list_(frame)), pa.array(marked)],
                                  [id_col, "frames", "marked"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                "frames array<struct<data: binary, units: long, chars: long>>, marked boolean")


class _Cutter:
    """Cuts stored frames at units; only a frame that a cut falls into is decompressed."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.ends = [f["units"] for f in frames]
        self.opened: dict[int, bytes] = {}

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in it and code points of the text before a unit."""
        at = bisect_right(self.ends, unit)
        before = self.frames[at - 1] if at else {"units": 0, "chars": 0}
        if unit == before["units"]:
            return at, 0, before["chars"]
        text = self.opened[at] = self.opened.get(at) or zstandard.ZstdDecompressor().decompress(self.frames[at]["data"])
        byte = int(unit_starts(text)[unit - before["units"]])
        return at, byte, before["chars"] + _code_points(text[:byte])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text from one place to another; whole ones are used as they are."""
        compress = zstandard.ZstdCompressor(level=1).compress
        (first, skipped, _), (last, taken, _) = start, end
        if first == last:
            return [compress(self.opened[first][skipped:taken])] if taken > skipped else []
        head = [compress(self.opened[first][skipped:])] if skipped else [self.frames[first]["data"]]
        return head + [f["data"] for f in self.frames[first + 1:last]] + (
            [compress(self.opened[last][:taken])] if taken else [])


def rearranged_texts(framed: DataFrame, key: str = "1", rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                     id_col: str = "doc_id") -> DataFrame:
    """Rearrange stored texts so that a model learns to fill in their middle.

    Two cuts between units part a text into prefix, middle and suffix. The ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (as
    it was); empty texts and those that hold a marker stay plain. Cuts and form
    depend on ``key`` and the id alone, so another key gives the same texts other cuts;
    a null id counts as an empty one. Returns the id, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``: frames whose
    texts, one after another, are the new text with a marker before each part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [zstandard.ZstdCompressor().compress(m) for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            rows = []
            for doc, frames, marked in zip(*(batch.column(c).to_pylist() for c in (id_col, "frames", "marked"))):
                n = frames[-1]["units"] if frames else 0
                digest = hashlib.sha256(f"{key}:{'' if doc is None else doc}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
                if not n or marked or h3 % 100 >= rearranged:
                    rows.append((n, "plain", None, None, [f["data"] for f in frames]))
                    continue
                cutter = _Cutter(frames)
                low, high = (cutter.place(u) for u in sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix = [marks[0], *cutter.between((0, 0, 0), low)]
                suffix = [marks[1], *cutter.between(high, (len(frames), 0, 0))]
                spm = h4 % 100 < suffix_first
                rows.append((n, "spm" if spm else "psm", low[2], high[2] - low[2],
                             (suffix + prefix if spm else prefix + suffix) + [marks[2], *cutter.between(low, high)]))
            n, form, before, inside, output = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch([batch.column(id_col), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                                   pa.array(before, pa.int64()), pa.array(inside, pa.int64()), pa.array(output, pa.list_(pa.binary()))],
                                  [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    return framed.mapInArrow(run, f"`{id_col}` {framed.schema[id_col].dataType.simpleString()}, n long, form string, "
                                  "prefix_chars long, middle_chars long, output array<binary>")


def read_frames(frames: list[bytes]) -> Iterator[bytes]:
    """The text of a list of frames, one frame at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(f) for f in frames)


def original_frames(output: list[bytes], form: str) -> list[bytes]:
    """Frames of the text that was rearranged into ``output``."""
    if form == "plain":
        return output
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        # Texts with a marker stay plain, so only a marker reads like one.
        if len(frame) < 32 and (text := next(read_frames([frame]))) in (PREFIX, SUFFIX, MIDDLE):
            part = parts[text] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def text_digests(texts: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of the new text and of the text restored from it."""
    kept = [c for c in texts.columns if c != "output"]
    fields = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)

    def digest(frames: list[bytes]) -> str:
        found = hashlib.sha256()
        for part in read_frames(frames):
            found.update(part)
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new, old = [], []
            for output, form in zip(batch.column("output"), batch.column("form")):
                frames = output.as_py()
                new.append(digest(frames))
                old.append(new[-1] if form.as_py() == "plain" else digest(original_frames(frames, form.as_py())))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(new, pa.string()), pa.array(old, pa.string())],
                                  [*kept, "output_sha256", "restored_sha256"])

    return texts.mapInArrow(run, f"{fields}, output_sha256 string, restored_sha256 string")
