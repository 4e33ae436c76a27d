"""Scoring texts with a class-based bigram language model (Brown et al.)."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace

#: Words that are clustered one by one, and groups of word endings that stand for all other words meanwhile.
FREQUENT, ENDINGS = 512, 255
UNITS = FREQUENT + ENDINGS + 1
END_UNIT = UNITS - 1
CLASSES = 48
#: Counts of this many words go to every task; those of all others are joined.
SHARED_COUNTS = 100_000
#: Added to each word's count, and the share of the class model beside plain word frequencies.
ADDED, CLASS_SHARE = 0.1, 0.98
HELD_WORDS = 500_000
HELD_TOKENS = 500_000
#: Texts whose rarer words a task lists at once.
TEXTS = 256


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, with A-Z as a-z."""
    return (text or b"").lower().split()


def ending_unit(word: bytes) -> int:
    """The unit of a word that isn't a frequent one."""
    return FREQUENT + zlib.crc32(word[-3:]) % ENDINGS


class Units(dict):
    """Number of each word's unit: its own for a frequent word, else its ending's."""

    def __init__(self, frequent: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(frequent))
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
            self.update((w, i) for i, w in enumerate(self.frequent))
        self[word] = unit = ending_unit(word)
        return unit


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in ``text`` (binary); tasks add up their own words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unit_bigrams(docs: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each unit follows each other in all of ``docs``; a text starts after an end and ends with one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_of, counts = Units(frequent), np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            line = [END_UNIT]
            for text in batch.column("text"):
                line += [unit_of[w] for w in words_of(text.as_py())]
                line.append(END_UNIT)
                if len(line) > HELD_WORDS:
                    counts += _pairs(line)
                    line = [END_UNIT]
            counts += _pairs(line)
        found = np.flatnonzero(counts)
        for at in range(0, len(found), 100_000):
            part = found[at:at + 100_000]
            yield pa.record_batch([pa.array(part), pa.array(counts[part])], ["pair", "n"])

    rows = docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(UNITS * UNITS)
    counts[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return counts.reshape(UNITS, UNITS)


def _pairs(line: list[int]) -> np.ndarray:
    units = np.array(line, np.int64)
    return np.bincount(units[:-1] * UNITS + units[1:], minlength=UNITS * UNITS)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """Assign units to classes so that the class bigrams explain the text best.

    Starts with the most frequent units in classes of their own. Then each unit in
    turn moves to the class that raises the likelihood of all bigrams most, until a
    whole sweep moves none.
    """
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(0), kind="stable")
    class_of = np.empty(size, np.int64)
    class_of[order] = np.arange(size) % classes
    member = np.eye(classes)[class_of]
    table = member.T @ bigrams @ member
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            own, itself = class_of[unit], bigrams[unit, unit]
            after = np.bincount(class_of, bigrams[unit], classes)
            before = np.bincount(class_of, bigrams[:, unit], classes)
            after[own] -= itself
            before[own] -= itself
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            rows, columns, old = table.sum(1), table.sum(0), _xlogx(table)
            right = _xlogx(table + after) - old
            left = _xlogx(table + before[:, None]) - old
            gain = right.sum(1) + left.sum(0) - right[each, each] - left[each, each]
            gain += _xlogx(table[each, each] + after + before + itself) - old[each, each]
            gain -= _xlogx(rows + after.sum() + itself) - _xlogx(rows)
            gain -= _xlogx(columns + before.sum() + itself) - _xlogx(columns)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            class_of[unit] = best
            moved += best != own
        if not moved:
            break
    return class_of


def word_classes(docs: DataFrame, frequent: list[bytes], class_of: np.ndarray, bigrams: np.ndarray) -> DataFrame:
    """Count of every word but the frequent ones, and the class that fits its neighbours best.

    A word's neighbours count by the class of their unit, over all of ``docs``. The class
    chosen is the one under which those neighbours and the word are most likely.
    """
    member = np.eye(CLASSES)[class_of]
    table = member.T @ bigrams @ member + 0.5
    after = np.log(table / table.sum(1, keepdims=True))
    fits = np.concatenate([np.log(table / table.sum(1, keepdims=True) / table.sum(0)), after.T])
    slots = 2 * CLASSES
    own = {None: END_UNIT} | {w: i for i, w in enumerate(frequent)}

    def contexts(line: list[bytes | None]) -> pa.RecordBatch:
        number = {w: i for i, w in enumerate(dict.fromkeys(line))}
        words = list(number)
        units = np.array([own[w] if w in own else ending_unit(w) for w in words])
        at = np.fromiter(map(number.__getitem__, line), np.int64, len(line))
        classes, inner = class_of[units][at], np.flatnonzero(units[at] >= FREQUENT)
        inner = inner[at[inner] != number[None]]
        keys, counts = np.unique(np.concatenate([at[inner] * slots + classes[inner - 1],
                                                 at[inner] * slots + CLASSES + classes[inner + 1]]), return_counts=True)
        found, starts = np.unique(keys // slots, return_index=True)
        near = pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), pa.array(counts * slots + keys % slots))
        return pa.record_batch([pa.array([words[i] for i in found], pa.binary()), near], ["word", "near"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = [None]
        for batch in batches:
            for text in batch.column("text"):
                line += words_of(text.as_py())
                line.append(None)
                if len(line) > HELD_TOKENS:
                    yield contexts(line)
                    line = [None]
        yield contexts(line)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the counts of equal words, which follow each other, and choose their classes."""
        held: tuple[bytes, np.ndarray] | None = None

        def decided(words: pa.Array, seen: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([words, pa.array(seen[:, :CLASSES].sum(1).astype(np.int64)),
                                    pa.array((seen @ fits).argmax(1).astype(np.int32))], ["word", "n", "class"])

        for batch in batches:
            if not len(batch):
                continue
            words, near = batch.column("word"), batch.column("near")
            opens = np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
            word = np.cumsum(opens) - 1
            codes, rows = near.flatten().to_numpy(), np.repeat(word, near.value_lengths().to_numpy())
            seen = np.bincount(rows * slots + codes % slots, codes // slots, (word[-1] + 1) * slots).reshape(-1, slots)
            words = words.take(pa.array(np.flatnonzero(opens)))
            if held and held[0] == words[0].as_py():
                seen[0] += held[1]
            elif held:
                yield decided(pa.array([held[0]], pa.binary()), held[1][None])
            held = words[-1].as_py(), seen[-1].copy()  # its counts may go on
            yield decided(words[:-1], seen[:-1])
        if held:
            yield decided(pa.array([held[0]], pa.binary()), held[1][None])

    near = docs.mapInArrow(counted, "word binary, near array<long>")
    return near.repartition("word").sortWithinPartitions("word").mapInArrow(chosen, "word binary, n long, class int")


@dataclass
class BrownModel:
    """Each word's count and class, and how much more likely a class is after another than by itself (log10).

    ``classed`` holds the texts that the model was fitted beside, with the classes of their words.
    """

    words: DataFrame
    shared: list[tuple[bytes, int, int]]
    tokens: int
    total: float
    texts: int
    class_of: np.ndarray
    gains: np.ndarray
    classed: DataFrame


def _classed(rows: DataFrame, words: DataFrame, shared: list[tuple[bytes, int, int]], class_of: np.ndarray,
             work: Workspace) -> DataFrame:
    """The classes of each text's words in order, one byte each, and the counts of its words.

    The counts and classes of the most frequent words are sent to the tasks (a fixed
    number); all other words meet theirs in a join, where no word is frequent any more.
    ``places`` holds those words' positions, counts and classes. A word that the model
    has never seen has no count, and the class of its ending.
    """
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(({w: i for i, (w, _, _) in enumerate(shared)}, np.array([n for _, n, _ in shared] + [0], np.int64),
                              np.array([c for _, _, c in shared] + [0], np.uint8)))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, classes = sent.value
        logs = np.log10(counts + ADDED)
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for batch in (whole.slice(at, TEXTS) for at in range(0, len(whole), TEXTS)):
                sums, lines, places, rare, starts = [], [], [], [], [0]
                for text in batch.column("text"):
                    words = words_of(text.as_py())
                    at = np.array([known.get(w, -1) for w in words], np.int64)
                    line, missing = classes[at], np.flatnonzero(at < 0)
                    others = [words[i] for i in missing]
                    line[missing] = class_of[np.array([ending_unit(w) for w in others], np.int64)]
                    sums.append(float(logs[at[at >= 0]].sum()))
                    lines.append(line.tobytes())
                    places.append(missing)
                    rare += others
                    starts.append(len(rare))
                found = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([np.empty(0, np.int64), *places]), pa.int32()), pa.array(rare, pa.binary())], ["at", "word"])
                yield pa.record_batch(
                    [pa.array(range(row, row + len(batch)), pa.int64()), batch.column("id"), pa.array(sums, pa.float64()),
                     pa.array(lines, pa.binary()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found)],
                    ["row", "id", "shared", "classes", "rare"])
                row += len(batch)

    kept = work.keep(rows.mapInArrow(
        run, f"row long, id {kind}, shared double, classes binary, rare array<struct<at:int,word:binary>>"))
    places = (kept.select("row", F.inline("rare")).join(words, "word", "left").groupBy("row")
              .agg(F.collect_list(F.struct("at", "n", "class")).alias("places")))
    classed = work.keep(kept.select("row", "id", "shared", "classes").join(places, "row", "left").drop("row"))
    work.drop(kept)
    return classed


def _lines(batch: pa.RecordBatch, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of each text between two ends, and the counts of its joined words (0 for unseen ones)."""
    places = batch.column("places")
    flat, sizes = places.flatten(), places.value_lengths().fill_null(0).to_numpy()
    at, n, found = (flat.field(k).fill_null(-1).to_numpy() for k in ("at", "n", "class"))
    first = 0
    for classes, size in zip(batch.column("classes"), sizes):
        line = np.frombuffer(bytes([end]) + classes.as_py() + bytes([end]), np.uint8).astype(np.int64)
        mine = slice(first, first + size)
        seen = n[mine] >= 0
        line[at[mine][seen] + 1] = found[mine][seen]
        first += size
        yield line, np.maximum(n[mine], 0)


def fit_brown(docs: DataFrame, work: Workspace, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> BrownModel:
    """Learn from every whole text of ``docs`` for which ``learn`` is true (default: all).

    All counts cover the whole corpus. The exchange runs on a table of fixed size: the most
    frequent words count one by one, all others by their ending. Then each other word gets the
    class that its own neighbours fit best, and the class bigrams are counted anew with every
    word's class. A word's share of its class is by its own exact count. Words are classed once
    in all of ``docs``, so that ``fitted_scores`` need not read the texts again.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), learn.alias("learn")).alias("id"), F.col(text_col).cast("binary").alias("text"))
    docs = rows.where("id.learn").select("text")
    top = [(bytes(r["word"]), r["n"]) for r in word_counts(docs).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    frequent = [w for w, _ in top]
    bigrams = unit_bigrams(docs, frequent)
    class_of = exchange_classes(bigrams)
    own = docs.sparkSession.createDataFrame([(w, n, int(c)) for (w, n), c in zip(top, class_of)], "word binary, n long, class int")
    words = work.keep(word_classes(docs, frequent, class_of, bigrams).unionByName(own))
    shared = [(bytes(r["word"]), r["n"], r["class"]) for r in
              words.orderBy(F.desc("n"), "word").limit(SHARED_COUNTS).toLocalIterator()]
    end = int(class_of[END_UNIT])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for line, _ in _lines(batch, end):
                counts += np.bincount(line[:-1] * CLASSES + line[1:], minlength=CLASSES * CLASSES)
        yield pa.record_batch([pa.array(range(CLASSES * CLASSES)), pa.array(counts)], ["pair", "n"])

    follows = np.zeros(CLASSES * CLASSES)
    classed = _classed(rows, words, shared, class_of, work)
    for r in classed.where("id.learn").select("classes", "places").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        follows[r["pair"]] = r["n"]
    follows = follows.reshape(CLASSES, CLASSES)
    tokens, texts = int(bigrams.sum()), int(bigrams[:, END_UNIT].sum())
    size, vocabulary = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        size[r["class"]], vocabulary[r["class"]] = r["n"], r["words"]
    # An empty batch counts no text, but each batch starts after an end.
    size[end] += texts
    vocabulary[end] += texts > 0
    total = tokens + ADDED * (vocabulary.sum() + 1)
    mass = (size + ADDED * vocabulary + ADDED) / total  # with one unseen word in each class
    whole = mass.sum()
    mass /= whole
    chance = (follows + CLASSES * mass) / (follows.sum(1, keepdims=True) + CLASSES)
    gains = np.log10((CLASS_SHARE * chance / mass + 1 - CLASS_SHARE) / whole)  # all words then add up to 1
    return BrownModel(words, shared, tokens, total, texts, class_of, gains, classed)


def brown_scores(docs: DataFrame, model: BrownModel, work: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, by word frequencies and by the class model.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that the model
    has counted), ``base_score`` and ``score``. Null and empty texts are an end alone.
    Other columns are ignored and rows that repeat an id are scored each.

    A word's probability is its class's after the previous class, times its share of
    the class; the share follows its smoothed frequency. So ``score`` is ``base_score``
    plus a gain for each pair of classes, which every task knows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return _scores(_classed(rows, model.words, model.shared, model.class_of, work), model).withColumnRenamed("id", id_col)


def fitted_scores(model: BrownModel, id_col: str = "doc_id") -> DataFrame:
    """``brown_scores`` of all texts that the model was fitted with, those that it did not learn from included."""
    return _scores(model.classed.withColumn("id", F.col("id.id")), model).withColumnRenamed("id", id_col)


def _scores(classed: DataFrame, model: BrownModel) -> DataFrame:
    kind = classed.schema["id"].dataType.simpleString()
    end, gains, scale = int(model.class_of[END_UNIT]), model.gains.ravel(), math.log10(model.total)
    last, no_end = math.log10(model.texts + ADDED), int(not model.texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, known, base, score = [], [], [], []
            for (line, counts), shared in zip(_lines(batch, end), batch.column("shared").to_pylist()):
                sizes.append(len(line) - 1)
                known.append(len(line) - 1 - int((counts == 0).sum()) - no_end)
                base.append(shared + float(np.log10(np.sort(counts) + ADDED).sum()) + last - scale * (len(line) - 1))
                score.append(base[-1] + float(gains[line[:-1] * CLASSES + line[1:]].sum()))
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()),
                                   pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                                  ["id", "n_tokens", "n_known", "base_score", "score"])

    return classed.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
