"""Grouping spelling variants: rare words beside frequent ones that differ by one letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace

#: Letters and occurrences that a word needs, and how many times more frequent a word's form must be.
LEAST_LENGTH, LEAST_COUNT, TIMES = 7, 2, 10
#: Distinct words that a task counts or compares at once.
HELD_WORDS = 500_000
BLOCK_WORDS = 50_000
#: Words that share the same letters outside a gap; larger groups get a smaller gap.
GROUP_WORDS = 10_000
FAR = 2


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, text_col: str = "text") -> DataFrame:
    """How often each run of Latin letters (A-Z as a-z, others as they are) stands in all texts."""
    runs = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF]){%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            batch = pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall((text.as_py() or b"").lower()))
                if len(counts) > HELD_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _gaps(words: DataFrame, group_words: int, work: Workspace) -> DataFrame:
    """Group words so that each pair with one edit between them meets in exactly one group.

    Of a pair, let ``m`` be the shorter length and ``p`` the letters that both begin
    with. A group holds words of ``m`` or ``m`` + 1 letters with the same first ``low``
    letters and the same last ones from ``high`` on; its pairs have ``low <= p < high``.
    The gap between starts as half of the word and is halved again, in all groups of more
    than ``group_words`` words, until it is one letter.
    """
    length = F.length("word")
    wide = (words.withColumn("m", F.explode(F.array(length, length - 1)))
            .withColumn("cut", F.expr("m div 2"))
            .select("word", "n", "m", F.explode(F.array(F.struct(F.lit(0).alias("low"), F.col("cut").alias("high")),
                                                        F.struct(F.col("cut").alias("low"), (F.col("m") + 1).alias("high")))).alias("gap"))
            .where("gap.low < gap.high").select("word", "n", "m", "gap.low", "gap.high"))

    def keyed(rows: DataFrame) -> DataFrame:
        tail = F.greatest(F.col("m") - F.col("high"), F.lit(0))
        return rows.withColumn("key", F.concat_ws(" ", "m", "low", "high", F.left("word", F.col("low")), F.right("word", tail)))

    rows, done = work.keep(keyed(wide)), []
    while True:
        large = rows.where("high - low > 1").groupBy("key").count().where(F.col("count") > group_words).select("key")
        large = work.keep(large)
        if large.isEmpty():
            return _union([*done, rows])
        done.append(rows.join(large, "key", "left_anti"))
        half = F.expr("(low + high) div 2")
        halves = F.explode(F.array(F.struct(F.col("low"), half.alias("high")), F.struct(half.alias("low"), F.col("high"))))
        rows = work.keep(keyed(rows.join(large, "key", "left_semi").select("word", "n", "m", halves.alias("gap"))
                               .select("word", "n", "m", "gap.low", "gap.high")))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def one_edit_pairs(words: list[str], group: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words (as positions) of one group that differ by one inserted, deleted or replaced letter.

    ``words`` are sorted within each group. They are scanned by growing prefix: words that
    begin alike form a range of the sorted list, given by the letters that neighbours share.
    For a range and a word there is one row of their edit matrix, of which three cells can
    hold one edit or less. It is worked out once for the whole range, from that of the
    range around it, and a range is left when its row holds more than one edit.
    """
    size = np.array([len(w) for w in words])
    letters = np.frombuffer(("".join(words) + "\0\0").encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(size)])[:-1]

    def letter(word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        inside = (at >= 0) & (at < size[word])
        return np.where(inside, letters[np.where(inside, first[word] + at, 0)], 0)

    everyone = np.arange(len(words))
    opens = np.concatenate([[True], group[1:] != group[:-1]])
    shared = np.where(opens, -1, 0)
    same = np.flatnonzero(~opens)
    while len(same):
        depth = shared[same[0]]
        same = same[(letter(same, depth) == letter(same - 1, depth)) & (size[same] > depth) & (size[same - 1] > depth)]
        shared[same] += 1
    starts = np.flatnonzero(opens)
    begin = starts[np.cumsum(opens) - 1]
    end = np.append(starts[1:], len(words))[np.cumsum(opens) - 1]

    left, right = [], []
    query = start = stop = row0 = row1 = row2 = np.empty(0, np.int64)
    for depth in range(int(low.min()), int(size.max()) + 1):
        new = everyone[low == depth]  # the group's words begin alike up to here
        query, start, stop = np.append(query, new), np.append(start, begin[new]), np.append(stop, end[new])
        row0 = np.append(row0, np.full(len(new), 1 if depth else FAR))
        row1 = np.append(row1, np.zeros(len(new), np.int64))
        row2 = np.append(row2, np.where(size[new] > depth, 1, FAR))
        # Words that share more with the query belong to the group of another gap; of each pair, the first looks for the second.
        going = (stop - 1 > query) & ~((high[query] == depth) & (start <= query))
        query, start, stop, row0, row1, row2 = (a[going] for a in (query, start, stop, row0, row1, row2))
        if not len(query):
            continue
        off = size[query] - depth
        edits = np.select([off == -1, off == 0, off == 1], [row0, row1, row2], FAR)
        found = (size[start] == depth) & (edits == 1) & (start > query)
        left.append(query[found])
        right.append(start[found])

        bounds = np.append(np.flatnonzero(shared <= depth), len(words))
        low_child, high_child = np.searchsorted(bounds, start), np.searchsorted(bounds, stop)
        parts = high_child - low_child
        parent = np.repeat(np.arange(len(query)), parts)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts) + low_child[parent]
        start, stop = bounds[child], bounds[child + 1]
        useful = (stop - 1 > query[parent]) & (size[start] > depth)
        parent, start, stop = parent[useful], start[useful], stop[useful]
        query = query[parent]
        now = letters[first[start] + depth]
        next0 = np.minimum(row0[parent] + (now != letter(query, depth - 1)), row1[parent] + 1)
        next1 = np.minimum(np.minimum(row1[parent] + (now != letter(query, depth)), row2[parent] + 1), next0 + 1)
        next1[size[query] < depth + 1] = FAR
        next2 = np.minimum(row2[parent] + (now != letter(query, depth + 1)), next1 + 1)
        next2[size[query] < depth + 2] = FAR
        near = np.minimum(np.minimum(next0, next1), next2) < FAR
        query, start, stop, row0, row1, row2 = (a[near] for a in (query, start, stop, next0, next1, next2))
    return np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])


def near_words(words: DataFrame, work: Workspace, group_words: int = GROUP_WORDS) -> DataFrame:
    """Of each word with near ones: their number ``n_near``, and the most frequent one with its count.

    ``words`` has distinct ``word``s and their counts ``n``. Of equally frequent near words
    the smallest counts, in code-point order.
    """
    def compared(rows: pa.Table) -> pa.RecordBatch:
        names, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        m, group = rows["m"].to_numpy(), rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        a, b = one_edit_pairs(names, group, rows["low"].to_numpy(), rows["high"].to_numpy())
        sizes = np.array([len(w) for w in names])
        shorter = np.minimum(sizes[a], sizes[b]) == m[a]
        word, other = np.concatenate([a[shorter], b[shorter]]), np.concatenate([b[shorter], a[shorter]])
        order = np.lexsort((other, -n[other], word))
        word, other = word[order], other[order]
        word, at, near = np.unique(word, return_index=True, return_counts=True)
        best = other[at]
        return pa.record_batch([pa.array([names[i] for i in word], pa.string()), pa.array(near, pa.int64()),
                                pa.array([names[i] for i in best], pa.string()), pa.array(n[best], pa.int64())],
                               ["word", "n_near", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < BLOCK_WORDS:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["key"].combine_chunks()
            last = keys.index(keys[-1]).as_py()  # the last group may go on
            if last:
                yield compared(rows.slice(0, last))
            held = rows.slice(last).to_batches()
        if sum(map(len, held)):
            yield compared(pa.Table.from_batches(held))

    grouped = _gaps(words, group_words, work).repartition("key").sortWithinPartitions("key", "word")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return (grouped.mapInArrow(run, "word string, n_near long, near string, near_n long").groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """The last word that each word's forms lead to; each round doubles the steps followed.

    A form is more frequent than its word, so no chain comes back to itself.
    """
    links = work.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = work.keep(links.join(onward, "root", "left"))
        if longer.where("further is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, work: Workspace, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES, group_words: int = GROUP_WORDS, text_col: str = "text") -> DataFrame:
    """Every word of ``least_length`` letters or more with the form that it is a rare variant of.

    Words are runs of A-Z, a-z and the letters from U+00C0 to U+00FF, with A-Z as a-z; those
    that occur fewer than ``least_count`` times in all of ``docs`` are left out. Near words
    differ by one inserted, deleted or replaced letter. A word's ``form`` is its most frequent
    near word, if that is at least ``times`` as frequent, else null; ``root`` is where the
    forms lead, the word itself without one. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words; other columns and ids
    don't matter, and an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its word")
    words = work.keep(word_counts(docs, least_length, text_col).where(F.col("n") >= least_count))
    found = words.join(near_words(words, work, group_words), "word", "left")
    chosen = F.col("near_n") >= times * F.col("n")
    found = work.keep(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("near")).alias("form"),
                                   F.when(chosen, F.col("near_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"), work)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
