"""Models, mixing and vector search, on small rows made up for the tests."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from cartlake.llm import brown_lm, mixing, quality, vector_dedup
from cartlake.llm.small_world import SmallWorld
from cartlake.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, source string, size string"


def two_tongues(n, seed):
    """Texts in one of two invented languages that share no words."""
    rng = random.Random(seed)
    tongues = [[f"{a}{b}{end}" for a in "klmnp" for b in "aeiou" for end in ends] for ends in (("ar", "es"), ("und", "ik"))]
    return [" ".join(rng.choices(tongues[i % 2], k=rng.randint(5, 60))) for i in range(n)]


def test_brown_scores(spark):
    texts = [None, "", *two_tongues(300, 1), "Unseen-words only"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    work = Workspace(spark)
    model = brown_lm.fit_brown(docs.where("doc_id < 250"), work)
    rows = {r["doc_id"]: r for r in brown_lm.brown_scores(docs, model, work).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t in tokens[:250] for w in t)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, t in enumerate(tokens):
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / total) for w in t))
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
    held = [rows[i] for i in range(250, 302)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.15 * sum(r["n_tokens"] for r in held)
    beside = brown_lm.fit_brown(docs, work, learn=F.col("doc_id") < 250)
    assert {r["doc_id"]: tuple(r) for r in brown_lm.fitted_scores(beside).collect()} == {i: tuple(r) for i, r in rows.items()}
    nothing = brown_lm.fit_brown(docs.where("false"), work)
    assert brown_lm.brown_scores(docs, nothing, work).where("n_known = 0").count() == len(texts)


@pytest.mark.parametrize("shared", [100_000, 700])
def test_rarer_words_get_the_class_of_their_neighbours(spark, monkeypatch, shared):
    """Two invented languages of 700 words each, all with one ending; most words aren't among the frequent ones."""
    monkeypatch.setattr(brown_lm, "SHARED_COUNTS", shared)
    rng = random.Random(9)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(700)}ing" for _ in range(60)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    work = Workspace(spark)
    model = brown_lm.fit_brown(docs.where("doc_id < 1000"), work)
    held = brown_lm.brown_scores(docs.where("doc_id >= 1000"), model, work).collect()
    assert sum(r["score"] - r["base_score"] for r in held) > 0.2 * sum(r["n_tokens"] for r in held)


def test_exchange_separates_words_that_never_meet():
    """Units 0-9 only follow each other, and so do 10-19."""
    bigrams = np.kron(np.eye(2), np.ones((10, 10))) * 50
    classes = brown_lm.exchange_classes(bigrams, classes=2)
    assert len(set(classes[:10])) == len(set(classes[10:])) == 1 and classes[0] != classes[10]


def test_quality_scores(spark):
    rng = random.Random(3)
    good = two_tongues(400, 5)
    bad = [" ".join([rng.choice(["BUY!!", "$$$", "now"])] * rng.randint(5, 60)) for _ in range(400)]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, None if i % 50 == 0 else 1 - i % 2) for i in range(600)] + [(9999, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, labels, Workspace(spark)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(600, 800)) >= 195
    kept = {r["doc_id"] for r in quality.good_documents(docs, labels, Workspace(spark)).collect()}
    assert kept == {i for i, s in scores.items() if s >= quality.GOOD}
    none = quality.quality_scores(docs, labels.where("false"), Workspace(spark))
    assert none.where("score = 1").count() == len(texts)


def test_isotonic_scores_rise():
    _, steps = quality.isotonic(np.arange(5.0), np.array([0, 3, 1, 4, 4.0]), np.full(5, 4.0))
    assert (np.diff(steps) > 0).all() and len(steps) == 3


def test_mixing(spark):
    rng = random.Random(6)
    sources = ["b", "a", None, "", "c"]
    rows = [(i, None if i % 97 == 0 else "w " * rng.randint(1, 30), rng.choices(sources, (1, 20, 5, 5, 9))[0], "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.plan_mix(docs, Workspace(spark), shard_words=5000)
    taken = {r["id"]: len(r["drawn_by"]) for r in mixing.draws(mix.sized, mix).collect()}
    sizes, got = defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        size = len((text or "").split())
        sizes[source] += size
        got[source] += size * taken[i]
        assert taken[i] <= 3
    target = mixing.target_sizes(sizes, (1, 2, 3), 3)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(got[s] == pytest.approx(target[s], abs=30) and target[s] <= 3 * sizes[s] for s in sources)
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({i: n for i, n in taken.items() if n})
    again = mixing.plan_mix(docs.repartition(7), Workspace(spark), shard_words=5000)
    assert {r["id"]: len(r["drawn_by"]) for r in mixing.draws(again.sized, again).collect()} == taken


def test_one_huge_document_does_not_keep_a_source_from_its_target(spark):
    """Weights 1 and 2 over 40,500 words; source a has a document of 9,000 words and gets 13,500, source b 27,000."""
    rows = [(i, "w " * (9000 if i == 5 else 21), "a", "x") for i in range(501)] + [(1000 + i, "w " * 21, "b", "x") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.plan_mix(docs, Workspace(spark), weights=(1, 2))
    taken = defaultdict(int)
    for r in mixing.draws(mix.sized, mix).collect():
        taken[r["mix_source"]] += r["size"] * len(r["drawn_by"])
    assert taken["a"] == pytest.approx(13_500, rel=0.01) and taken["b"] == pytest.approx(27_000, rel=0.01)


def test_each_shard_is_one_partition(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "s", "x") for i in range(4000)], SCHEMA)
    mix = mixing.plan_mix(docs, Workspace(spark), shard_words=20_000)
    mixed = mixing.mixed_documents(docs, mix)
    sizes = [r[1] for r in mixed.groupBy(F.spark_partition_id()).count().collect()]
    assert mix.shards > 2 and len(sizes) == mix.shards and max(sizes) < 2 * min(sizes)


def test_mixing_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    mix = mixing.plan_mix(docs, Workspace(spark))
    assert mixing.draws(mix.sized, mix).count() == mixing.mixed_documents(docs, mix).count() == 0


def test_quotas_add_up():
    draws = np.array([100, 7, 0, 1])
    quotas = mixing.split_quotas(draws, 5, np.random.default_rng(0))
    assert quotas.shape == (5, 4) and (quotas.sum(0) == draws).all() and np.ptp(quotas.sum(1)) <= 2


def test_near_duplicate_vectors(spark):
    """Several shards for one label, thousands of links among near copies, and vectors that can't be compared."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = centres[rng.integers(0, 60, 3000) ** 2 // 60] + rng.normal(size=(3000, 16)) * rng.choice([0.05, 0.3, 2], (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, vectors[0].tolist(), None),
           (5004, [None] * 16, 0), (5005, [1.0], 0), (5006, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table, Workspace(spark), shard_size=700).collect()}
    assert len(got) == len(rows) + len(odd)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(3000)[:, None] % 2 == np.arange(3000) % 2)
    want = linked.sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(3000)])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    for i, _, _ in odd:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert all(got[r["component_id"]]["kept"] and r["component_id"] <= i for i, r in got.items())
    assert got[300]["component_id"] == got[102]["component_id"]


def test_folds_are_stable(spark):
    from cartlake.llm.jobs import _fold
    rows = spark.range(50).select("id", _fold("id", 10).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 10 for r in rows)


def test_beams_are_audited_without_links_between_shards():
    """Two shards far apart: queries that barely link are still found with the beam that the audit chooses."""
    rng = np.random.default_rng(5)
    units = rng.normal(size=(4000, 24)) + 3 * np.eye(24)[rng.integers(0, 12, 4000)]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    far = -units[:500]
    held = {"graph": SmallWorld(units).to_bytes(), "ids": np.arange(4000).tobytes(),
            "copies": np.ones(4000, np.int64).tobytes(), "units": units.tobytes()}
    shard = vector_dedup.Shard(held)
    beam = vector_dedup.audited_beam(shard, far, 0.93)
    near = units + rng.normal(size=units.shape) * 0.07
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    want = set(zip(*(x.tolist() for x in np.nonzero(near @ units.T >= 0.93))))
    got = set(zip(*(x.tolist() for x in vector_dedup._searched(shard, near, 0.93, beam))))
    assert len(want) > 1000 and got <= want and len(got) >= 0.98 * len(want)
    shard.graph.links[-1][:, 1:] = -1  # a graph with too few links needs a wider beam
    assert vector_dedup.audited_beam(shard, far, 0.93) > beam
