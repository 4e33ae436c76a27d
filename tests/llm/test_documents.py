"""Document operators against plain-Python versions, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cartlake.llm import exact_dedup, license_scan, line_dedup, packing, simhash, token_counts
from cartlake.llm.components import connected_components
from cartlake.llm.id_filter import with_filter
from cartlake.llm.word_pieces import tokenizer_path
from cartlake.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, id string, length int"


@pytest.fixture(scope="module")
def texts():
    """Rows with nulls, empty, long and repeated texts, special strings and odd letters."""
    rng = random.Random(4)
    words = ["the", "River", "runs", "ΑΣ", "naïve", "don't", "x9", "中文", "a b", "!!", "<|endoftext|>", "İ"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    return [None, "", " \n\t", "one two", "One\t\n two", "x" * 5000, " ".join(rng.choices(words, k=9000)), *made, made[0], made[1] + " more"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, None, "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_exact_duplicates(spark, docs, texts, empty):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    ids = defaultdict(list)
    for i, t in enumerate(norm):
        ids[t].append(3 * i)
    for tracked in (8, 4096):  # with frequent digests split off, and with none
        got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, Workspace(spark), tracked=tracked).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(norm):
            row = got[3 * i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[t][0], len(ids[t]), ids[t][0] == 3 * i)
            assert row["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty, Workspace(spark)).count() == 0


def test_token_counts_and_packing_agree_with_the_library(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {3 * i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    counts = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, path).collect()}
    assert counts == {3 * i: (len((t or "").encode()), len(ids[3 * i])) for i, t in enumerate(texts)}
    back, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs, path, 2, capacity=256).collect():
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
        back[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, pieces in back.items():
        assert [i for start in sorted(pieces) for i in pieces[start]] == [*ids[doc], 2]
    assert set(back) == set(ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and (end >= 254 or end & (end - 1) == 0)
    assert token_counts.token_counts(empty, path).count() == packing.pack_documents(empty, path, 2).count() == 0


def test_very_long_documents_are_cut_once():
    """Full windows come off in order, and what is left joins the short documents."""
    ids = np.arange(1_000_003, dtype="<u4").tobytes()
    windows = list(packing.packed([("long", ids), ("short", ids[:40])], 64))
    pieces = sorted((start, part) for window in windows for doc, start, part, total in window if doc == "long" and total == 1_000_003)
    assert b"".join(part for _, part in pieces) == ids and all(len(part) <= 256 for _, part in pieces)
    assert [start for start, _ in pieces] == np.cumsum([0, *[len(part) // 4 for _, part in pieces]])[:-1].tolist()
    lengths = [sum(len(part) // 4 for _, _, part, _ in window) for window in windows]
    assert lengths == [64] * (1_000_003 // 64) + [8, 4, 1]  # 3 ids and 10 are left, in powers of two


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, 99) for _ in range(300)]
    windows, rooms = packing.best_fit(lengths, 100)
    want = []
    for length in sorted(lengths, reverse=True):
        fitting = [w for w in want if w[0] >= length]
        window = min(fitting) if fitting else [100]
        if not fitting:
            want.append(window)
        window[0] -= length
    assert sorted(rooms) == sorted(w[0] for w in want)
    assert sorted(i for w in windows for i in w) == list(range(300))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, texts, empty):
    prints = [plain_fingerprint(t) for t in texts]
    want = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs, Workspace(spark)).collect()}
    assert got == {3 * i: (f"{p:016x}", 3 * want[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(empty, Workspace(spark)).count() == 0


@pytest.mark.parametrize("dense", [3, 500])
def test_fingerprint_links_join_all_close_pairs(spark, dense):
    """Fingerprints in clumps and chains; with few members a bucket already counts as crowded."""
    rng = random.Random(dense)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):
        point = rng.getrandbits(64)
        for _ in range(15):
            prints.append(point)
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                point ^= 1 << bit
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    work = Workspace(spark)
    links = simhash.fingerprint_links(nodes, work, dense=dense)
    for r in links.collect():
        assert (prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 4
    got = {r["node"]: r["component"] for r in connected_components(links, work).collect()}
    want = components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert [got.get(i, i) for i in range(len(prints))] == want


def test_connected_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    pairs += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    linked = {frozenset(p) for p in pairs}
    want = components(300, lambda i, j: frozenset((i, j)) in linked)
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long"), Workspace(spark)).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: c for i, c in enumerate(want) if i != c}


def test_repeated_passages_go_and_the_rest_stays(spark, empty):
    shared = " ".join(f"shared{i}" for i in range(60))
    block = "\n".join(f"boilerplate line {i}" for i in range(40))
    texts = {1: f"first\n{shared}\nend", 2: f"other start\n{shared}", 3: "clean text\nof two lines", 4: None, 5: "",
             6: f"own words\n{block}\ntail six", 7: f"quite other words\n{block}\ntail seven", 8: f"{shared}\r\n{shared}"}
    docs = spark.createDataFrame([(i, t, None, "s", "x", i) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(docs, Workspace(spark)).collect()}
    assert all(got[i]["text"] == texts[i] for i in (1, 3, 4, 5, 6))
    assert got[2]["text"] == "other start\n" and got[8]["text"] == ""
    assert got[7]["text"].startswith("quite other words") and got[7]["text"].endswith("tail seven")
    assert got[7]["text"].count("boilerplate") == 0 and got[7]["length"] == 7
    assert line_dedup.remove_repeated_passages(empty, Workspace(spark)).count() == 0


def test_passages_of_short_lines_go_whole(spark):
    """Between own lines, at any length from 50 words on, whatever the lines' lengths; shorter ones stay or go whole."""
    rng = random.Random(11)
    texts, want = {}, {}
    for n in range(60):
        passage, words = [], 0
        while words < 50 + n:
            passage.append(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice((0, 1, 4, 12, 30)))))
            words += len(passage[-1].split())
        passage = [f"p{n}", *passage]
        for i in (n, 100 + n):
            texts[i] = "\n".join([f"own {i}", "", *passage, "", f"tail {i}"])
        want |= {n: texts[n], 100 + n: f"own {100 + n}\n\n\ntail {100 + n}"}
    few = "\n".join(f"line {i}" for i in range(20))
    texts |= {200: f"a\n{few}\nb", 201: f"c\n{few}\nd", 202: f"{texts[0]}\n\n"}
    want |= {200: texts[200], 201: "c\nd", 202: ""}
    docs = spark.createDataFrame([(i, t, None, "s", "x", i) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(docs, Workspace(spark)).collect()}
    assert got == want


def test_every_passage_yields_a_chunk_wherever_it_stands():
    rng = random.Random(12)

    def lines(n):
        return [b" ".join(b"%d" % rng.randrange(10**6) for _ in range(rng.choice((0, 1, 5, 20, 60)))) for _ in range(n)]

    for _ in range(300):
        passage = lines(rng.randrange(1, 30))
        if sum(len(line.split()) for line in passage) < 50:
            continue
        found = []
        for before in (rng.randrange(9), 0, rng.randrange(9)):
            cut = line_dedup.chunks([*lines(before), *passage, *lines(rng.randrange(9))])
            found.append({(at - before, end - before, hashed) for at, (end, hashed) in cut.items()
                          if before <= at and end <= before + len(passage)})
        assert set.intersection(*found)


def test_passages_equal_a_search_of_all_pairs_of_lines(spark):
    """Texts cut from a few common passages, with lines that repeat within a text too."""
    rng = random.Random(3)
    pool = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice((0, 3, 9, 30, 55)))) or " " * n for n in range(60)]
    texts = []
    for i in range(60):
        lines = [f"own {i}"]
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(60)
            lines += [*pool[at:at + rng.randint(1, 9)], f"own {i} {rng.random()}"]
        texts.append(lines)

    def repeated(i, kept, words, line_words):
        """Lines of text i in runs that an earlier place has too."""
        drop = set()
        for j in range(i + 1):
            for shift in range(1 - len(texts[j]), len(texts[i])):
                if i == j and shift <= 0:
                    continue
                run = []
                for at in range(len(texts[i]) + 1):
                    if at in kept and 0 <= at - shift < len(texts[j]) and texts[i][at] == texts[j][at - shift]:
                        run.append(at)
                        continue
                    written = [k for k in run if texts[i][k].strip()]
                    if written and sum(len(texts[i][k].split()) for k in written) >= (words if len(written) > 1 else line_words):
                        drop.update(range(written[0], written[-1] + 1))
                    run = []
        return drop

    docs = spark.createDataFrame([(i, "\n".join(t), None, "s", "x", i) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(docs, Workspace(spark)).collect()}
    for i, lines in enumerate(texts):
        left, kept = got[i].split("\n"), set()
        for at, line in enumerate(lines):
            if len(kept) < len(left) and line == left[len(kept)]:
                kept.add(at)
        assert len(kept) == len(left)
        assert set(range(len(lines))) - kept <= repeated(i, set(range(len(lines))), 25, 50)
        assert not repeated(i, kept, 50, 50)


def test_id_filter_passes_every_listed_id(spark):
    rows = spark.createDataFrame([(i, "x") for i in [*range(3000), None]], "id long, text string")
    got = with_filter(rows, rows.where("id % 7 = 0").select("id")).where("may_match").select("id").collect()
    assert {r["id"] for r in got} >= set(range(0, 3000, 7)) and len(got) < 500 and None not in {r["id"] for r in got}


def test_license_matches_equal_a_scan_of_all_blocks():
    rng = random.Random(8)
    templates = (license_scan.Template("a", "red green blue black white"), license_scan.Template("b", "red red fox", True))
    matcher = license_scan.Matcher(templates, {b"red": 90, b"green": 5}, 0.8)
    names = [b"red", b"green", b"blue", b"black", b"white", b"fox", *[b"other"] * 9]
    for _ in range(500):
        words = rng.choices(names, k=rng.randint(0, 40))
        found = matcher.matches(words)
        phrases = {i for i in range(len(words)) if words[i:i + 3] == [b"red", b"red", b"fox"]}
        assert {m[1] for m in found if m[4]} == phrases
        blocks = {i for i in range(max(1, len(words) - 4)) if len(set(words[i:i + 5]) & set(names[:5])) >= 4}
        starts = {m[1] for m in found if not m[4]}
        assert starts <= blocks | set(range(len(words) - 4, len(words))) and blocks <= starts


@pytest.mark.parametrize("label, notices", {
    "mit": ["released under the MIT license", "Licensed under the MIT license, version 2.0", "MIT licensed; released under this license"],
    "bsd": ["released under the BSD license", "released under the new BSD license", "Redistribution and use in source and binary forms, with or "
            "without modification, are permitted provided the following conditions are met"],
    "apache": ["released under the Apache license", "licensed under the Apache license, version 2.0", "Licensed under the Apache license 2.0"],
    "gpl": ["released under the GNU general public license", "licensed under the GNU general public license, version 3",
            "licensed under the GNU lesser general public license, version 2"],
    "cc": ["licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "": ["released under the ISC license", "licensed under the Mozilla public license, version 2.0", "licensed under the license of the city"],
}.items())
def test_notices_get_no_foreign_label(label, notices):
    matcher = license_scan.Matcher(license_scan.PHRASES + license_scan.NOTICES, {}, license_scan.CONTAINMENT)
    for notice in notices:
        words = license_scan.words_of(f"Some words before. {notice}. And some more words after it".encode())
        assert {m[0] for m in matcher.matches(words)} <= {label}, notice
    assert not label or matcher.matches(license_scan.words_of(notices[0].encode()))


def test_license_scan(spark, docs, empty):
    text = "Intro. Released under the MIT  License! MIT-license again"
    rows = license_scan.scan_licenses(docs.sparkSession.createDataFrame(
        [(1, text, None, None, None, 1), (2, None, None, None, None, 1)], SCHEMA)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [m["first_word"] for m in found[1]["matches"] if m["phrase"]] == [4, 6]
    assert {m["label"] for m in found[1]["matches"]} == {"mit"}
    assert found[2]["n_words"] == 0 and found[2]["matches"] == []
    assert license_scan.scan_licenses(docs).count() == docs.count() and license_scan.scan_licenses(empty).count() == 0
