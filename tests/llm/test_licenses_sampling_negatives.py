"""License notices, importance sampling and hard negatives against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crashlens.llm.hard_negatives import EVERYTHING, SortedLists, hard_negatives
from crashlens.llm.importance_sampling import importance_sample, run_buckets
from crashlens.llm.license_notices import NAMES, NOTICES, Notice, find_notices, license_labels
from crashlens.llm.radix_sort import radix_ranked

DOCUMENT = "doc_id long, text string, notices string"


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def notice_texts():
    """Invented texts that hold license names whole, misspelt, broken off and next to each other."""
    rng = random.Random(8)
    parts = ["MIT", "License", "mit license", "Apache", "cc by", "CC-BY-NC 4.0", "by", "cc", "GNU General Public License,", "é", "the", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(60)]
    return [None, "", "...", "cc", "cc by", "CC by cc BY", "mit\nlicense", "mit licenses", "summit license", *texts, texts[0]]


def test_names_of_licenses_match_plain_search(spark):
    texts = notice_texts()
    rows = license_labels(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENT)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, places = plain_words(texts[r.doc_id]), []
        for phrase, label, _ in NAMES:
            own = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1 and (r.score == 1 or not places)


def test_every_misspelt_notice_is_found(spark):
    rng, texts = random.Random(9), []
    notices = [n for n in NOTICES if n.edits]
    for number in range(200):
        phrase, _, edits = notices[number % len(notices)]
        changed = list(phrase)
        for _ in range(rng.randint(0, edits)):
            place = rng.randrange(1, len(changed) - 1)
            changed[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
        texts.append(f"one two {''.join(changed)} three")
    rows = find_notices(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENT)).collect()
    for r in rows:
        phrase, label, edits = notices[r.doc_id % len(notices)]
        (place,) = [p for p in r.notices if p.phrase == phrase]
        found = " ".join(plain_words(texts[r.doc_id])[place.start : place.end])
        assert place.label == label and place.edits == edit_distance(found, phrase) <= edits


def test_notices_stay_within_a_text(spark):
    rows = spark.createDataFrame([(1, "the mit", "x"), (2, "license of it", "x"), (3, "", "x"), (4, "rn mit licence", "x")], DOCUMENT).coalesce(1)
    found = {r.doc_id: [(n.start, n.end, n.edits) for n in r.notices] for r in find_notices(rows, [Notice("mit license", "mit", 1)]).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [(1, 3, 1)]}
    assert find_notices(rows.limit(0)).count() == 0


def test_runs_are_hashed_like_their_bytes():
    texts = ["One two, THREE é", None, "a", f"{'long' * 80} x {'w' * 300}"]
    buckets, owners, n_words = run_buckets(pa.array(texts))
    want = []
    for i, text in enumerate(texts):
        words = plain_words(text)
        want += [(i, zlib.crc32(" ".join(words[k : k + n]).encode()) % 10000) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    assert sorted(zip(owners.tolist(), buckets.tolist())) == sorted(want) and n_words.tolist() == [4, 0, 1, 3]


def plain_sample(rows, target, percent, least):
    def buckets(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    source, wanted = ([b for text in texts for b in buckets(text)] for texts in ([t for _, t in rows], target))
    s, t, out = np.bincount(source, minlength=10000), np.bincount(wanted, minlength=10000), []
    for doc, text in rows:
        ratios = [(t[b] + 1) * (len(source) + 10000) / ((s[b] + 1) * (len(wanted) + 10000)) for b in buckets(text)]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc, len(ratios), weight, weight + noise, None])
    enough = [row for row, (_, text) in zip(out, rows) if len(plain_words(text)) >= least]
    for rank, row in enumerate(sorted(enough, key=lambda row: (-row[3], row[0]))[: len(enough) * percent // 100], 1):
        row[4] = rank
    return out


def test_sample_matches_plain_version(spark):
    rng = random.Random(10)
    words = "rain Sun wind snow fog ÄÖ hail 7 storm".split()
    rows = [(i * 3 - 90, " ".join(rng.choices(words[: rng.choice([3, 9])], k=rng.randint(0, 60)))) for i in range(150)] + [(1000, None)]
    target = [" ".join(rng.choices(words[:3], k=40)) for _ in range(5)] + [None]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string")
    got = importance_sample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert sorted(map(list, got)) == sorted(plain_sample(rows, target, 30, 20))
    assert importance_sample(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_ranked(spark):
    frame = spark.createDataFrame([(i, "a b c " * 10) for i in (5, 5, None, None, 1)], "doc_id long, text string")
    rows = importance_sample(frame, frame, percent=100).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4, 5]
    assert abs(np.diff([r.rank for r in rows if r.doc_id == 5])[0]) == 1


def test_radix_sort_orders_by_all_keys(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0, 0, 0, 7, 1 << 40, -1]), rng.randint(0, 99999), f"r{i}") for i in range(3000)]
    frame = spark.createDataFrame(rows, "a long, b long, place string")
    got = radix_ranked(frame, ["a", "b"], digit_bits=9, chunk_rows=500).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 3001)) and sorted(r.place for r in got) == sorted(r[2] for r in rows)
    assert [(r.a, r.b) for r in got] == sorted(((a, b) for a, b, _ in rows), key=lambda x: (x[0] % (1 << 64), x[1]))
    same = radix_ranked(frame.select(F.lit(4).cast("long").alias("a")), ["a"], chunk_rows=700)
    assert sorted(r.rank for r in same.collect()) == list(range(1, 3001))
    assert radix_ranked(frame.limit(0), ["a"]).count() == 0


def test_highest_rows_are_those_of_a_full_search():
    rng = np.random.default_rng(12)
    vectors = np.floor(rng.normal(size=(500, 6)) * [200, 5, 5, 5, 5, 5])
    lists, usable = SortedLists(vectors), rng.random(500) < 0.8
    for anchor in [*vectors[:20], np.zeros(6)]:
        scores = np.where(usable, vectors @ anchor, -np.inf)
        for low, high in [*EVERYTHING, (0, 9000), (-500, 500), (10**9, 10**9)]:
            ((rows, found),) = lists.highest(anchor, usable, np.array([(low, high)]), 4)
            inside = np.flatnonzero(usable & (scores >= low) & (scores <= high))
            want = inside[scores[inside] >= np.sort(scores[inside])[-4:][:1]] if len(inside) else inside
            assert rows.tolist() == want.tolist() and found.tolist() == scores[want].tolist()


def plain_negatives(rows, n_positives=5, n_negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    out = []
    for anchor in (i for i in rows if i % 10 == 0):
        label, vector = rows[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, other)), i) for i, (_, other) in rows.items() if len(other) == len(vector))
        for score, positive in [x for x in scored if rows[x[1]][0] == label and x[1] != anchor][:n_positives]:
            fitting = [x for x in scored if rows[x[1]][0] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:n_negatives]
            out += [(anchor, positive, rank, i, -score, -negative) for rank, (negative, i) in enumerate(fitting, 1)]
    return out


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(4, 5))
    # Coarse components, so that many scores tie.
    rows = [(i, int(i % 7 % 4), np.round(centres[i % 4] + rng.normal(size=5) / 2, 1).tolist()) for i in range(400)]
    rows += [(400, 1, [0.0] * 5), (410, 2, [1.0, 2.0]), (411, 2, [1.0, 1.0]), (412, 3, [1.0, 1.5])]
    odd = [(500, None, [1.0] * 5), (510, 1, None), (None, 1, [1.0] * 5), (520, 1, [1.0, None, 1.0, 1.0, 1.0])]
    odd += [(530, 1, [float("nan")] * 5), (540, 1, [1.0, float("-inf"), 0.0, 0.0, 0.0]), (550, 1, []), rows[0]]
    frame = spark.createDataFrame([(*row, 1) for row in rows + odd], "id long, label int, vector array<double>, rank int")
    for segment, block in ((8192, 1024), (50, 7)):
        monkeypatch.setattr("crashlens.llm.hard_negatives.SEGMENT_ROWS", segment)
        monkeypatch.setattr("crashlens.llm.hard_negatives.BLOCK_ANCHORS", block)
        got = hard_negatives(frame, F.col("id") % 10 == 0).collect()
        assert sorted(map(tuple, got)) == sorted(plain_negatives(rows))
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0
