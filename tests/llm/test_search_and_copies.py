"""Phrase search, near duplicates and repeated lines against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from crashlens.llm.phrase_index import build_index, contamination, search, without_contaminated
from crashlens.llm.repeated_lines import without_repeated_lines
from crashlens.llm.simhash import near_duplicates, without_near_duplicates

DOCUMENT = "doc_id long, text string, source string, own_id long, `row` string"


def documents(spark, texts, ids=None):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", 1, "x") for i, t in zip(ids or range(len(texts)), texts)], DOCUMENT)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_contamination(texts, items, width=13):
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = {}
    for item, text in items:
        words = split(lowered(text))
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(str(item))
    out = []
    for text in texts:
        words, hit, found = split(lowered(text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return out


def passages(seed=1):
    """Invented texts and items of few distinct words, so that windows overlap and repeat."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gämma", "d3lta", "the", "the"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 14, 20])))) for i in (2, 10, 33, 4)]
    texts = [None, "", "...", "the", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30))]
    texts += [f"{' '.join(rng.choices(words, k=9))}, {text.upper().replace('Ä', 'ä')}! {text}" for _, text in items]
    return texts + texts[-1:], [*items, (5, None), (6, ""), (10, items[0][1])]


def test_contamination_matches_plain_search(spark):
    texts, items = passages()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(documents(spark, texts, [*range(len(texts) - 1), None]), benchmark).collect()
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows)
    ids = [*map(str, range(len(texts) - 1)), "None"]
    assert got == sorted((i, *x) for i, x in zip(ids, plain_contamination(texts, items)))
    kept = without_contaminated(documents(spark, texts), benchmark)
    assert kept.columns == ["doc_id", "text", "source", "own_id", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, x in enumerate(plain_contamination(texts, items)) if not x[-1]]


def test_blocks_of_the_benchmark_and_segments_change_nothing(spark):
    texts, items = passages(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = search(build_index(documents(spark, texts)), benchmark)
    parts = search(build_index(documents(spark, texts), segment_bytes=100), benchmark, block_bytes=40)

    def as_sets(frame):
        return sorted((r.id, r.n_words, sorted(map(tuple, r.matches))) for r in frame.collect())

    assert as_sets(whole) == as_sets(parts)


def test_postings_are_bytes_in_small_row_groups(spark):
    index = build_index(documents(spark, ["a b c d e " * 10_000] * 60).coalesce(1))
    assert dict(index.dtypes)["positions"] == "binary"
    (path,) = index.inputFiles()
    parts = pq.ParquetFile(path.removeprefix("file://")).metadata
    sizes = [parts.row_group(i).total_byte_size for i in range(parts.num_row_groups)]
    assert sum(sizes) > 4 * 3_000_000 and max(sizes) < 10 << 20


def test_displaced_words_are_proximity_matches(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [item, item.replace("six", "six really"), item.replace("six", "six a b c d e"), " ".join(reversed(item.split()))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.id: r.matches for r in search(build_index(documents(spark, texts)), benchmark, slop=2).collect()}
    assert [(m.start, m.end) for m in rows[0] if m.exact] == [(0, 13)]
    assert rows[1] and not any(m.exact for m in rows[1])
    assert rows[2] == [] and rows[3] == []
    with pytest.raises(ValueError):
        search(build_index(documents(spark, texts)), benchmark, slop=99)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_texts():
    """Invented long texts, near and exact copies of them, and odd ones."""
    rng = random.Random(5)
    bases = [[rng.choice("rain sun wind Snow fog ÄÖ hail storm".split()) + str(rng.randint(0, 99)) for _ in range(400)] for _ in range(6)]
    texts = [" ".join(b) for b in bases]
    for base in bases * 4:
        changed = list(base)
        changed[rng.randrange(len(base))] = "changed"
        texts.append("\n".join(changed))
    return [*texts, None, "", " \t ", "one", "one two", "one two", texts[0], "a\x1cb c d e"]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_texts()
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = sorted(near_duplicates(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.fingerprint for r in rows] == [f"{x:016x}" for x in prints]
    assert [r.component_id for r in rows] == group
    kept = without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == ["doc_id", "text", "source", "own_id", "row"]


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    texts = ["same words in both of them", "same words in both of them", "another text of its own", "another text of its own"]
    assert without_near_duplicates(documents(spark, texts, [7, 7, None, None])).count() == 2


def plain_line_dedup(texts):
    seen, out = {}, []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        own = [line.strip() for line in lines]
        filled = [i for i, line in enumerate(own) if line]
        spaced = [i for i, line in enumerate(own) if line or i == 0 or own[i - 1]]
        for some, i, n in ((some, i, n) for some in (filled, spaced) for i in range(len(some)) for n in (1, 2, 3) if i + n <= len(some)):
            places = some[i : i + n]
            window = tuple(own[place] for place in places)
            if sum(map(bool, window)) >= 2 if n == 3 else some is filled and len(" ".join(window).split()) > 50:
                if seen.setdefault(window, (len(out), places[0])) != (len(out), places[0]):
                    gone |= set(range(places[0], places[-1] + 1))
        out.append((None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return out


def test_repeated_lines_match_plain_version(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choices(["a", " a ", "b", "c", "", "d e"], k=rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", "\n\n\n\n", "x\nx\nx\nx\nx", "p\nq\nr", "p\nq\nr\ns"]
    fifty, more = " ".join(map(str, range(50))), " ".join(map(str, range(100, 151)))
    texts += [f"{fifty}\nfirst", f"{more}\nfirst", f"{fifty}\nsecond\n {more}", more, f"{fifty}\n{more}\nlast", f"half {fifty}\nword", f"x\nhalf {fifty}"]
    texts += [f"{fifty}\nsplit here\nend", f"start\n\n{fifty}\nsplit here"]
    # Words are parted by white space of any kind and length: long passages of tabs, short lines of many spaces.
    for space in ("\t", "\u00a0", " \u3000 "):
        long, half = (space.join(f"{n}{ord(space[-1])}" for n in range(count)) for count in (51, 26))
        texts += [f"{long}\none", f"two\n{space}{long}{space}", f"{half}\n{half} x\nthree", f"four\n{half}\n{half} x"]
    padded = f"left{' ' * 60}right"
    texts += [f"{padded}\nfive", f"six\n{padded}", f"{padded}\n7"]
    result = without_repeated_lines(documents(spark, texts))
    assert result.columns == ["doc_id", "text", "source", "own_id", "row", "n_removed_lines"]
    rows = sorted(result.collect(), key=lambda r: r.doc_id)
    assert [(r.text, r.n_removed_lines) for r in rows] == plain_line_dedup(texts)
    lines = {line.strip() for text in texts for line in (text or "").split("\n")}
    assert {line.strip() for r in rows for line in (r.text or "").split("\n")} == lines


def test_passages_with_wide_gaps_are_found(spark):
    texts = ["a\n\n\nb\n\n\nc\n\n\nd", "e\n\n\na\n\n\nb\n\n\n\nc\n \n\nd\nf", "g\na\nb\nc\nd", "h\n\n\na\nb\ni"]
    rows = sorted(without_repeated_lines(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == [texts[0], "e\n\n\nf", "g", texts[3]]


def test_equal_rows_count_as_one_document(spark):
    rows = without_repeated_lines(documents(spark, ["p\nq\nr", "p\nq\nr", "p\nq\nr"], [1, 1, None])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "p\nq\nr"), (1, ""), (1, "")]


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, benchmark).count() == near_duplicates(none).count() == without_repeated_lines(none).count() == 0
    assert [r.n_items for r in contamination(documents(spark, ["a b", None]), benchmark).collect()] == [0, 0]
