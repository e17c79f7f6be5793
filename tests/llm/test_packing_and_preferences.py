"""Packing and preference examples: exact round trips on small rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from crashlens.llm.packing import Tokenizer, best_fit, pack, pack_texts
from crashlens.llm.preferences import format_preferences


def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_each_item_takes_the_tightest_bin_without_conflict():
    sizes, sources, clusters = [6, 5, 4, 3, 3, 0], [0, 1, 0, 0, -1, 0], [-1, -1, -1, 0, 0, 0]
    # The 4 just fits beside the 6 but shares its source, so it joins the 5; the first 3 finds its source in both bins.
    assert best_fit(sizes, sources, clusters, 10) == [0, 1, 1, 2, 0, 0]


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(6)
    rows = [(i % 190, rng.choice("aab") if i % 9 else None, rng.choice([None, 1, i]), rng.choice([0, 5, 64, 100, 128, 900, None])) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens long")
    bins = pack(frame, capacity=64, block_rows=30).collect()
    got = defaultdict(list)
    for r in bins:
        assert r.n_tokens == sum(r.sizes) <= 64
        for doc, start, size in zip(r.doc_ids, r.starts, r.sizes):
            got[doc].append((start, size))
    assert len({r.bin_id for r in bins}) == len(bins)
    want = defaultdict(int)
    for doc, _, _, size in rows:
        want[doc] += size or 0
    assert {doc: sum(size for _, size in parts) for doc, parts in got.items()} == dict(want)
    for doc in range(10, 190):
        reached = 0
        for start, size in sorted(got[doc]):
            assert start == reached
            reached += size
    assert pack(frame.limit(0)).count() == 0


def test_bins_hold_a_source_and_a_cluster_once(spark):
    rows = [(i, f"s{i % 7}" if i % 3 else "hot", i // 4, 3) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens long")
    for r in pack(frame, capacity=16).collect():
        assert len({rows[i][1] for i in r.doc_ids}) == len({rows[i][2] for i in r.doc_ids}) == len(r.doc_ids)


def test_tokens_are_those_of_whole_texts():
    with open(ranks_path(), "rb") as file:
        tokenizer = Tokenizer(file.read())
    texts = ["The cat's 12 mats.\nNew line", " a", "a ", "  two  spaces   three", "é \n b\n\n c\t d", "", "x y", " ", "a  b" * 40]
    got = tokenizer.encode(pa.array(["left out", *texts, None]).slice(1)).to_pylist()
    assert got == [*map(tokenizer.encoding.encode_ordinary, texts), []]
    assert tokenizer.encode(pa.array([], pa.string())).to_pylist() == []


def decoded(bins, encoding):
    """The text of each document, put together from its parts in all sequences."""
    parts = defaultdict(list)
    for r in bins:
        assert len(r.tokens) == r.n_tokens == sum(r.sizes)
        at = 0
        for doc, start, size in zip(r.doc_ids, r.starts, r.sizes):
            parts[doc].append((start, r.tokens[at : at + size]))
            at += size
    return {doc: encoding.decode([token for _, tokens in sorted(own) for token in tokens]) for doc, own in parts.items()}


def test_sequences_decode_to_every_document(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["rain", "Sönne", "12", "\n", "", "雨"], k=rng.choice([1, 9, 300]))) for _ in range(80)]
    rows = [(i, t, f"s{i % 5}") for i, t in enumerate([*texts, None, "", "a b c " * 2000])]
    bins = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), ranks_path(), capacity=128).collect()
    with open(ranks_path(), "rb") as file:
        encoding = Tokenizer(file.read()).encoding
    assert decoded(bins, encoding) == {i: text or "" for i, text, _ in rows}
    assert all(r.n_tokens <= 128 for r in bins)


def test_copies_are_kept_apart(spark):
    rows = [(1, "a b c " * 2000, "s", 1), (2, None, "s", 2), (3, "same", "s", 3), (4, "same", "t", 3), (4, "same", "t", 3), (5, "other", "u", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    bins = pack_texts(documents, ranks_path()).collect()
    assert sorted({doc for r in bins for doc in r.doc_ids}) == [1, 2, 3, 4, 5]
    assert all(r.doc_ids.count(4) + r.doc_ids.count(3) <= 1 for r in bins)
    for r in pack_texts(documents, ranks_path(), cluster_col="copies").collect():
        assert len({3, 4, 5} & set(r.doc_ids)) <= 1


TURN = "pair_id long, turn long, role string, text string"


def formatted(spark, chosen, rejected):
    rows = format_preferences(spark.createDataFrame(chosen, TURN), spark.createDataFrame(rejected, TURN)).collect()
    return sorted(rows, key=lambda r: r.pair_id)


def test_shared_turns_are_the_prompt(spark):
    # Invented turns of a chat.
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?")]
    chosen = [*shared, (1, 2, "assistant", "Hello."), (1, 3, "user", "Bye."), (1, 3, "user", "Bye.")]
    rejected = [*shared, (1, 2, "assistant", "No."), (1, 3, "user", "Bye.")]
    (row,) = formatted(spark, chosen, rejected)
    assert row.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi?<|end|>\n"
    assert [tuple(p) for p in row.chosen] == [("<|assistant|>\nHello.<|end|>\n", True), ("<|user|>\nBye.<|end|>\n", False)]
    assert [tuple(p) for p in row.rejected] == [("<|assistant|>\nNo.<|end|>\n", True), ("<|user|>\nBye.<|end|>\n", False)]


def test_equal_and_unpaired_conversations(spark):
    same = [(1, 0, None, None), (2, 0, "user", "x")]
    one, two, three = formatted(spark, [*same, (3, 0, "assistant", "y"), (None, 0, "user", "z")], [*same, (2, 1, "assistant", "w")])
    assert (one.prompt, one.chosen, one.rejected) == ("<|user|>\n<|end|>\n", [], [])
    assert two.chosen == [] and len(two.rejected) == 1
    assert three.prompt == "" and three.chosen[0].trained and three.rejected == []
    assert formatted(spark, [], []) == []


def plain_preferences(chosen, rejected):
    """Prompt and completions of the conversations of each pair, turn by turn."""
    out = {}
    for pair in {row[0] for row in chosen + rejected if row[0] is not None}:
        sides = [
            [turn for turn in sorted(set(side), key=str) if turn[0] == pair and turn[1] is not None] for side in (chosen, rejected)
        ]
        sides = [sorted(side, key=lambda turn: (turn[1], turn[2] or "", turn[3] or "")) for side in sides]
        different = [turn[1] for turn in set(sides[0]) ^ set(sides[1])]
        fork = min(different, default=math.inf)
        texts = [[(turn[1], f"<|{turn[2] or 'user'}|>\n{turn[3] or ''}<|end|>\n", turn[2] == "assistant") for turn in side] for side in sides]
        prompt = "".join(text for turn, text, _ in texts[0] if turn < fork)
        out[pair] = prompt, *([(text, trained) for turn, text, trained in side if turn >= fork] for side in texts)
    return out


def test_pairs_of_all_lengths_have_one_row(spark):
    rng = random.Random(15)
    chosen, rejected = [], []
    for pair, length in enumerate([1, 2, 5, 6, 600, 3, 4, 300]):
        # Made-up turns; numbers may begin anywhere.
        turns = [(pair, 7 * pair + i, rng.choice(["assistant", "user", "system"]), f"t{rng.randint(0, 9)}") for i in range(length)]
        fork = rng.randint(0, length)
        chosen += turns
        rejected += [turn if i < fork else (*turn[:3], "other") for i, turn in enumerate(turns)][: length - pair % 2]
    rows = formatted(spark, chosen, rejected)
    got = {r.pair_id: (r.prompt, [tuple(p) for p in r.chosen], [tuple(p) for p in r.rejected]) for r in rows}
    assert len(rows) == 8 and got == plain_preferences(chosen, rejected)
