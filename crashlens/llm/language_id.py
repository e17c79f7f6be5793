"""Language of documents, by unigram probabilities of word pieces summed over all segmentations.

The pieces are those of a public tokenizer's vocabulary. Each language has a
probability for each piece. The likelihood of a word is the sum, over all ways to
cut it into pieces, of the product of their probabilities; that of a text is the
product over its words. Probabilities are learned by expectation maximisation.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.folds import fold
from crashlens.llm.words import LETTERS, split_words, text_slices
from crashlens.session import stored

#: Stands before the first letter of a word, as in the vocabulary.
WORD_START = "▁"

#: Probability of a character that the vocabulary lacks, in any language.
UNKNOWN = 1e-7

#: Longest part of a word that is learned from as one; longer ones are cut there.
LONGEST_LEARNED = 32

#: Numbers in the working arrays of the forward algorithm, about; sets how many words are scored at a time.
WORKING_SIZE = 1 << 22

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fold_hash(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The hashes of strings that go on with one more character each."""
    mixed = (hashes ^ characters.astype(np.uint64)) * _FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Vocabulary:
    """Pieces of words, found by the hashes of their characters."""

    hashes: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[str]) -> Vocabulary:
        """The distinct ``pieces`` of letters and their marks, with or without the sign of a word's start."""
        kept = {x for x in pieces if x == WORD_START or regex.fullmatch(r"[\p{L}\p{M}]+", x.removeprefix(WORD_START))}
        found = [np.zeros(0, np.uint64)]
        for length in sorted({len(x) for x in kept}):
            hashes = np.zeros(1, np.uint64)
            for column in characters([x for x in kept if len(x) == length]).reshape(-1, length).T:
                hashes = fold_hash(hashes, column)
            found.append(hashes)
        return cls(np.unique(np.concatenate(found)), max(map(len, kept), default=1))


@dataclass
class Lattice:
    """All ways to cut some words into pieces.

    ``pieces[n - 1, i]`` is the piece of ``n`` characters that begins at the ``i``-th of all
    words' characters. One beyond the last piece stands for none, two beyond for an
    unknown character. No piece reaches across the borders of the parts, so that
    a word's ways are those of its parts, multiplied.
    """

    pieces: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, words: list[str]) -> Lattice:
        # A piece has the sign of a word's start only at its own start: none reaches into the next word.
        signs = characters([WORD_START + word.replace(WORD_START, " ") for word in words])
        count, none = len(signs), len(vocabulary.hashes)
        pieces = np.full((vocabulary.longest, count), none, np.int32)
        hashes, inside = np.zeros(count, np.uint64), np.zeros(count + 1, np.int64)
        for length in range(1, min(vocabulary.longest, count) + 1):
            hashes = fold_hash(hashes[: count - length + 1], signs[length - 1 :])
            at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), max(none - 1, 0))
            known = np.flatnonzero(vocabulary.hashes[at] == hashes) if none else np.zeros(0, np.int64)
            pieces[length - 1, known] = at[known]
            if length > 1:
                # Nothing is cut between the first and the last character of a piece.
                inside += np.bincount(known + 1, minlength=count + 1) - np.bincount(known + length, minlength=count + 1)
        pieces[0, pieces[0] == none] = none + 1
        starts = np.flatnonzero(np.cumsum(inside[:count]) == 0)
        lengths = np.array([len(word) + 1 for word in words], np.int64)
        owners = np.searchsorted(np.cumsum(lengths), starts, side="right")
        return cls(pieces, starts, np.diff(starts, append=count), owners)

    def by_size(self, rows: int, longest: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts, sizes and words of the parts, the largest first, ``rows`` at a time; none larger than ``longest``."""
        starts, sizes, words = self.starts, self.sizes, self.words
        if longest and len(sizes) and sizes.max() > longest:
            counts = -(-sizes // longest)
            within = longest * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
            starts, words = np.repeat(starts, counts) + within, np.repeat(words, counts)
            sizes = np.minimum(np.repeat(sizes, counts) - within, longest)
        order = np.argsort(-sizes, kind="stable")
        for first in range(0, len(order), rows):
            part = order[first : first + rows]
            yield starts[part], sizes[part], words[part]


def log_likelihoods(lattice: Lattice, n_words: int, probabilities: np.ndarray) -> np.ndarray:
    """The logarithm of each word's probability in each language, over all ways to cut it."""
    longest, languages = len(lattice.pieces), probabilities.shape[1]
    none, table = len(probabilities), with_extras(probabilities)
    out = np.zeros((n_words, languages))
    for starts, sizes, words in lattice.by_size(max(1, WORKING_SIZE // (longest * languages))):
        logs, reached = np.zeros((len(starts), languages)), deque([np.ones((len(starts), languages))], longest)
        for place in range(1, sizes[0] + 1):
            # The larger parts come first, so that those still going on are the first ones.
            count = np.searchsorted(-sizes, -place, side="right")
            total = np.zeros((count, languages))
            for length in range(1, len(reached) + 1):
                pieces = lattice.pieces[length - 1, starts[:count] + place - length]
                use = np.flatnonzero(pieces != none)
                total[use] += reached[-length][use] * table[pieces[use]]
            reached.append(total)
            if place % 16 == 0:
                # Very long parts would come to nothing otherwise.
                scale = total.max(axis=1, keepdims=True)
                logs[:count] += np.log(scale)
                reached = deque([x[:count] / scale for x in reached], longest)
            ended = np.flatnonzero(sizes[:count] == place)
            logs[ended] += np.log(reached[-1][ended])
        np.add.at(out, words, logs)
    return out


def with_extras(probabilities: np.ndarray) -> np.ndarray:
    """Adds the rows for no piece and for an unknown character."""
    return np.vstack([probabilities, np.zeros(probabilities.shape[1]), np.full(probabilities.shape[1], UNKNOWN)])


def expected_uses(lattice: Lattice, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How often each piece is used in the counted words, each way to cut a word weighed by its probability."""
    longest, uses = len(lattice.pieces), np.zeros(len(table))
    for starts, sizes, words in lattice.by_size(1 << 16, LONGEST_LEARNED):
        most = int(sizes[0])
        going = [int(np.searchsorted(-sizes, -place, side="right")) for place in range(most + 1)]

        def piece(place: int, length: int) -> np.ndarray:
            return lattice.pieces[length - 1, starts[: going[place]] + place - length]

        before = [np.ones(len(starts))]
        for place in range(1, most + 1):
            lengths = range(1, min(longest, place) + 1)
            before.append(sum(before[place - n][: going[place]] * table[piece(place, n)] for n in lengths))
        after = [np.where(sizes[:count] == place, 1.0, 0.0) for place, count in enumerate(going)]
        for place in range(most, 0, -1):
            for n in range(1, min(longest, place) + 1):
                after[place - n][: going[place]] += table[piece(place, n)] * after[place]
        weight = counts[words] / after[0]
        for place in range(1, most + 1):
            for n in range(1, min(longest, place) + 1):
                own, count = piece(place, n), going[place]
                uses += np.bincount(own, before[place - n][:count] * table[own] * after[place] * weight[:count], len(uses))
    return uses


def learn_pieces(vocabulary: Vocabulary, words: list[str], counts: np.ndarray, rounds: int = 4, smoothing: float = 0.1) -> np.ndarray:
    """Probabilities of the vocabulary's pieces that make the counted ``words`` likely."""
    size, lattice = len(vocabulary.hashes), Lattice.of(vocabulary, words)
    probabilities = np.full((size, 1), 1 / size)
    for _ in range(rounds):
        used = smoothing + expected_uses(lattice, counts, with_extras(probabilities)[:, 0])[:size]
        probabilities = (used / used.sum())[:, None]
    return probabilities[:, 0]


def text_likelihoods(vocabulary: Vocabulary, probabilities: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The logarithm of each text's likelihood in each language."""
    words, owners = split_words(pc.utf8_lower(texts), LETTERS)
    coded = words.dictionary_encode()
    lattice = Lattice.of(vocabulary, coded.dictionary.to_pylist())
    likelihoods = log_likelihoods(lattice, len(coded.dictionary), probabilities)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return np.column_stack([np.bincount(owners, column[codes], len(texts)) for column in likelihoods.T])


def read_pieces(spark: SparkSession, path: str) -> list[str]:
    """The vocabulary of a SentencePiece model on this machine or in any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            model = file.read()
    else:
        model = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [processor.id_to_piece(i) for i in range(processor.get_piece_size())]


def fit_languages(documents: DataFrame, vocabulary: Vocabulary, documents_a_language: int = 500) -> tuple[list[str], np.ndarray]:
    """Every language in ``lang`` and the probabilities of pieces in each, from ``text``.

    About ``documents_a_language`` documents are learned from in each language, chosen
    by a hash of ``doc_id``; all of them where there are fewer. Rows without id, language or
    text are ignored. The result has one number for each language and piece.
    """
    known = documents.where("lang is not null and doc_id is not null")
    # Stored, so that the join knows how small it is and leaves the texts where they are.
    totals = stored(known.groupBy("lang").count())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(float(documents_a_language << 30)) / F.col("count")
    sample = known.join(totals, "lang").where(share).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 8 << 20):
            words, owners = split_words(pc.utf8_lower(batch.column("text")), LETTERS)
            table = pa.table({"lang": batch.column("lang").take(pa.array(owners)), "word": words})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).to_batches()

    def learned(group: pd.DataFrame) -> pd.DataFrame:
        probabilities = learn_pieces(vocabulary, group["word"].tolist(), group["count"].to_numpy(float))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "probabilities": [probabilities]})

    counts = sample.mapInArrow(counted, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    # A group holds the distinct words of about documents_a_language documents.
    rows = counts.groupBy("lang").applyInPandas(learned, "lang string, probabilities array<double>").orderBy("lang").toArrow()
    table = rows.column("probabilities").combine_chunks().flatten().to_numpy().reshape(-1, len(vocabulary.hashes))
    return rows.column("lang").to_pylist(), table.T


def identify(documents: DataFrame, vocabulary: Vocabulary, languages: list[str], probabilities: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each document, from its whole text alone.

    The score is the probability of the language if all are as likely at first.
    Null texts and those without a letter are ``und`` with score 0, and so is
    every text if there are no ``languages``.
    """
    schema = T.StructType(
        [documents.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    model = documents.sparkSession.sparkContext.broadcast((vocabulary, [*languages, "und"], probabilities))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, names, probabilities = model.value
        for batch in text_slices(batches, "text", 8 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                logs = text_likelihoods(vocabulary, probabilities, texts)
                letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                best = np.where(letters, logs.argmax(axis=1), best)
                score = np.where(letters, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            predicted = pa.array(names).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), predicted, pa.array(score)], schema.names)

    return documents.select("doc_id", "text").mapInArrow(identified, schema)


def identified_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The language of each row of the table ``documents``, learned from three quarters of them.

    Returns ``doc_id``, ``held_out`` (its language was not learned from),
    ``lang_pred`` and ``score``. ``model_path`` is a SentencePiece model, by default
    the one in the folder that ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary.of(read_pieces(spark, path))
    languages, probabilities = fit_languages(documents.where(fold(4) != 2), vocabulary)
    found = identify(documents, vocabulary, languages, probabilities)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
