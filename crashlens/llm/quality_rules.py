"""Quality rules for documents: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Languages that ``STOP_WORDS`` covers.
STOP_WORD_LANGUAGES = ["en", "fr", "de", "es"]

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by", "this", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "sur", "pas", "est", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein",
    "el", "los", "las", "y", "en", "se", "del", "con", "por", "una", "no", "su", "para", "al", "lo",
]

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


class Rule(NamedTuple):
    """A document fails if ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Ratios are to the number of words, but for ``mean_word_length`` (characters) and ``dup_line_ratio`` (to lines with a word).
#: ``stop_word_ratio`` is null, and breaks no rule, for texts in other languages than those of the stop words.
RULES = [
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of ``characters`` replaced, one after the other; much faster than ``translate``."""
    return reduce(lambda so_far, character: F.replace(so_far, F.lit(character), F.lit(by)), characters, text)


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more, the first occurrence included.

    Each window becomes one number, of its hash with the lowest part replaced by
    its start. Sorted, equal windows are neighbours less than ``size(words)``
    apart; their words are compared to be sure.
    """
    size = F.size(words)

    def number(start: Column) -> Column:
        hashed = F.shiftright(F.xxhash64(*[F.get(words, start + k) for k in range(width)]), 1)
        return hashed - F.pmod(hashed, size) + start

    def repeated(numbers: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            a, b = F.pmod(one, size).cast("int"), F.pmod(other, size).cast("int")
            return reduce(Column.__and__, [F.get(words, a + k) == F.get(words, b + k) for k in range(width)])

        def found(one: Column, i: Column) -> Column:
            before, after = F.get(numbers, i - 1), F.get(numbers, i + 1)
            return ((one - before < size) & same(one, before)) | ((after - one < size) & same(one, after))

        return F.sort_array(F.transform(F.filter(numbers, found), lambda one: F.pmod(one, size).cast("int")))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    numbers = F.sort_array(F.transform(F.sequence(F.lit(0), size - width), number))
    return F.when(size > width, bind(bind(numbers, repeated), covered)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over the words (runs without ASCII white space) and lines of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(replaced(text, SPACES[1:], " "), " "), "")
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(own: Column) -> Column:
        stop = F.filter(own, lambda word: F.lower(word).isin(STOP_WORDS))
        return F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            F.octet_length(F.array_join(own, "")).alias("word_bytes"),
            F.size(stop).cast("long").alias("n_stop_words"),
            repeated_words(own).cast("long").alias("n_repeat_words"),
        )

    def of_lines(own: Column) -> Column:
        return F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"))

    return F.struct(
        bind(words, of_words).alias("words"),
        bind(filled, of_lines).alias("lines"),
        (F.octet_length(text) - F.octet_length(replaced(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


def failed(rules: list[Rule]) -> Column:
    """The measures whose rules fail, as one array."""
    checks = []
    for rule in rules:
        low = F.lit(False) if rule.least is None else F.col(rule.measure) < rule.least
        high = F.lit(False) if rule.most is None else F.col(rule.measure) > rule.most
        checks.append(F.when(low | high, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judge(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measures of each document, and whether it is ``kept``.

    ``base_failed`` marks documents of fewer than 50 words and those of which
    over half the words repeat (see ``repeated_words``); they are never kept. The
    others are kept if they break none of ``rules``; ``failed_rules`` lists the
    broken ones. Null and blank texts have no words. One row for each document.

    Stop words are asked for where ``lang``, if there is such a column, names one of
    ``STOP_WORD_LANGUAGES``. Where it is missing or null they are asked for in the Latin
    script, whose letters take up little more than a byte each.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    measured = documents.select("doc_id", lang.alias("lang"), measures(F.col("text")).alias("m")).select(
        "doc_id", "lang", "m.words.*", "m.lines.*", "m.n_symbols"
    )
    covered = F.coalesce(F.col("lang").isin(STOP_WORD_LANGUAGES), F.col("word_bytes") < 1.5 * F.col("word_chars"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = measured.select(
        "*",
        (F.col("word_chars") / words).alias("mean_word_length"),
        (F.col("n_symbols") / words).alias("symbol_ratio"),
        F.when(covered, F.col("n_stop_words") / words).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / lines).alias("dup_line_ratio"),
        F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
    )
    return ratios.withColumn("failed_rules", failed(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "n_stop_words", "failed_rules",
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``judge`` of the table ``documents``."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
