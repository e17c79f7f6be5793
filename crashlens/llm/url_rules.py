"""Allow and block rules for URLs: a blocked Bloom filter before an exact join.

A rule is a canonical URL prefix such as ``example.net/en/``. Each URL gives rise
to the prefixes by which a rule could fit it. A Bloom filter of the listed rules
lets few others pass, and a join with the list removes those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import stored

#: Rules of ``judged_pages``: prefix and verdict.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Bits of the filter for each rule, and bits that a rule sets in its block of 64.
BITS_PER_RULE = 16
BITS_SET = 5

#: The filter goes to all executors. From 4 million rules on it grows no further and lets more prefixes pass instead.
MAX_BLOCKS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def prefixes(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Each domain that holds ``host``, with each beginning of ``path`` of one of ``path_lengths`` characters."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda domain: F.transform(lengths, lambda n: F.concat(domain, F.substring(path, F.lit(1), n)))))


def block_of(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def bits_of(key: Column) -> Column:
    """The bits that ``key`` sets in its block: up to ``BITS_SET`` of 64, by parts of six bits of a second hash."""
    second = F.xxhash64(F.lit("bits"), key)
    masks = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    return reduce(
        Column.bitwiseOR, [F.get(masks, F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS_SET)]
    ).alias("bits")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``host`` and ``path`` that has one.

    Of rules of one length, that of the longer domain counts, then the first in
    order, and for one listed with both verdicts ``block``.
    """
    rules = rules.where("rule is not null and instr(rule, '/') > 0").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    path_length = F.length("rule") - F.instr("rule", "/") + 1
    listed = rules.agg(F.count("*"), F.collect_set(path_length)).first()
    n_blocks = min(max(1, -(-listed[0] * BITS_PER_RULE // 64)), MAX_BLOCKS)
    blocks = rules.groupBy(block_of(F.col("rule"), n_blocks)).agg(F.bit_or(bits_of(F.col("rule"))).alias("filter"))
    tried = urls.distinct().withColumn("rule", F.explode(prefixes(F.col("host"), F.col("path"), sorted(listed[1]) or [0])))
    possible = tried.select("*", block_of(F.col("rule"), n_blocks), bits_of(F.col("rule"))).join(F.broadcast(blocks), "block")
    possible = possible.where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")).select("host", "path", "rule")
    domain = F.instr("rule", "/") - 1
    rank = F.struct(-F.length("rule"), -domain, F.col("rule"), F.col("verdict"))
    return possible.join(rules, "rule").groupBy("host", "path").agg(F.min(rank).alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages``.

    ``rules`` has the columns ``rule`` (domain and beginning of the path) and
    ``verdict``. A rule fits its domain and all subdomains where the path begins
    like its own; the longest wins. URLs without a rule get ``default``.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The matches grow with the pages: a merge join shuffles them and can split a URL that very many pages share.
    found = stored(matching_rules(split.select("host", "path"), rules))
    return split.join(found.hint("merge"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``judge_urls`` of the table ``pages`` by ``RULES``."""
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in RULES])
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.range(1).select(F.inline(rows)))
