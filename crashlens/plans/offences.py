"""Charges written as free text, grouped by offence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import stored


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` between rows whose sets share at least ``least`` of the members that either has.

    ``sets`` has a distinct ``id`` and a non-empty array ``members`` without repeats. Members are put in
    order, the rarest first. Two sets that similar have a member in common among the
    first of each, as many as a set can lack and still be similar, plus one. Only sets
    that share one of these are compared, at the first that they share.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be over 0 and at most 1")
    rows = sets.select("id", F.size("members").alias("size"), F.explode("members").alias("member"))
    counts = rows.groupBy("member").agg(F.count("*").alias("sets"))
    ordered = rows.join(counts, "member").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "member"))).alias("members"))
    # A little is taken off, so that rounding never makes the first part too short.
    first = F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1
    ordered = stored(ordered.select("id", "size", F.transform("members", lambda x: x["member"]).alias("members"), first.alias("first")))
    keyed = ordered.select("*", F.explode(F.slice("members", F.lit(1), F.col("first"))).alias("key"))
    other = keyed.select(*[F.col(name).alias(f"other_{name}") for name in keyed.columns])
    sizes = (F.col("id") < F.col("other_id")) & (F.least("size", "other_size") >= least * F.greatest("size", "other_size") - 1e-9)
    pairs = keyed.join(other, (F.col("key") == F.col("other_key")) & sizes)
    common = F.array_intersect(F.slice("members", F.lit(1), F.col("first")), F.slice("other_members", F.lit(1), F.col("other_first")))
    shared = F.size(F.array_intersect("members", "other_members"))
    similar = shared >= least * (F.col("size") + F.col("other_size") - shared) - 1e-9
    return pairs.where(F.get(common, F.lit(0)) == F.col("key")).where(similar).select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def charge_categories(charges: DataFrame, least: float = 0.5) -> DataFrame:
    """``CHARGE``, its ``category`` and ``rows`` of each distinct charge.

    Charges are compared upper-cased, with one space for each run of characters that are no letters or digits, by
    the distinct strings of three characters in them. Two are alike if they share
    ``least`` of these; charges linked by a chain of alike ones are a category, named
    after the charge with the most rows, the first in order among equals. Charges
    without a letter or digit are left out.
    """
    counts = charges.groupBy("CHARGE").agg(F.count("*").alias("rows"))
    plain = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.upper("CHARGE"), r"[^\p{L}\p{Nd}]+", " ")), F.lit(" "))
    counts = stored(counts.withColumn("plain", plain).where("length(plain) > 2"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("plain") - 2), lambda i: F.substring("plain", i, F.lit(3)))
    sets = counts.select("plain").distinct().select(F.col("plain").alias("id"), F.array_distinct(pieces).alias("members"))
    roots = connected_components(similar_sets(sets, least))
    grouped = counts.join(roots, F.col("plain") == F.col("node"), "left").withColumn("group", F.coalesce("root", "plain"))
    names = stored(grouped.groupBy("group").agg(F.min(F.struct(-F.col("rows"), "CHARGE")).alias("most")))
    return grouped.join(names, "group").select("CHARGE", F.col("most.CHARGE").alias("category"), "rows")
