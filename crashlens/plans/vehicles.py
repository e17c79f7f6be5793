"""Vehicles that crash again, told apart by VINs that may be mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import stored

CRASH = "CRASH_ID"


def with_shared_rest(texts: DataFrame) -> DataFrame:
    """The values of the column ``text`` that may be one character apart from another one, and few more.

    Two such texts have a rest in common, or one is a rest of the other. Only hashes are
    compared, a fraction of the size of the rests; those that collide let a text through in vain.
    """
    rests = F.expr("transform(sequence(1, length(text)), i -> xxhash64(concat(left(text, i - 1), substring(text, i + 1))))")
    rests = F.array_distinct(F.concat(F.array(F.xxhash64("text")), rests))
    hashed = texts.where("text != ''").select(F.hash("text").alias("id"), F.explode(rests).alias("rest"))
    # Hardly any rest is shared, so that counting before the shuffle would only fill the memory.
    shared = hashed.withColumn("texts", F.count("*").over(Window.partitionBy("rest"))).where("texts > 1")
    return texts.join(shared.select("id").distinct().hint("merge"), F.hash("text") == F.col("id"), "left_semi")


def one_edit_apart(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of the column ``text`` that one character added, dropped or replaced turns into each other.

    Every text is indexed by what is left when one character is dropped. Texts that
    share such a rest at one place differ in that character alone; a rest that is a
    text itself is one character shorter. Of the texts that share a rest each is linked
    to the first, which ties them together without listing all pairs.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("text")))
    rests = texts.where("text != ''").select("text", place.alias("place"))
    rests = rests.withColumn("rest", F.expr("concat(left(text, place - 1), substring(text, place + 1))"))
    # As many texts share a rest and a place as there are characters, at most.
    replaced = rests.groupBy("place", "rest").agg(F.sort_array(F.collect_set("text")).alias("texts")).where("size(texts) > 1")
    replaced = replaced.select(F.element_at("texts", 1).alias("a"), F.explode("texts").alias("b")).where("a != b")
    dropped = rests.join(texts.select(F.col("text").alias("shorter")), F.col("rest") == F.col("shorter"))
    return replaced.unionAll(dropped.select("text", "shorter")).distinct()


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Vehicles in two or more crashes: ``VIN``, ``spellings`` and ``crashes``.

    VINs are compared upper-cased and without spaces around them. Those that are not 16
    to 18 characters long, or have one character eight times running, name no vehicle.
    VINs linked by a chain of single typing errors are one vehicle, shown by the
    spelling with the most rows, the first in order among equals.
    """
    vins = units.select(CRASH, F.upper(F.trim("VIN")).alias("VIN"))
    valid = F.length("VIN").between(16, 18) & ~F.col("VIN").rlike(r"(?s)(.)\1{7}")
    seen = stored(vins.where(valid).groupBy("VIN", CRASH).agg(F.count("*").alias("rows")))
    distinct = stored(seen.select(F.col("VIN").alias("text")).distinct())
    roots = connected_components(one_edit_apart(stored(with_shared_rest(distinct))))
    seen = seen.join(roots, F.col("VIN") == F.col("node"), "left").select(
        F.coalesce("root", "VIN").alias("vehicle"), "VIN", CRASH, "rows"
    )
    spellings = seen.groupBy("vehicle", "VIN").agg(F.sum("rows").alias("rows")).groupBy("vehicle").agg(
        F.min(F.struct(-F.col("rows"), "VIN")).alias("most"), F.count("*").alias("spellings")
    )
    crashes = seen.select("vehicle", CRASH).distinct().groupBy("vehicle").agg(F.count("*").alias("crashes")).where("crashes > 1")
    return spellings.join(crashes, "vehicle").select("most.VIN", "spellings", "crashes")
