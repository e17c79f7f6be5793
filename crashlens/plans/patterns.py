"""Conditions that come together where people are killed."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.crash_records import PERSON_KEY, UNIT_KEY
from crashlens.plans.licences import normalised_code
from crashlens.plans.risk import FACTORS
from crashlens.session import stored

#: What a person's record says of them, by name of the condition.
OF_PERSONS = {
    "restraint": "PRSN_REST_ID",
    "airbag": "PRSN_AIRBAG_ID",
    "ejected": "PRSN_EJCT_ID",
    "helmet": "PRSN_HELMET_ID",
    "alcohol": "PRSN_ALC_RSLT_ID",
    "drugs": "PRSN_DRG_RSLT_ID",
}

#: Codes that say nothing.
NOTHING_KNOWN = ["", "NA", "UNKNOWN", "NOT APPLICABLE", "NOT TESTED", "UNKNOWN IF WORN"]


def conditions_of_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each person their ``conditions``, such as ``restraint: NONE``, and whether they were ``killed`` (0 or 1).

    The contributing factors and the body style are those of their unit. Of
    repeated and amended rows the greatest value of each column counts.
    """

    def known(name: str, column: str):
        code = normalised_code(column)
        return F.max(F.when(~code.isin(NOTHING_KNOWN), F.concat(F.lit(f"{name}: "), code)))

    own = persons.groupBy(*PERSON_KEY).agg(
        F.array(*[known(*pair) for pair in OF_PERSONS.items()]).alias("own"),
        F.max(F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)).cast("int")).alias("killed"),
    )
    vehicles = units.groupBy(*UNIT_KEY).agg(
        F.array(known("vehicle", "VEH_BODY_STYL_ID"), *[known("factor", column) for column in FACTORS]).alias("of_unit")
    )
    conditions = F.array_compact(F.array_distinct(F.concat("own", F.coalesce("of_unit", F.array().cast("array<string>")))))
    return own.join(vehicles, UNIT_KEY, "left").select(conditions.alias("conditions"), "killed")


def condition_patterns(persons: DataFrame, units: DataFrame, least_share: float = 0.05, least_size: int = 3) -> DataFrame:
    """Sets of ``least_size`` or more conditions that at least ``least_share`` of the killed had in common.

    Returns ``conditions`` in alphabetical order, the ``persons`` with all of them, how many of these
    were ``killed``, and ``lift``: their risk of being killed, relative to that of all persons. The sets are
    found among the killed alone, by a frequent-pattern tree, and then counted among everyone.
    """
    # Persons with the same conditions are one row from here on.
    sets = stored(
        conditions_of_persons(persons, units).groupBy(F.sort_array("conditions").alias("conditions")).agg(
            F.count("*").alias("persons"), F.sum("killed").alias("killed")
        )
    )
    everyone, dead = sets.agg(F.sum("persons"), F.sum("killed")).first()
    schema = "conditions array<string>, persons long, killed long, lift double"
    if not dead:
        return sets.sparkSession.createDataFrame([], schema)
    killed = sets.where("killed > 0").select("conditions", F.explode(F.sequence(F.lit(1), F.col("killed").cast("int"))))
    found = stored(FPGrowth(itemsCol="conditions", minSupport=least_share).fit(killed.select("conditions")).freqItemsets)
    # Each person has a handful of conditions, so that at most a handful / least_share of them are frequent.
    frequent = {row["items"][0]: row["freq"] for row in found.where("size(items) = 1").collect()}
    patterns = found.where(F.size("items") >= least_size).select(F.sort_array("items").alias("pattern"))
    if not frequent:
        return sets.sparkSession.createDataFrame([], schema)
    deaths = F.create_map(*[F.lit(x) for pair in frequent.items() for x in pair])
    rarest = F.array_min(F.transform("pattern", lambda x: F.struct(deaths[x].alias("n"), x.alias("condition"))))["condition"]
    # Without the rare conditions few different sets are left. They meet the patterns whose rarest condition they have.
    shorter = sets.groupBy(F.array_intersect("conditions", F.array(*map(F.lit, frequent))).alias("conditions")).agg(
        F.sum("persons").alias("persons"), F.sum("killed").alias("killed")
    )
    met = shorter.where(F.size("conditions") >= least_size).withColumn("rarest", F.explode("conditions")).join(
        patterns.withColumn("rarest", rarest), "rarest"
    )
    counts = met.where(F.size(F.array_except("pattern", "conditions")) == 0).groupBy("pattern").agg(
        F.sum("persons").alias("persons"), F.sum("killed").alias("killed")
    )
    lift = F.col("killed") / F.col("persons") / F.lit(dead / everyone)
    return counts.select(F.col("pattern").alias("conditions"), "persons", "killed", lift.alias("lift"))
