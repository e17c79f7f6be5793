"""Risk of death by contributing factor, and of death or severe injury by person."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.licences import normalised_code
from crashlens.session import stored

CRASH = "CRASH_ID"
FACTORS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]
#: Factor texts that name none.
NO_FACTOR = ["", "NA", "NONE", "UNKNOWN"]


def factor_fatality_risk(units: DataFrame, persons: DataFrame) -> DataFrame:
    """How much likelier a crash is fatal with a factor, or two together, than without, with a 95 % interval.

    Crashes are first counted by their whole set of factors. Pairs are formed from
    the distinct sets alone, whose number depends on the vocabulary.
    """
    factors = F.filter(F.array(*map(normalised_code, FACTORS)), lambda factor: ~factor.isin(NO_FACTOR))
    crashes = units.select(CRASH, F.explode_outer(factors).alias("factor")).groupBy(CRASH).agg(
        F.sort_array(F.collect_set("factor")).alias("factors")
    )
    fatal = persons.where("PRSN_INJRY_SEV_ID = 'KILLED'").select(CRASH, F.lit(1).alias("fatal")).distinct()
    sets = crashes.join(fatal, CRASH, "left").groupBy("factors").agg(F.count("*").alias("n"), F.count("fatal").alias("a"))

    def pair(one: Column, other: Column) -> Column:
        return F.struct(one.alias("factor_1"), other.alias("factor_2"))

    none = F.lit(None).cast("string")
    later = F.transform("factors", lambda one: F.transform(F.filter("factors", lambda x: x > one), lambda x: pair(one, x)))
    # The row without any factor stands for all crashes.
    rows = F.concat(F.array(pair(none, none)), F.transform("factors", lambda one: pair(one, none)), F.flatten(later))
    counts = sets.select(F.explode(rows).alias("row"), "n", "a").groupBy("row.factor_1", "row.factor_2").agg(
        F.sum("n").alias("crashes"), F.sum("a").alias("fatal_crashes")
    )
    # One task sees all rows here: at most one for each two factors of the vocabulary.
    every = Window.partitionBy(F.lit(0))
    total = {name: F.max(F.when(F.col("factor_1").isNull(), F.col(name))).over(every) for name in ("crashes", "fatal_crashes")}
    others = counts.select(
        "*", (total["crashes"] - F.col("crashes")).alias("m"), (total["fatal_crashes"] - F.col("fatal_crashes")).alias("b")
    ).where("factor_1 is not null")
    ratio = F.when(F.col("b") > 0, F.expr("(fatal_crashes / crashes) / (b / m)"))
    spread = F.when(F.expr("fatal_crashes > 0 and b > 0"), F.expr("1.96D * sqrt(1D / fatal_crashes - 1D / crashes + 1D / b - 1D / m)"))
    return others.select("factor_1", "factor_2", "crashes", "fatal_crashes", ratio.alias("risk_ratio"), spread.alias("spread")).select(
        "factor_1", "factor_2", "crashes", "fatal_crashes", "risk_ratio",
        (F.col("risk_ratio") * F.exp(-F.col("spread"))).alias("ci_low"),
        (F.col("risk_ratio") * F.exp("spread")).alias("ci_high"),
    )


#: Injury levels that count as severe.
SEVERE = ["KILLED", "INCAPACITATING INJURY"]


def restraint_effect(persons: DataFrame) -> DataFrame:
    """The risk of death or severe injury with each restraint, relative to none, among people in the same crash.

    Returns ``restraint``, ``crashes`` (those with people of both kinds), ``risk_ratio`` and its
    95 % interval: the Mantel-Haenszel estimate over crashes, which removes what a
    crash does to everyone in it. The ratio is NULL where nobody without a restraint
    was severely injured. Repeated rows count once; unknown restraints and injuries don't count.
    """
    known = [F.col(name).isNotNull() & ~F.col(name).isin("NA", "UNKNOWN") for name in ("PRSN_REST_ID", "PRSN_INJRY_SEV_ID")]
    people = persons.where(known[0] & known[1]).select(CRASH, "UNIT_NBR", "PRSN_NBR", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID").distinct()
    counts = people.groupBy(CRASH, F.col("PRSN_REST_ID").alias("restraint")).agg(
        F.count("*").cast("double").alias("n1"), F.count_if(F.col("PRSN_INJRY_SEV_ID").isin(SEVERE)).cast("double").alias("a")
    )
    none = F.col("restraint") == "NONE"
    # A crash has one row here for each restraint in use, however many people were in it.
    crashes = counts.groupBy(CRASH).agg(
        F.max(F.when(none, F.col("n1"))).alias("n0"),
        F.max(F.when(none, F.col("a"))).alias("b"),
        F.collect_list(F.when(~none, F.struct("restraint", "n1", "a"))).alias("others"),
    )
    both = crashes.where("n0 is not null").select("n0", "b", F.inline("others")).withColumn("n", F.expr("n0 + n1"))
    sums = both.groupBy("restraint").agg(
        F.count("*").alias("crashes"),
        F.sum(F.expr("a * n0 / n")).alias("r"),
        F.sum(F.expr("b * n1 / n")).alias("s"),
        F.sum(F.expr("(n1 * n0 * (a + b) - a * b * n) / (n * n)")).alias("v"),
    )
    ratio, spread = F.expr("r / nullif(s, 0)"), F.expr("1.96D * sqrt(v / nullif(r * s, 0))")
    return sums.select(
        "restraint", "crashes", ratio.alias("risk_ratio"), (ratio * F.exp(-spread)).alias("ci_low"), (ratio * F.exp(spread)).alias("ci_high")
    )


#: What is known of each person before the crash.
TRAITS = ["seat", "restraint", "airbag", "age", "vehicle"]


def traits_of_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row for each person: keys, ``TRAITS`` as codes, and whether they were killed or severely injured.

    Amended and repeated rows count once: the greatest value of each column stays.
    """

    def code(column: str) -> Column:
        return F.coalesce(F.max(normalised_code(column)), F.lit("NA"))

    age = F.max(F.when(F.col("PRSN_AGE").rlike("^[0-9]{1,3}$"), F.col("PRSN_AGE").try_cast("int")))
    own = persons.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(
        code("PRSN_OCCPNT_POS_ID").alias("seat"),
        code("PRSN_REST_ID").alias("restraint"),
        code("PRSN_AIRBAG_ID").alias("airbag"),
        F.coalesce(F.least(F.floor(age / 10), F.lit(9)).cast("string"), F.lit("NA")).alias("age"),
        F.coalesce(F.bool_or(normalised_code("PRSN_INJRY_SEV_ID").isin(SEVERE)), F.lit(False)).cast("double").alias("severe"),
    )
    vehicles = units.groupBy("CRASH_ID", "UNIT_NBR").agg(code("VEH_BODY_STYL_ID").alias("vehicle"))
    return own.join(vehicles, ["CRASH_ID", "UNIT_NBR"], "left").fillna("NA", ["vehicle"])


def injury_risk_scores(persons: DataFrame, units: DataFrame, folds: int = 5) -> DataFrame:
    """The probability that each person is killed or severely injured, from seat, restraint, airbag, age and vehicle.

    A logistic regression learns from all crashes but one in ``folds``, whose
    persons are marked ``held_out``. It sees persons counted by their traits: the
    rows it learns from grow with the combinations that occur, not with the persons.
    Without severe injuries to learn from every score is 0.
    """
    people = traits_of_persons(persons, units).withColumn("held_out", F.pmod(F.xxhash64(CRASH), F.lit(folds)) == 0)
    # Stored, since each pass of the fit reads it.
    counted = stored(people.where("not held_out").groupBy(*TRAITS, "severe").agg(F.count("*").cast("double").alias("weight")))
    keys = people.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "held_out", F.col("severe").cast("int").alias("severe"), *TRAITS)
    columns = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "held_out", "severe"]
    if counted.where("severe = 1").isEmpty():
        return keys.select(*columns, F.lit(0.0).alias("score"))
    indexed, encoded = [f"{x}_index" for x in TRAITS], [f"{x}_vector" for x in TRAITS]
    steps = [
        StringIndexer(inputCols=TRAITS, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(labelCol="severe", weightCol="weight", regParam=1e-4),
    ]
    model = Pipeline(stages=steps).fit(counted)
    return model.transform(keys).select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
