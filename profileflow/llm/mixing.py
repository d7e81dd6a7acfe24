"""Sampling a corpus so that its sources, languages and topics reach target shares of tokens.

Iterative proportional fitting on the table of token counts per combination of groups: the
weights are scaled to the target shares of one dimension after the other until all fit, and never
exceed the tokens there are. Each document is then drawn with the probability its combination
needs. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from profileflow.llm.storage import stored

#: Target shares of the values of one dimension, or the power of tempered natural shares.
Target = Mapping[str, float] | float

# Name of the group of documents without a value.
NONE = ""


def token_count(text: Column | str) -> Column:
    """Number of words between white space, as a cheap stand-in for tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def target_weights(
    docs: DataFrame,
    groups: Mapping[str, tuple[Column, Target]],
    tokens: Column,
    size: float = 0.25,
    tolerance: float = 1e-4,
    sweeps: int = 50,
) -> DataFrame:
    """One row per combination of groups: its ``tokens``, fitted ``weight`` and ``probability``.

    ``groups`` names each dimension and gives its column and target. A number is a power: 1
    keeps the natural shares, 0 makes the groups of the dimension equal, values between temper
    them. A mapping gives shares directly; groups it leaves out share what is left of 1 in
    their natural proportions. Null is a group of its own.

    ``size`` is the share of all tokens to draw and ``weight`` the tokens expected from a
    combination, never more than it has. Groups too small for their share are taken whole, and
    the others make up for them. Sweeps end when one moves less than ``tolerance`` of the tokens
    to draw; targets that contradict each other are met best in the last dimension.
    """
    names = list(groups)
    keyed = docs.select(*(_group(c).alias(n) for n, (c, _) in groups.items()), tokens.alias("tokens"))
    cells = stored(keyed.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens")), "mix-cells")
    aim = size * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    filled = cells.where("tokens > 0").withColumn("weight", F.col("tokens") * size)
    for name, (_, target) in groups.items():
        filled = filled.join(_aims(cells, name, target, aim), name)
    filled = stored(filled, "mix-targets")
    full = F.col("weight") >= F.col("tokens")
    for _ in range(sweeps):
        seen = Observation()
        filled = filled.withColumn("before", F.col("weight"))
        for name in names:
            sums = filled.groupBy(name).agg(
                F.sum("weight").alias("sum"), F.sum(F.when(full, F.col("weight")).otherwise(0.0)).alias("full")
            )
            # Only combinations with tokens left can make up for what is missing.
            missing = (F.col(f"{name}_aim") - F.col("full")) / (F.col("sum") - F.col("full"))
            scale = F.when(F.col("sum") >= F.col(f"{name}_aim"), F.col(f"{name}_aim") / F.col("sum")).when(
                F.col("sum") > F.col("full"), missing
            )
            weight = F.when(F.col(f"{name}_whole"), F.col("tokens")).otherwise(
                F.least("tokens", F.col("weight") * F.coalesce(scale, F.lit(1.0)))
            )
            filled = filled.join(sums, name).withColumn("weight", weight).drop("sum", "full")
        moved = F.sum(F.abs(F.col("weight") - F.col("before"))).alias("moved")
        filled = stored(filled.observe(seen, moved).drop("before"), "mix-weights")
        if (seen.get["moved"] or 0) <= tolerance * aim:
            break
    fitted = filled.select(*names, "weight", (F.col("weight") / F.col("tokens")).alias("probability"))
    return cells.join(fitted, names, "left").fillna(0.0, ["weight", "probability"])


def _group(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(NONE))


def _aims(cells: DataFrame, name: str, target: Target, size: float) -> DataFrame:
    """Tokens to draw from each group of one dimension, ``size`` in all, and whether that is the whole group."""
    sums = cells.groupBy(name).agg(F.sum("tokens").alias("sum")).where("sum > 0")
    if isinstance(target, Mapping):
        fixed = F.lit(None).cast("double")
        for value, share in target.items():
            fixed = F.when(F.col(name) == value, F.lit(float(share))).otherwise(fixed)
        rest = max(0.0, 1.0 - sum(target.values()))
        sums = sums.withColumn("fixed", fixed)
        others = sums.where("fixed is null").agg(F.sum("sum")).first()[0] or 1.0
        sums = sums.withColumn("share", F.coalesce("fixed", F.col("sum") * (rest / others)))
    else:
        sums = sums.withColumn("share", F.pow("sum", F.lit(float(target))))
    sums = stored(sums.where("share > 0").select(name, "sum", "share"), "mix-shares")
    level = size / (sums.agg(F.sum("share")).first()[0] or 1.0)
    while True:
        whole = F.col("share") * level >= F.col("sum")
        taken, rest = sums.agg(F.sum(F.when(whole, F.col("sum"))), F.sum(F.when(~whole, F.col("share")))).first()
        # What whole groups lack goes to the rest, which may use up more of them.
        higher = (size - (taken or 0.0)) / rest if rest else level
        if higher <= level * (1 + 1e-9):
            break
        level = higher
    return sums.select(name, F.least("sum", F.col("share") * level).alias(f"{name}_aim"), whole.alias(f"{name}_whole"))


def sample_to_targets(
    docs: DataFrame,
    groups: Mapping[str, tuple[Column, Target]],
    tokens: Column,
    key: str = "doc_id",
    seed: int = 42,
    size: float = 0.25,
) -> DataFrame:
    """The documents drawn, with all their columns and ``probability`` (replaced if there is one).

    ``size`` is the share of all tokens to draw; groups too small for their target come whole.
    Whether a document is drawn follows from its key and ``seed`` alone, so a repeated task
    draws the same ones. Rows with the same key are drawn together. An empty table gives none.
    """
    # Stored, its size is known: Spark sends it to the documents instead of shuffling their texts.
    weights = stored(target_weights(docs, groups, tokens, size), "mix-probabilities")
    at = [f"group_{i}" for i in range(len(groups))]
    cells = weights.select(*(F.col(n).alias(a) for n, a in zip(groups, at, strict=True)), F.col("probability").alias("p"))
    rows = docs.select(
        F.struct("*").alias("doc"), *(_group(c).alias(a) for a, (c, _) in zip(at, groups.values(), strict=True))
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.col(f"doc.{key}"), F.lit(seed)), 11) / F.lit(float(1 << 53))
    kept = [f"doc.`{c}`" for c in docs.columns if c != "probability"]
    return rows.join(cells, at).where(draw < F.col("p")).select(*kept, F.col("p").alias("probability"))
