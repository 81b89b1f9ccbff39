"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by their counts.  For every sample a
term draws two gamma variables and one uniform one from its hash, and the term
with the least value wins.  Two texts agree in a sample with a probability
equal to their generalised Jaccard similarity: the sum of the smaller counts
over the sum of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
STEPS = 1024  # quantiles of the gamma distribution
SPLIT = r"[\x20\x09-\x0D]+"


def _gamma_quantiles() -> list[float]:
    """Quantiles of Gamma(2, 1), whose distribution is 1 - (1 + x) exp(-x)."""
    found, x = [], 0.0
    for i in range(STEPS):
        p = (i + 0.5) / STEPS
        low, high = x, 20.0
        for _ in range(50):
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < p else (low, x)
        found.append(x)
    return found


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` of every row of ``texts(*keys, text)``.

    ``keys`` must tell rows apart; repeated rows count as one longer text.  A
    fingerprint is four hex digits a sample, equal for equal texts; a text
    without words has all zeros.  Texts that are already partitioned by some of
    ``keys`` are not shuffled again; others move once.
    """
    spark = texts.sparkSession
    gamma = _gamma_quantiles()
    tables = spark.createDataFrame([(gamma, [math.log(x) for x in gamma])], "g array<double>, l array<double>")
    g, log_g = tables.select("g").scalar(), tables.select("l").scalar()

    words = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), SPLIT, -1)).alias("word"))
    terms = (
        words.select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("w"))
        .groupBy(*keys, "w").agg(F.count("*").alias("n"))
        .withColumn("log_n", F.ln(F.col("n").cast("double")))
    )

    def sample(j: int) -> Column:
        h = F.when(F.col("w").isNotNull(), F.xxhash64("w", F.lit(j)))
        r = g[h.bitwiseAND(STEPS - 1).cast("int")]
        log_c = log_g[F.shiftright(h, 10).bitwiseAND(STEPS - 1).cast("int")]
        beta = F.shiftright(h, 20).bitwiseAND((1 << 20) - 1) / float(1 << 20)
        step = F.floor(F.col("log_n") / r + beta)
        value = log_c - r * (step - beta + 1)
        mark = F.shiftright(h, 40).bitwiseXOR(step * 40503).bitwiseAND(0xFFFF)
        return F.shiftleft((value * (1 << 24)).cast("long"), 16).bitwiseOR(mark)

    least = terms.groupBy(*keys).agg(*[F.min(sample(j)).alias(f"s{j}") for j in range(SAMPLES)])
    digits = [F.lpad(F.hex(F.coalesce(F.col(f"s{j}").bitwiseAND(0xFFFF), F.lit(0))), 4, "0") for j in range(SAMPLES)]
    return least.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree; an estimate of the similarity."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda j: F.substring(a, j * 4 + 1, F.lit(4)) == F.substring(b, j * 4 + 1, F.lit(4))
    )
    return F.size(same) / float(SAMPLES)
