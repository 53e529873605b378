"""Insert/delete string similarity on 0-100, as a Spark column expression.

``score(a, b) = 200 x LCS(a, b) / (len(a) + len(b))`` where LCS is the longest
common subsequence and lengths count code points.  This is not Levenshtein
similarity; the two rank candidates differently.

LCS is computed with the bit-parallel recurrence of Allison and Dix (1986) /
Crochemore et al. (2001) over a 64-bit word: bit j of the state stands for
position j of the shorter string, so strings of up to 62 code points need one
``BIGINT`` and the whole fold runs inside the JVM as higher-order functions.
Pairs where both strings are longer fall back to a vectorized dynamic program
in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from simlytics.functions.executors import ship_package

WORD_BITS = 62
CHARACTER_GROUPS = 32


def _shl(x: Column, n: Column) -> Column:
    """x << n with a column shift (the Python helper only takes a constant)."""
    return F.call_function("shiftleft", x, n)


def _lcs_bitparallel(a: Column, b: Column) -> Column:
    """LCS length for len(b) <= 62 (a of any length)."""
    lb = F.length(b)
    full = _shl(F.lit(1).cast("bigint"), lb) - F.lit(1).cast("bigint")
    # One match mask per character of a: bit j set where b[j] equals it.
    masks = F.transform(
        F.sequence(F.lit(1), F.length(a)),
        lambda i: F.aggregate(
            F.sequence(F.lit(0), lb - 1),
            F.lit(0).cast("bigint"),
            lambda acc, j: acc.bitwiseOR(
                F.when(b.substr(j + 1, F.lit(1)) == a.substr(i, F.lit(1)),
                       _shl(F.lit(1).cast("bigint"), j))
                .otherwise(F.lit(0).cast("bigint")))))
    v = F.aggregate(
        masks, full,
        lambda v, m: ((v + v.bitwiseAND(m)).bitwiseOR(v - v.bitwiseAND(m))).bitwiseAND(full))
    return lb - F.bit_count(v)


def lcs_dp(a: str, b: str) -> int:
    """Longest common subsequence length by the classic row-by-row program."""
    if len(a) < len(b):
        a, b = b, a
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


@pandas_udf(T.IntegerType())
def _lcs_long(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_dp(x, y) for x, y in zip(a, b)], dtype="int32")


def with_lcs(pairs: DataFrame, a: str, b: str, out: str = "lcs") -> DataFrame:
    """Add the LCS length of columns ``a`` and ``b`` (both non-NULL).

    The shorter string takes the bit positions.  Pairs where both exceed the
    word size are split off and go through the dynamic program.
    """
    ca, cb = F.col(a), F.col(b)
    shorter = F.when(F.length(ca) <= F.length(cb), ca).otherwise(cb)
    longer = F.when(F.length(ca) <= F.length(cb), cb).otherwise(ca)
    is_short = F.least(F.length(ca), F.length(cb)) <= WORD_BITS
    ship_package(pairs.sparkSession)
    short = pairs.filter(is_short).withColumn(out, _lcs_bitparallel(longer, shorter).cast("int"))
    long = pairs.filter(~is_short).withColumn(out, _lcs_long(ca, cb))
    return short.unionByName(long)


def character_counts(name: Column) -> Column:
    """How many characters of ``name`` fall into each of a few groups of characters."""
    groups = F.transform(F.split(name, ""), lambda c: F.pmod(F.ascii(c), F.lit(CHARACTER_GROUPS)))
    return F.transform(F.sequence(F.lit(0), F.lit(CHARACTER_GROUPS - 1)),
                       lambda group: F.size(F.filter(groups, lambda c: c == group)))


def shared_characters(a: Column, b: Column) -> Column:
    """Most characters that two names can have in common, given their ``character_counts``; never below their LCS."""
    return F.reduce(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)


def score_from_lcs(lcs: Column, a: Column, b: Column) -> Column:
    """200 x LCS / (len a + len b); 0 when both are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * lcs / total)


def reaches_cutoff(lcs: Column, a: Column, b: Column, cutoff: float) -> Column:
    """score >= cutoff, tested without rounding: 200 x LCS >= cutoff x (len a + len b)."""
    return F.lit(200) * lcs >= F.lit(cutoff) * (F.length(a) + F.length(b))
