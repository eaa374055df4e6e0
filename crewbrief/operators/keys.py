"""Surrogate key and login allocation.

Both number new rows in arrival order without a global single-task window:
the numbering comes from :func:`crewbrief.operators.ranking.running_count`.
Both assume a single writer per run: two concurrent runs would hand out the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.operators.ranking import arrival_bucket, number_rows, running_count, value_bucket
from crewbrief.session import cut_lineage


def current_max(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 when the table is empty): one scalar."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def allocate_dense_ids(new_rows: DataFrame, order: list[str], start_after: int, id_col: str) -> DataFrame:
    """Give each row ``id_col`` = start_after + its 1-based rank in ``order``.

    Ids are dense and above every existing id; gaps below are not reused.
    ``order`` starts with the landing sequence, which buckets the numbering.
    """
    ranked = number_rows(new_rows, [], order, "_rank", arrival_bucket(order[0]), levels=2)
    return ranked.withColumn(id_col, (F.col("_rank") + F.lit(start_after)).cast("bigint")).drop("_rank")


# A login that is a stem followed by '_' and a suffix number without leading zeros.
_SUFFIXED = r"^(.*)_([1-9][0-9]{0,17})\z"


def allocate_logins(new_rows: DataFrame, taken: DataFrame, key: list[str]) -> DataFrame:
    """Lowest free login per new row: ``base``, else ``base_k`` for the smallest free k >= 1.

    ``new_rows`` carry ``key``, ``base`` and the arrival order ``seq``, ``pos``;
    ``taken`` has a ``login`` column (all stored logins, deleted rows included).
    Rows of one base take free suffixes in arrival order, so gaps are filled and
    logins chosen earlier in the run count as taken. Comparison is case-sensitive.

    On sets: with taken suffixes t_1 < t_2 < ... of a base, c_j = t_j - (j - 1)
    counts the free suffixes below t_j; the i-th new row (from 0) gets
    f(i) = i + #{j : c_j <= i}. Stems never contain digits, so a suffixed login
    belongs to exactly one stem and bases are independent.

    The new rows, the taken suffixes of their bases and the stacked counts are
    checkpointed: each is small next to the mirror and is read by several
    branches of the plan, which would otherwise repeat the work upstream.
    """
    new_rows = cut_lineage(new_rows.select(*key, "base", "seq", "pos"))
    bases = new_rows.select("base").distinct()
    logins = taken.select("login").filter(F.col("login").isNotNull()).distinct()
    bare = logins.select(F.col("login").alias("base"), F.lit(0).cast("bigint").alias("k"))
    suffixed = logins.filter(F.col("login").rlike(_SUFFIXED)).select(
        F.regexp_extract("login", _SUFFIXED, 1).alias("base"),
        F.regexp_extract("login", _SUFFIXED, 2).cast("bigint").alias("k"),
    )
    taken_k = cut_lineage(bare.unionByName(suffixed).join(bases, "base", "left_semi").distinct())
    ranked_taken = number_rows(taken_k, ["base"], ["k"], "_j", value_bucket("k"))
    # Consecutive taken suffixes share c, so count them per (base, c) first.
    free_below = (ranked_taken.groupBy("base", (F.col("k") - F.col("_j") + 1).alias("_v"))
                  .agg(F.count("*").alias("_n"))
                  .select("base", "_v", F.lit(0).alias("_t"), "_n"))
    ranked_new = number_rows(new_rows, ["base"], ["seq", "pos"], "_i", arrival_bucket())
    new_side = ranked_new.select(*key, "base", (F.col("_i") - 1).alias("_v"), F.lit(1).alias("_t"),
                                 F.lit(0).cast("long").alias("_n"))
    both = cut_lineage(free_below.unionByName(new_side, allowMissingColumns=True))
    counted = running_count(both, ["base"], ["_v", "_t"], "_below", value_bucket("_v"), weight=F.col("_n"))
    chosen = counted.filter(F.col("_t") == 1).withColumn("_f", F.col("_v") + F.col("_below"))
    login = F.when(F.col("_f") == 0, F.col("base")).otherwise(
        F.concat(F.col("base"), F.lit("_"), F.col("_f").cast("string")))
    return chosen.select(*key, login.alias("login"))
