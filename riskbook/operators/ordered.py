"""Running totals and exact quantiles without a single-task window.

A window ordered over a whole run of loans would put the run in one task, and
one run may hold a third of the book. Instead rows are range-partitioned on
(group, order keys) so every task holds a contiguous slice. Each task scans
its slice once (an Arrow batch at a time) for local running sums; the table of
per-slice totals has one row per (slice, group), so the offsets of earlier
slices are a small second aggregate joined back. The sliced table is
checkpointed to the shared checkpoint folder so that slice ids are fixed
before they are reused.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.session import work_dir

#: Ranks that quantile sketches return are off by at most one in so many of a group's values.
SKETCH_ACCURACY = 20_000
#: Width of a bracket on each side of its quantile, in such steps.
SKETCH_MARGIN = 4
#: Groups of at most this times SKETCH_ACCURACY values are sorted whole.
SORTED_WHOLE = 10


def _null_safe_equal(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        xn, yn = x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NaT, \
            y is None or (isinstance(y, float) and np.isnan(y)) or y is pd.NaT
        if xn and yn:
            continue
        if xn != yn or x != y:
            return False
    return True


def _make_local_cumsum(group_cols, sum_cols, integral):
    def local(batches):
        pid = TaskContext.get().partitionId()
        carry_key, carry, seq = None, np.zeros(len(sum_cols)), 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group_cols:
                keys = pdf[group_cols]
                prev = keys.shift(1)
                differs = (keys != prev) & ~(keys.isna() & prev.isna())
                start = differs.any(axis=1).to_numpy()
                start[0] = True
            else:
                start = np.zeros(n, dtype=bool)
                start[0] = True
            gid = np.cumsum(start)
            vals = pdf[sum_cols].astype("float64").fillna(0.0).to_numpy()
            cums = pd.DataFrame(vals).groupby(gid).cumsum().to_numpy()
            first_key = tuple(pdf[group_cols].iloc[0]) if group_cols else ()
            if carry_key is not None and _null_safe_equal(first_key, carry_key):
                cums[gid == 1] += carry
            out = pdf.copy()
            for j, c in enumerate(sum_cols):
                out[f"__lc_{c}"] = np.rint(cums[:, j]).astype("int64") if integral[j] else cums[:, j]
            out["__pid"] = np.int32(pid)
            out["__seq"] = np.arange(seq, seq + n, dtype="int64")
            seq += n
            carry_key = tuple(pdf[group_cols].iloc[-1]) if group_cols else ()
            carry = cums[-1].copy()
            yield out
    return local


def _order_expr(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def running_totals(df: DataFrame, group_cols: list[str], order: list[tuple[str, bool]],
                   sum_cols: list[str], prefix: str = "cum_",
                   num_slices: int | None = None) -> DataFrame:
    """Add ``<prefix><c>``: the inclusive running sum of each ``c`` in ``order`` within each group.

    ``order`` lists (column, ascending). NULL summands count as 0. Rows tied
    on every order key get consecutive (arbitrary) positions, so give a
    unique order key when positions matter.
    """
    work_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [_order_expr(c, a) for c, a in order]
    # Without a number Spark merges slices that are small.
    ranged = df.repartitionByRange(*([num_slices] if num_slices else []), *keys).sortWithinPartitions(*keys)
    fields = {f.name: f.dataType for f in df.schema.fields}
    integral = [isinstance(fields[c], (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                                       T.BooleanType)) for c in sum_cols]
    schema = T.StructType(list(df.schema.fields)
                          + [T.StructField(f"__lc_{c}", T.LongType() if i else T.DoubleType())
                             for c, i in zip(sum_cols, integral)]
                          + [T.StructField("__pid", T.IntegerType()),
                             T.StructField("__seq", T.LongType())])
    local = ranged.mapInPandas(_make_local_cumsum(group_cols, sum_cols, integral), schema)
    local = local.checkpoint(eager=True)
    totals = local.groupBy("__pid", *group_cols).agg(
        *[F.max_by(f"__lc_{c}", "__seq").alias(f"__t_{c}") for c in sum_cols])
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w = w.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("__pid").alias("__opid"), *[F.col(g).alias(f"__og_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"__t_{c}").over(w), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    cond = F.col("__pid") == F.col("__opid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__og_{g}"))
    joined = local.join(offsets, cond, "inner")
    out_cols = [F.col(f.name) for f in df.schema.fields] + [
        (F.col(f"__lc_{c}") + F.col(f"__o_{c}")).alias(f"{prefix}{c}") for c in sum_cols]
    return joined.select(*out_cols)


def row_positions(df: DataFrame, group_cols: list[str], order: list[tuple[str, bool]],
                  out: str = "position", num_slices: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` within its group."""
    one = "__one"
    ranked = running_totals(df.withColumn(one, F.lit(1)), group_cols, order, [one], prefix="__cum", num_slices=num_slices)
    return ranked.withColumnRenamed(f"__cum{one}", out).drop(one)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles of non-NULL, non-NaN ``value_col`` per group.

    With n values sorted ascending x_1..x_n, q gives x_lo + (h − lo)(x_hi − x_lo),
    h = 1 + q(n − 1). Returns (group…, q, value). A mergeable sketch first brackets
    each quantile of a large group; then only values inside the brackets are
    sorted, and those skipped below each bracket are counted, so the ranks are
    exact. Small groups have one bracket that holds all their values.
    """
    groups = [f"__g{i}" for i in range(len(group_cols))]
    x = F.col("__x")
    vals = df.select(*[F.col(c).alias(g) for c, g in zip(group_cols, groups)], F.col(value_col).cast("double").alias("__x"))
    vals = vals.filter(x.isNotNull() & ~F.isnan(x))
    margin = SKETCH_MARGIN / SKETCH_ACCURACY
    sought = [max(q - margin, 0.0) for q in probs] + [min(q + margin, 1.0) for q in probs]
    sketch = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__x").alias("__min"), F.max("__x").alias("__max"),
        F.percentile_approx("__x", sought, SKETCH_ACCURACY).alias("__p"))
    large = F.col("__n") > SORTED_WHOLE * SKETCH_ACCURACY
    # At the ends the sketch may miss the extremes, which are known.
    low = [F.when(large & F.lit(q > margin), F.col("__p")[i]).otherwise(F.col("__min")) for i, q in enumerate(probs)]
    high = [F.when(large & F.lit(q < 1 - margin), F.col("__p")[len(probs) + i]).otherwise(F.col("__max"))
            for i, q in enumerate(probs)]
    brackets = sketch.select(*[F.col(g).alias(f"{g}_b") for g in groups], "__n",
                             *[c.alias(f"__low{i}") for i, c in enumerate(low)],
                             *[c.alias(f"__high{i}") for i, c in enumerate(high)])

    def same_group(a: str, b: str) -> Column:
        return reduce(and_, [F.col(f"{g}{a}").eqNullSafe(F.col(f"{g}{b}")) for g in groups], F.lit(True))

    inside = reduce(or_, [(x >= F.col(f"__low{i}")) & (x <= F.col(f"__high{i}")) for i in range(len(probs))])
    bracketed = vals.join(F.broadcast(brackets), same_group("", "_b")).withColumn("__in", inside)
    skipped = bracketed.where(~F.col("__in")).groupBy(*groups).agg(*[
        F.count(F.when(x < F.col(f"__low{i}"), 1)).alias(f"__s{i}") for i in range(len(probs))])
    sorted_values = bracketed.where("__in").groupBy(*groups, "__x").agg(F.count(F.lit(1)).alias("__c"))
    up_to = Window.partitionBy(*groups).orderBy("__x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = sorted_values.withColumn("__upto", F.sum("__c").over(up_to))

    # The needed ranks, less the values skipped below their bracket: two per group and quantile.
    skipped = skipped.select(*[F.col(g).alias(f"{g}_s") for g in groups], *[f"__s{i}" for i in range(len(probs))])
    targets = brackets.join(F.broadcast(skipped), same_group("_b", "_s"), "left").select(
        *[F.col(f"{g}_b") for g in groups], "__n", F.explode(F.array(*[
            F.struct(F.lit(float(q)).alias("q"), F.coalesce(F.col(f"__s{i}"), F.lit(0)).alias("skipped"),
                     F.col(f"__low{i}").alias("low"), F.col(f"__high{i}").alias("high"))
            for i, q in enumerate(probs)])).alias("__t"))
    h = F.lit(1.0) + F.col("__t.q") * (F.col("__n") - F.lit(1)).cast("double")
    targets = targets.withColumn("__h", h).select(
        *[f"{g}_b" for g in groups], F.col("__t.q").alias("q"), "__t.low", "__t.high", (F.col("__h") - F.floor("__h")).alias("__part"),
        (F.floor("__h") - F.col("__t.skipped")).alias("__lo"), (F.ceil("__h") - F.col("__t.skipped")).alias("__hi"))

    def holds(rank: str) -> Column:
        return (F.col("__upto") - F.col("__c") < F.col(rank)) & (F.col(rank) <= F.col("__upto"))

    met = ranked.join(F.broadcast(targets), same_group("", "_b") & (holds("__lo") | holds("__hi")))
    ends = met.groupBy(*groups, "q", "__part", "low", "high").agg(F.max(F.when(holds("__lo"), x)).alias("__xlo"),
                                                   F.max(F.when(holds("__hi"), x)).alias("__xhi"))
    missed = (F.col("__xlo") < F.col("low")) | (F.col("__xhi") > F.col("high")) | F.col("__xlo").isNull() | F.col("__xhi").isNull()
    value = F.when(missed, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")).otherwise(
        F.col("__xlo") + F.col("__part") * (F.col("__xhi") - F.col("__xlo")))
    return ends.select(*[F.col(g).alias(c) for c, g in zip(group_cols, groups)], "q", value.alias("value"))


def quantile_array(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                   out: str = "edges") -> DataFrame:
    """Quantiles as one array column per group, in the order of ``probs``."""
    q = exact_quantiles(df, group_cols, value_col, probs)
    agg = q.groupBy(*group_cols).agg(F.sort_array(F.collect_list(F.struct("q", "value"))).alias("__qs"))
    return agg.select(*group_cols, F.transform("__qs", lambda s: s["value"]).alias(out))
