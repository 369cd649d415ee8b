"""Shapes shared across domains: grouped KPIs, bands, global dense ranks, shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import ratio
from ferrule.session import stored

#: Distinct values that one task puts in order.
VALUES_PER_TASK = 100_000
#: Rows that one task groups or joins.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that a stored table needs, so that the memory of each stays the same as the table grows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def bands(value: Column, rules: Sequence[tuple[Column | float, str]], default: str) -> Column:
    """First matching band: ``rules`` are (condition or lower bound, label) in order."""
    out = None
    for cond, label in rules:
        c = cond if isinstance(cond, Column) else value >= F.lit(cond)
        out = F.when(c, label) if out is None else out.when(c, label)
    return out.otherwise(default) if out is not None else F.lit(default)


def greatest_texts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The greatest text of a column in each group.

    Spark sorts all rows of an aggregation that takes the greatest text, so the
    texts are taken apart from other figures, and only once each.
    """
    return rows.select(*keys, column).distinct().groupBy(*keys).agg(F.max(column).alias(column))


def with_texts(groups: DataFrame, rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the greatest text of a column of ``rows`` to the other figures of their groups."""
    texts = greatest_texts(rows, keys, column).select(*[F.col(k).alias(f"_of_{k}") for k in keys], column)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return groups.join(texts, same, "left").drop(*[f"_of_{k}" for k in keys])


def grouped(rows: DataFrame, keys: Sequence[str], figures: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """Figures of each group, and how many different values columns have in it (``distinct``: column to new name).

    Spark copies every row, with room for all figures, once for each column of which
    it counts different values.  Here each column is counted by itself, and only keys
    and values are kept and sent.  ``rows`` are read once for each, so they should be
    stored; figures are numbers or dates.
    """
    parts = [rows.groupBy(*keys).agg(*figures)]
    parts += [rows.select(*keys, c).distinct().groupBy(*keys).agg(F.count(c).alias(name)) for c, name in distinct.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in both.columns if c not in keys])  # one part has the figure


def encounter_kpis(enc: DataFrame, keys: Sequence[str], distinct: Sequence[str]) -> DataFrame:
    """Per group: encounters, distinct counts of ``distinct`` columns, total and mean cost."""
    names = {"patient_id": "patients", "practice_id": "practices", "clinician_id": "clinicians"}
    figures = [F.count(F.lit(1)).alias("encounters"), F.sum("cost").alias("_total_cost")]
    g = grouped(enc, keys, figures, {c: names.get(c, c) for c in distinct})
    return g.withColumn("total_cost", F.col("_total_cost").cast("decimal(18,2)")).withColumn(
        "avg_cost", ratio(F.col("_total_cost"), F.col("encounters"), 2)
    ).drop("_total_cost")


def dense_rank_within(partition: Sequence[str], order: Column) -> Column:
    return F.dense_rank().over(Window.partitionBy(*partition).orderBy(order)).cast("int")


def global_dense_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add dense ranks over the whole frame, highest value first, without a single-task window.

    ``ranks`` maps each new column to the column it ranks; nulls get no rank.
    ``df`` is stored first, so it is computed once however often it is read.
    """
    rows = ranked = stored(df, "ranked")
    for name, value in ranks.items():
        places = _places(rows.select(F.col(value).alias("_v")), name)
        ranked = ranked.join(places, F.col(value) == F.col("_v"), "left").drop("_v")
    return ranked


def _in_ranges(rows: DataFrame, value: str) -> DataFrame:
    """Add ``_range``, which splits rows by value into as many ranges as their number needs.

    The bounds are approximate quantiles, so equal values share a range.  Range 0
    has the highest values.
    """
    ranges = rows.count() // VALUES_PER_TASK + 1
    number = F.col(value).cast("double")
    bounds = rows.agg(F.percentile_approx(number, [i / ranges for i in range(1, ranges + 1)], 10000).alias("_b"))
    return rows.crossJoin(F.broadcast(bounds)).select(  # one row
        *rows.columns, F.size(F.filter("_b", lambda b: b > number)).alias("_range")
    )


def _places(values: DataFrame, name: str) -> DataFrame:
    """The dense rank of each distinct value of column ``_v``.

    Each range of values is ranked on its own; the sizes of the higher ranges give
    its first rank.
    """
    keyed = _in_ranges(values.filter(F.col("_v").isNotNull()).distinct(), "_v")
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    within = F.dense_rank().over(Window.partitionBy("_range").orderBy(F.desc("_v")))
    return keyed.join(F.broadcast(firsts), "_range").select("_v", (F.col("_before") + within).cast("int").alias(name))


def share(part: Column, partition: Sequence[str], scale: int = 4) -> Column:
    """part / sum(part) over the partition, rounded half-up."""
    total = F.sum(part).over(Window.partitionBy(*partition))
    return ratio(part, total, scale)


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Continuous percentiles per group, interpolated between neighbouring values.

    For probability p over n sorted values, the position h = (n - 1) p (0-based)
    gives v[floor h] + (h - floor h)(v[ceil h] - v[floor h]).

    Rows are first counted by value, and values by range.  The counts show which
    ranges hold the wanted positions, and only the values of those are put in
    order, each range in a task of its own.  Null values are left out.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = _in_ranges(stored(counted, "value-counts"), value)
    size, group = F.col("_size"), Window.partitionBy(*groups)
    sizes = ranged.groupBy(*groups, "_range").agg(F.sum("_c").alias("_size"))
    upwards = group.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_range").alias("_at"), size,
        (F.sum(size).over(upwards) - size).alias("_before"), F.sum(size).over(group).alias("_n"),
    )
    exact = [(F.col("_n") - 1).cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(10,8)") for p in probs]

    def holds(first: Column, count: Column, position: Column) -> Column:
        return (first <= position) & (position < first + count)

    wanted = [holds(F.col("_before"), size, side(h)) for h in exact for side in (F.floor, F.ceil)]
    sizes = sizes.filter(reduce(or_, wanted))  # at most two ranges of a group for each percentile
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    rows = ranged.join(sizes, reduce(and_, same, F.col("_range") == F.col("_at")))
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_first", F.col("_before") + F.sum("_c").over(within) - F.col("_c"))
    number, aggs = F.col(value).cast("decimal(38,10)"), []
    for h, name in zip(exact, names):
        low, high = (F.max(F.when(holds(F.col("_first"), F.col("_c"), side(h)), number)) for side in (F.floor, F.ceil))
        aggs.append((low + F.max(h - F.floor(h)) * (high - low)).cast("double").alias(name))
    return rows.groupBy(*groups).agg(*aggs)
