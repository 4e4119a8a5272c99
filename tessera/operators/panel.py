"""Roll-ups of a typed monthly customer panel.

A customer-month (customer, snapshot date) holds a product when any of its rows has
the flag set, so repeated and conflicting rows are first collapsed per customer-month.
Customer-months and latest attributes are rolled up after their rows are dealt by customer;
every other roll-up is a hash or sort aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.joins import dealt
from tessera.session import checkpoint_root
from tessera.sources.panel_schema import (ATTRIBUTE_COLUMNS, HIST_COLUMNS, PRODUCT_COLUMNS,
                                          TARGET_COLUMNS)

ENTITY = "ncodpers"
PERIOD = "fecha_dato"
#: Group tables of up to this many rows (a key and a number each) are broadcast.
BROADCAST_GROUPS = 100_000


def held(flag: str) -> Column:
    return F.when(F.col(flag) == 1, F.lit(1)).otherwise(F.lit(0))


def held_bits(items: Sequence[str] = PRODUCT_COLUMNS) -> Column:
    """The products that a row holds, as the bits of one number (63 items at most)."""
    return F.expr(" | ".join(f"if({text.ref(p)} = 1, {1 << i}L, 0L)" for i, p in enumerate(items)))


def bit(number: str, i: int) -> Column:
    """Bit ``i`` of the column ``number``, as 0 or 1."""
    return F.shiftright(number, i).bitwiseAND(1).cast("int")


def customer_months(panel: DataFrame, items: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """One row per (customer, date): 1 for each product any of its rows holds, and its row count.

    Rows whose date is not a real date form their own NULL-date group, so customers
    without any valid month are still present; callers filter dates as they need.

    A row's products travel as the bits of one number. Few rows share a customer and month,
    so rows are dealt by customer before anything is grouped, and roll-ups per customer need
    no further shuffle. The number of parts follows the number of rows, so a task holds the
    same share of the customers however long the panel is.
    """
    rows = dealt(panel.select(ENTITY, PERIOD, held_bits(items).alias("_held")), ENTITY)
    months = rows.groupBy(ENTITY, PERIOD).agg(F.bit_or("_held").alias("_held"), F.count(F.lit(1)).alias("n_rows"))
    return months.select(ENTITY, PERIOD, *[bit("_held", i).alias(p) for i, p in enumerate(items)], "n_rows")


def n_held(items: Sequence[str] = PRODUCT_COLUMNS) -> Column:
    return F.aggregate(F.array(*[F.col(p) for p in items]), F.lit(0), lambda a, x: a + x).cast("int")


def product_months(cm: DataFrame, items: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Per customer, the number of valid months in which each product was held."""
    valid = F.col(PERIOD).isNotNull()
    return cm.groupBy(ENTITY).agg(
        *[F.sum(F.when(valid, F.col(p)).otherwise(0)).cast("bigint").alias(p) for p in items])


def holdings_at(panel: DataFrame, period: str, items: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Per customer with rows at ``period``: 1 for each product held that month.

    The date is fixed, so the roll-up groups by customer alone and its output is
    already hash-partitioned for joins on the customer id.
    """
    at = panel.where(F.col(PERIOD) == F.lit(period).cast("date"))
    return at.groupBy(ENTITY).agg(*[F.max(held(p)).alias(p) for p in items])


def explode_items(df: DataFrame, keep: Sequence[str], items: Sequence[str] = PRODUCT_COLUMNS,
                  value: str = "value") -> DataFrame:
    """(keep..., product, product_index, value) for each of the item columns."""
    structs = [F.struct(F.lit(p).alias("product"), F.lit(i).alias("product_index"), F.col(p).alias(value))
               for i, p in enumerate(items)]
    return df.select(*keep, F.inline(F.array(*structs)))


def latest_attributes(panel: DataFrame, attrs: Sequence[str] = ATTRIBUTE_COLUMNS,
                      backfill: Sequence[str] = ("age", "renta")) -> DataFrame:
    """Per customer: the latest valid date, and each attribute from that month's rows.

    ``max(struct(date, value))`` picks the latest date and, among that date's rows,
    the greatest value (NULL sorts lowest), all in one aggregate. Back-filled columns
    use the latest month in which they are known instead.

    Spark sorts the rows for an aggregate of texts, so they are dealt by customer first: a
    task then sorts one share of the customers, not all rows of the files that it reads.
    """
    d = F.col(PERIOD)
    out = [F.max(d).alias("last_" + PERIOD)]
    for a in attrs:
        v = F.col(a)
        if a in backfill:
            pick = F.max(F.when(d.isNotNull() & v.isNotNull(), F.struct(d.alias("d"), v.alias("v"))))
        else:
            pick = F.max(F.when(d.isNotNull(), F.struct(d.alias("d"), v.alias("v"))))
        out.append(pick.getField("v").alias(a))
    return dealt(panel.select(ENTITY, PERIOD, *attrs), ENTITY).groupBy(ENTITY).agg(*out)


def history_and_target(cm: DataFrame, target: str, items: Sequence[str] = PRODUCT_COLUMNS,
                       hist_names: Sequence[str] = HIST_COLUMNS, target_names: Sequence[str] = TARGET_COLUMNS,
                       include_target: bool = False) -> DataFrame:
    """Per customer, months held per product before the target month, and target-month holdings.

    With ``include_target`` the history also counts the target month (for scoring).
    """
    d = F.col(PERIOD)
    t = F.lit(target).cast("date")
    before = (d <= t) if include_target else (d < t)
    aggs = [F.sum(F.when(before, F.col(p)).otherwise(0)).cast("bigint").alias(h)
            for p, h in zip(items, hist_names)]
    aggs += [F.coalesce(F.max(F.when(d == t, F.col(p))), F.lit(0)).cast("int").alias(g)
             for p, g in zip(items, target_names)]
    return cm.groupBy(ENTITY).agg(*aggs)


def snapshot_moves(cm: DataFrame, items: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Per date after the first and item: how customers moved since the date before.

    ``n_kept``, ``n_added``, ``n_dropped`` and ``n_without`` count customers present at both
    dates; ``n_left`` counts holders without a row at the later one. A customer's holdings
    travel as one bit mask, and the counts are combined before the shuffle.
    """
    mask = sum((F.shiftleft(F.col(c).cast("bigint"), i) for i, c in enumerate(items)), F.lit(0))
    months = cm.where(F.col(PERIOD).isNotNull() & F.col(ENTITY).isNotNull()).select(ENTITY, PERIOD, mask.alias("now"))
    dates = months.select(PERIOD).distinct()  # one row per snapshot
    order = Window.orderBy(PERIOD)
    steps = dates.select(PERIOD, F.lead(PERIOD).over(order).alias("_next"), F.lag(PERIOD).over(order).alias("_last"))
    placed = months.join(F.broadcast(steps), PERIOD)
    later = placed.where("_last IS NOT NULL").select(ENTITY, PERIOD, "now", F.lit(None).cast("bigint").alias("before"))
    earlier = placed.where("_next IS NOT NULL").select(
        ENTITY, F.col("_next").alias(PERIOD), F.lit(None).cast("bigint").alias("now"), F.col("now").alias("before"))
    moves = later.unionByName(earlier).groupBy(ENTITY, PERIOD).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    tests = {"n_kept": "before & {b} != 0 AND now & {b} != 0", "n_added": "before & {b} = 0 AND now & {b} != 0",
             "n_dropped": "before & {b} != 0 AND now & {b} = 0", "n_without": "before & {b} = 0 AND now & {b} = 0",
             "n_left": "before & {b} != 0 AND now IS NULL"}
    counts = moves.groupBy(PERIOD).agg(*[F.expr(f"count_if({test.format(b=f'{1 << i}L')}) AS {name}_{i}")
                                         for i in range(len(items)) for name, test in tests.items()])
    rows = [F.struct(F.lit(c).alias("product"), F.lit(i).alias("product_index"),
                     *[F.col(f"{name}_{i}").alias(name) for name in tests]) for i, c in enumerate(items)]
    return counts.select(PERIOD, F.inline(F.array(*rows)))


def join_group_values(df: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """Add the columns of ``groups`` (one row per value of ``by``, NULL included) to ``df``.

    Up to ``BROADCAST_GROUPS`` groups are broadcast, so a group with a large share of the
    rows stays where it is. More groups than that are joined by a shuffle, whose large
    partitions adaptive execution splits.
    """
    groups = groups.withColumnRenamed(by, "_group")
    few = groups.count() <= BROADCAST_GROUPS
    return df.join(F.broadcast(groups) if few else groups, F.col(by).eqNullSafe(F.col("_group")), "left").drop("_group")


def newly_added(panel: DataFrame, target: str, previous: str,
                items: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """(customer, product, index) held at ``target`` and not at ``previous``, in one roll-up."""
    d = F.col(PERIOD)
    t, p = F.lit(target).cast("date"), F.lit(previous).cast("date")
    two = panel.where(d.isin(t, p))
    per = two.groupBy(ENTITY).agg(
        *[F.max(F.when(d == t, held(c))).alias(f"t{i}") for i, c in enumerate(items)],
        *[F.max(F.when(d == p, held(c))).alias(f"p{i}") for i, c in enumerate(items)])
    structs = [F.struct(F.lit(c).alias("product"), F.lit(i).alias("product_index"),
                        ((F.col(f"t{i}") == 1) & (F.coalesce(F.col(f"p{i}"), F.lit(0)) == 0)).alias("_new"))
               for i, c in enumerate(items)]
    return per.select(ENTITY, F.inline(F.array(*structs))).where("_new").drop("_new")


def item_popularity(cm: DataFrame, items: Sequence[str] = PRODUCT_COLUMNS,
                    until: str | None = None) -> DataFrame:
    """Customer-months holding each product (valid dates, optionally up to ``until``)."""
    cond = F.col(PERIOD).isNotNull()
    if until:
        cond = cond & (F.col(PERIOD) <= F.lit(until).cast("date"))
    sums = cm.where(cond).agg(*[F.sum(F.col(p)).cast("bigint").alias(f"_{i}") for i, p in enumerate(items)])
    structs = [F.struct(F.lit(p).alias("product"), F.lit(i).alias("product_index"),
                        F.coalesce(F.col(f"_{i}"), F.lit(0).cast("bigint")).alias("popularity"))
               for i, p in enumerate(items)]
    return sums.select(F.inline(F.array(*structs)))


def popularity_prior(popularity: DataFrame, step: float = 0.2) -> DataFrame:
    """Prior = -step x zero-based popularity rank, most popular first, ties to the lower index.

    The input has one row per product, so the unpartitioned window sorts a table whose
    size is the product count.
    """
    w = Window.orderBy(F.col("popularity").desc(), F.col("product_index").asc())
    rank = (F.row_number().over(w) - 1).cast("int")
    return popularity.select("product", "product_index", "popularity", rank.alias("popularity_rank")) \
        .withColumn("prior", F.lit(-step) * F.col("popularity_rank"))


def group_mean_impute(df: DataFrame, col: str, by: str, flag: str) -> DataFrame:
    """Fill ``col`` with the mean of its group (NULL group included); if the group has no
    known value, with the overall mean. ``flag`` marks filled rows.

    Group sums and counts are one partially aggregated group-by whose size is the number
    of groups; the overall mean is derived from them, so the input is aggregated once
    and both uses of the group table share one shuffle.
    """
    checkpoint_root(df.sparkSession)
    groups = df.groupBy(by).agg(F.sum(col).alias("_gsum"), F.count(col).alias("_gn")).checkpoint()
    overall = groups.agg((F.sum("_gsum") / F.sum("_gn")).alias("_omean"))
    means = groups.select(by, (F.col("_gsum") / F.col("_gn")).alias("_gmean"))
    joined = join_group_values(df, means, by).crossJoin(F.broadcast(overall))
    filled = F.coalesce(F.col(col), F.col("_gmean"), F.col("_omean"))
    return joined.withColumn(flag, F.col(col).isNull()).withColumn(col, filled).drop("_gmean", "_omean")


def global_mean_impute(df: DataFrame, col: str, flag: str) -> DataFrame:
    overall = df.agg(F.avg(col).alias("_omean"))
    return (df.crossJoin(F.broadcast(overall))
            .withColumn(flag, F.col(col).isNull())
            .withColumn(col, F.coalesce(F.col(col).cast("double"), F.col("_omean"))).drop("_omean"))
