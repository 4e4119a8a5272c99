"""Recommendations learnt from what customers added next.

An addition is a product that a customer holds at one snapshot and did not hold at the
snapshot before, with rows at both. One model for all products learns from the customer's
attributes and holdings at the earlier snapshot which product was added.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import features as FE
from tessera.operators import models as M
from tessera.operators import recommend as R
from tessera.operators.joins import by_shuffle
from tessera.operators.sampling import split_label
from tessera.plans.panel import ENTITY, PERIOD, customer_month_table, panel
from tessera.session import scratch_path
from tessera.sources.panel import typed_panel
from tessera.sources.panel_schema import (ATTRIBUTE_COLUMNS, CODE_COLUMNS, NUMERIC_FEATURES, PRODUCT_COLUMNS,
                                          TARGET_MONTH)
from tessera.sources.tables import read_table

HELD_COLUMNS = [f"held_{i}" for i in range(len(PRODUCT_COLUMNS))]
FEATURES = [*CODE_COLUMNS, *NUMERIC_FEATURES, *HELD_COLUMNS]
SPLIT_SEED = 23
ROW = "_row"


def _holdings(months: DataFrame) -> DataFrame:
    """Products held per customer and month, as the bits of one number."""
    bits = sum((F.shiftleft(F.col(c).cast("bigint"), i) for i, c in enumerate(PRODUCT_COLUMNS)), F.lit(0))
    return months.where(F.col(PERIOD).isNotNull() & F.col(ENTITY).isNotNull()).select(ENTITY, PERIOD, bits.alias("held"))


def additions(months: DataFrame, until: str) -> DataFrame:
    """``ncodpers``, ``fecha_dato`` (the earlier snapshot), ``held`` then, ``added`` afterwards (bits).

    ``months`` has one row per customer and month. Moves up to the snapshot ``until`` count.
    """
    held = _holdings(months)
    steps = held.select(PERIOD).distinct().select(PERIOD, F.lead(PERIOD).over(Window.orderBy(PERIOD)).alias("_next"))  # one row a snapshot
    before = held.join(F.broadcast(steps), PERIOD).where(F.col("_next") <= F.lit(until).cast("date"))
    after = held.select(ENTITY, F.col(PERIOD).alias("_next"), F.col("held").alias("_now"))
    moves = before.join(by_shuffle(after), [ENTITY, "_next"])
    return moves.select(ENTITY, PERIOD, "held", F.expr("_now & ~held").alias("added")).where("added != 0")


def _one_row(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Attributes per key; rows that share a key give their greatest values."""
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS])


def _vectors(rows: DataFrame, encoders: FE.FeatureEncoders, keep: list[str]) -> DataFrame:
    """Feature vectors of rows with attributes, the bits ``held`` and the unique key ``_row``."""
    flags = [F.shiftright("held", i).bitwiseAND(1).cast("int").alias(c) for i, c in enumerate(HELD_COLUMNS)]
    return M.assemble(FE.attribute_features(rows, encoders, ROW, [*flags, *keep]), FEATURES).select(ROW, "features", *keep)


def new_product_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 7) -> DataFrame:
    """The ``k`` products that each customer to score is most likely to add next.

    Writes the held-out error beside that of always naming the most added product (``errors``),
    the encoders, the model and the recommendations.
    """
    out = out_dir or scratch_path(spark, "additions")
    months = customer_month_table(spark, tables_dir)
    additions(months, TARGET_MONTH).write.parquet(os.path.join(out, "additions"))
    moves = spark.read.parquet(os.path.join(out, "additions"))
    known = panel(spark, tables_dir, [PERIOD, ENTITY, *ATTRIBUTE_COLUMNS]).join(by_shuffle(moves), [ENTITY, PERIOD], "left_semi")
    row = F.concat_ws("/", ENTITY, PERIOD).alias(ROW)
    moves.join(by_shuffle(_one_row(known, [ENTITY, PERIOD])), [ENTITY, PERIOD]).select(row, "*").write.parquet(os.path.join(out, "examples"))
    examples = spark.read.parquet(os.path.join(out, "examples"))
    FE.FeatureEncoders.fit(examples).save(os.path.join(out, "encoders"))
    encoders = FE.FeatureEncoders.load(spark, os.path.join(out, "encoders"))

    label = F.explode(F.expr(f"filter(sequence(0, {len(PRODUCT_COLUMNS) - 1}), i -> shiftright(added, i) & 1L = 1L)")).alias("label")
    learn = _vectors(examples, encoders, [ENTITY, "added"]).select(ENTITY, "features", label).withColumn("label", F.col("label").cast("double"))
    learn = learn.withColumn("_split", split_label(ENTITY, (0.7, 0.3), ("train", "test"), SPLIT_SEED)).cache()
    forest = M.forest("label", "features", num_trees=40, max_depth=8)
    train = learn.where("_split = 'train'")
    errors = M.holdout_errors(forest.fit(train).transform(learn.where("_split = 'test'")), "label", "prediction", M.majority_label(train, "label"))
    errors.write.parquet(os.path.join(out, "errors"))
    model = forest.fit(learn)
    model.write().save(os.path.join(out, "model"))
    learn.unpersist()

    asked = _one_row(typed_panel(read_table(spark, tables_dir, "score_requests"), [ENTITY, *ATTRIBUTE_COLUMNS]), [ENTITY])
    now = _holdings(months).where(F.col(PERIOD) == F.lit(TARGET_MONTH).cast("date")).select(ENTITY, "held")
    wanted = asked.join(by_shuffle(now), ENTITY, "left").select(F.col(ENTITY).cast("string").alias(ROW), "*").fillna(0, ["held"])
    chances = model.transform(_vectors(wanted, encoders, [ENTITY, "held"])).withColumn("_p", vector_to_array("probability"))
    slots = F.sequence(F.lit(0), F.lit(len(PRODUCT_COLUMNS) - 1))
    ranked = R.rank_candidates(F.transform(slots, lambda i: F.coalesce(F.get("_p", i), F.lit(0.0))),
                               F.expr(f"transform(sequence(0, {len(PRODUCT_COLUMNS) - 1}), i -> cast(shiftright(held, i) & 1L as int))"),
                               F.array(*[F.lit(c) for c in PRODUCT_COLUMNS]), k)
    R.explode_ranked(chances, [ENTITY], ranked).select(ENTITY, "rank", "product", F.col("score").alias("probability")).write.parquet(
        os.path.join(out, "recommendations"))
    return spark.read.parquet(os.path.join(out, "recommendations"))
