"""Feature tables and models: product holding per customer, and part failure.

Customer jobs build one training row per panel customer (attributes of the latest
month, imputed age and income, 24 product histories and 24 target labels for the
target month) and one scoring row per customer to score, coded with the encoders
fitted on training. One random forest per product turns scoring rows into product
probabilities, which become seven recommendations per customer.

Part jobs join measurements and shared token codes per part and predict failure.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as FE
from tessera.operators import models as M
from tessera.operators import multivariate
from tessera.operators import panel as P
from tessera.operators import recommend as R
from tessera.operators.joins import by_shuffle
from tessera.operators.ordering import row_index, running_totals
from tessera.operators.reshape import array_to_columns
from tessera.operators.sampling import split_label
from tessera.plans import measures as MS
from tessera.plans.panel import (AGE_IMPUTATION_SQL, CUSTOMER_HISTORY_TARGET_SQL, CUSTOMER_LATEST_ATTRIBUTES_SQL, FLAGS_AND_KEYS,
                                 PANEL_CATEGORY_CODES_SQL, PROVINCE_INCOME_IMPUTATION_SQL, customer_history_target,
                                 customer_latest_attributes, customers_to_score, panel_at, product_interactions)
from tessera.plans.panel_sql import typed
from tessera.plans.recommend import popularity_prior, recommendation_lines
from tessera.session import scratch_path
from tessera.sources.panel_schema import (CATEGORICAL_COLUMNS, FEATURE_COLUMNS, HIST_COLUMNS, PRODUCT_COLUMNS,
                                          TARGET_COLUMNS, TARGET_MONTH)
from tessera.sources.sinks import write_recommendation_file
from tessera.sources.tables import read_table

ENTITY = "ncodpers"
CUSTOMER_SPLIT_SEED = 2016
ALARM_SEED = 19
PRODUCT_FOREST = dict(num_trees=15, max_depth=30, max_bins=128)
PRODUCT_MAX_CATEGORIES = 31
N_PRODUCTS = len(PRODUCT_COLUMNS)
CCO = PRODUCT_COLUMNS.index("ind_cco_fin_ult1")


# --- feature tables -------------------------------------------------------------------

def prepare_features(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Roll up the panel once: write one row per customer (latest attributes, history before
    the target month, holdings in it), and the encoders fitted on these rows."""
    customers = os.path.join(out_dir, "customers")
    customer_latest_attributes(spark, tables_dir).join(by_shuffle(customer_history_target(spark, tables_dir)), ENTITY).write.parquet(customers)
    FE.FeatureEncoders.fit(spark.read.parquet(customers)).save(os.path.join(out_dir, "encoders"))


def _prepared(spark: SparkSession, out_dir: str) -> tuple[DataFrame, FE.FeatureEncoders]:
    return spark.read.parquet(os.path.join(out_dir, "customers")), FE.FeatureEncoders.load(spark, os.path.join(out_dir, "encoders"))


def build_training_table(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the training rows as Parquet, with the customers and encoders beside them."""
    prepare_features(spark, tables_dir, out_dir)
    path = os.path.join(out_dir, "training")
    FE.feature_rows(*_prepared(spark, out_dir)).write.parquet(path)
    return path


def customer_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training row per panel customer: 44 features and 24 target labels."""
    return spark.read.parquet(build_training_table(spark, tables_dir, scratch_path(spark, "training")))


def build_scoring_table(spark: SparkSession, tables_dir: str, prepared_dir: str, path: str) -> str:
    """Write feature rows for customers to score that have panel history.

    Customers and encoders are those that training saved in ``prepared_dir``; nothing is
    fitted again. History counts every month up to and including the target month.
    """
    customers, encoders = _prepared(spark, prepared_dir)
    wanted = customers.join(by_shuffle(customers_to_score(spark, tables_dir)), ENTITY, "left_semi")
    FE.feature_rows(wanted, encoders, for_scoring=True).write.parquet(path)
    return path


def customer_scoring_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the customers to score, coded as in training."""
    out = scratch_path(spark, "scoring")
    prepare_features(spark, tables_dir, out)
    return spark.read.parquet(build_scoring_table(spark, tables_dir, out, os.path.join(out, "scoring")))


_FEATURES_SQL = ("WITH la AS (" + CUSTOMER_LATEST_ATTRIBUTES_SQL + "), codes AS (" + PANEL_CATEGORY_CODES_SQL + "), ages AS ("
                 + AGE_IMPUTATION_SQL + "), incomes AS (" + PROVINCE_INCOME_IMPUTATION_SQL + "), h AS (" + CUSTOMER_HISTORY_TARGET_SQL
                 + ")\nSELECT la.ncodpers, " + ", ".join(
                     f"(SELECT code::DOUBLE FROM codes WHERE column_name = '{c}' AND value = la.{c}) AS {c}_code" for c in CATEGORICAL_COLUMNS)
                 + ", ages.age, coalesce(la.antiguedad, 0)::DOUBLE AS antiguedad, incomes.renta, ")
_FEATURES_FROM_SQL = " FROM la JOIN ages USING (ncodpers) JOIN incomes USING (ncodpers) JOIN h USING (ncodpers)"

CUSTOMER_TRAINING_TABLE_SQL = (_FEATURES_SQL + ", ".join(HIST_COLUMNS) + ", [" + ", ".join(TARGET_COLUMNS) + "] AS targets"
                               + _FEATURES_FROM_SQL)

CUSTOMER_SCORING_TABLE_SQL = (
    _FEATURES_SQL + ", ".join(f"{h} + {t} AS {h}" for h, t in zip(HIST_COLUMNS, TARGET_COLUMNS)) + _FEATURES_FROM_SQL
    + f" WHERE la.ncodpers IN (SELECT {typed('ncodpers')} FROM score_requests)")


def multilabel_training_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows of the customers to score, as other tools read them: one feature array
    and one named label column per product. Written as Parquet and read back."""
    rows = customer_training_table(spark, tables_dir).join(by_shuffle(customers_to_score(spark, tables_dir)), ENTITY, "left_semi")
    features = rows.select(ENTITY, F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"), "targets")
    path = out_dir or scratch_path(spark, "multilabel_rows")
    array_to_columns(features, "targets", PRODUCT_COLUMNS, keep=[ENTITY, "features"]).write.parquet(path)
    return spark.read.parquet(path)


MULTILABEL_TRAINING_ROWS_SQL = ("WITH rows AS (" + CUSTOMER_TRAINING_TABLE_SQL + ")\nSELECT ncodpers, ["
                                + ", ".join(f"{c}::DOUBLE" for c in FEATURE_COLUMNS) + "] AS features, "
                                + ", ".join(f"targets[{i + 1}] AS {p}" for i, p in enumerate(PRODUCT_COLUMNS))
                                + f" FROM rows WHERE ncodpers IN (SELECT {typed('ncodpers')} FROM score_requests)")


# --- one forest per product ---------------------------------------------------------------

class ProductForests:
    """Vector indexer plus, per product, a label indexer and forest (or a constant)."""

    def __init__(self, indexer, fitted: dict, constants: dict):
        self.indexer = indexer
        self.fitted = fitted          # product index -> (label list, forest model)
        self.constants = constants    # product index -> constant label

    def save(self, path: str) -> None:
        self.indexer.write().overwrite().save(os.path.join(path, "vector_indexer"))

        def save_one(i):
            self.fitted[i][1].write().overwrite().save(os.path.join(path, f"forest_{i:02d}"))

        M.parallel_map(save_one, self.fitted, N_PRODUCTS)

    def scored(self, rows: DataFrame) -> DataFrame:
        """Per customer: each product's label list and class-probability vector, unreduced."""
        data = self.indexer.transform(M.assemble(rows, FEATURE_COLUMNS)).select(ENTITY, "indexed")
        probs, labels = [], []
        for i in range(N_PRODUCTS):
            if i in self.fitted:
                lab, model = self.fitted[i]
                model = (model.copy().setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_r{i}")
                         .setPredictionCol(f"_y{i}"))
                data = model.transform(data).drop(f"_r{i}", f"_y{i}")
                probs.append(vector_to_array(f"_p{i}"))
                labels.append(F.array(*[F.lit(x) for x in lab]))
            else:
                probs.append(F.array(F.lit(1.0)))
                labels.append(F.array(F.lit(str(self.constants[i]))))
        return data.select(ENTITY, F.array(*probs).alias("probabilities"), F.array(*labels).alias("labels"))


def _label_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.get(F.col("targets"), i).cast("string").alias(f"_label{i}") for i in range(N_PRODUCTS)])


def fit_product_forests(train: DataFrame, workers: int | None = None, seed: int = 7) -> ProductForests:
    """One forest per product on cached training rows; constant labels are not fitted.

    The fits are independent Spark jobs over the same cached rows, so up to one per
    core of the session (at most one per product) run at once.
    """
    workers = workers or max(2, min(N_PRODUCTS, train.sparkSession.sparkContext.defaultParallelism))
    vectors = M.assemble(train, FEATURE_COLUMNS)
    indexer = M.fit_vector_indexer(vectors, PRODUCT_MAX_CATEGORIES)
    data = _label_columns(indexer.transform(vectors)).select("indexed", *[f"_label{i}" for i in range(N_PRODUCTS)])
    data = data.cache()
    span = data.agg(*[F.min(f"_label{i}").alias(f"lo{i}") for i in range(N_PRODUCTS)],
                    *[F.max(f"_label{i}").alias(f"hi{i}") for i in range(N_PRODUCTS)]).first()
    to_fit = [i for i in range(N_PRODUCTS) if span[f"lo{i}"] != span[f"hi{i}"]]
    constants = {i: int(span[f"lo{i}"] or 0) for i in range(N_PRODUCTS) if i not in to_fit}

    def fit_one(i):
        lab = M.label_indexer(f"_label{i}", f"_idx{i}").fit(data)
        forest = M.forest(f"_idx{i}", seed=seed + i, **PRODUCT_FOREST).fit(lab.transform(data))
        return i, (list(lab.labels), forest)

    fitted = dict(M.parallel_map(fit_one, to_fit, workers))
    data.unpersist()
    return ProductForests(indexer, fitted, constants)


def positive_probabilities(scored: DataFrame) -> DataFrame:
    """P(label = 1) per product from each label list and probability vector, as an array."""
    def p_one(i):
        pos = F.array_position(F.get(F.col("labels"), i), F.lit("1")).cast("int")
        return F.when(pos > 0, F.get(F.get(F.col("probabilities"), i), pos - 1)).otherwise(F.lit(0.0))
    return scored.select(ENTITY, F.array(*[p_one(i) for i in range(N_PRODUCTS)]).alias("p"))


def _explode_products(per_customer: DataFrame) -> DataFrame:
    return per_customer.select(ENTITY, F.posexplode("p").alias("product_index", "probability")) \
        .select(ENTITY, F.col("product_index").cast("int"), F.coalesce("probability", F.lit(0.0)).alias("probability"))


def score_products(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Fit the 24 forests on training rows, score customers to score, write the scored
    table (label lists and probability vectors) and the models; returns the table path."""
    features = os.path.join(out_dir, "features")
    train = spark.read.parquet(build_training_table(spark, tables_dir, features))
    scoring = spark.read.parquet(build_scoring_table(spark, tables_dir, features, os.path.join(out_dir, "scoring")))
    forests = fit_product_forests(train)
    forests.save(os.path.join(out_dir, "models"))
    path = os.path.join(out_dir, "scored")
    forests.scored(scoring).write.mode("overwrite").parquet(path)
    return path


def product_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(label = 1) for every customer to score and product, from one forest per product."""
    scored = spark.read.parquet(score_products(spark, tables_dir, scratch_path(spark, "product_forests")))
    return _explode_products(positive_probabilities(scored))


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table reduced to one probability of holding each product, per customer."""
    return product_forest_scores(spark, tables_dir)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest probabilities to seven new products per customer: owned products dropped,
    zero scores replaced by the popularity prior; written as 'ncodpers,added_products'."""
    out = scratch_path(spark, "product_recommendations")
    p = positive_probabilities(spark.read.parquet(score_products(spark, tables_dir, out)))
    owned = P.holdings_at(panel_at(spark, tables_dir, [TARGET_MONTH], FLAGS_AND_KEYS), TARGET_MONTH)
    owned = owned.select(ENTITY, F.array(*[F.col(c) for c in PRODUCT_COLUMNS]).alias("_owned"))
    prior = R.prior_row(popularity_prior(spark, tables_dir))
    rows = p.join(by_shuffle(owned), ENTITY, "left").crossJoin(F.broadcast(prior))
    scores = F.zip_with("p", "_prior", lambda s, q: F.when(s == 0, q).otherwise(s))
    recs = R.explode_ranked(rows, [ENTITY], R.rank_candidates(scores, F.col("_owned"), F.col("_names"), 7))
    recs = recs.select(ENTITY, "rank", "product", "score")
    recs.write.mode("overwrite").parquet(os.path.join(out, "recommendations"))
    recs = spark.read.parquet(os.path.join(out, "recommendations"))
    write_recommendation_file(recommendation_lines(recs, p.select(ENTITY)), os.path.join(out, "file"))
    return recs


# --- held-out errors -------------------------------------------------------------------------

def _split_training(spark: SparkSession, tables_dir: str):
    train = customer_training_table(spark, tables_dir)
    tagged = train.withColumn("_split", split_label(ENTITY, (0.7, 0.3), ("train", "test"), CUSTOMER_SPLIT_SEED))
    return tagged.where(F.col("_split") == "train").cache(), tagged.where(F.col("_split") == "test")


def product_forest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and error of the 24 product forests fitted on 70% of customers."""
    train, test = _split_training(spark, tables_dir)
    forests = fit_product_forests(train)
    p = positive_probabilities(forests.scored(test.select(ENTITY, *FEATURE_COLUMNS)))
    truth = test.select(ENTITY, "targets")
    majority = train.agg(*[F.avg(F.get(F.col("targets"), i).cast("double")).alias(f"m{i}")
                           for i in range(N_PRODUCTS)]).first()
    joined = p.join(by_shuffle(truth), ENTITY)
    aggs = []
    for i in forests.fitted:
        pred = (F.get(F.col("p"), i) > 0.5).cast("int")
        label = F.get(F.col("targets"), i)
        maj = 1 if majority[f"m{i}"] > 0.5 else 0
        aggs += [F.avg((pred == label).cast("double")).alias(f"a{i}"),
                 F.avg((label != F.lit(maj)).cast("double")).alias(f"e{i}")]
    row = joined.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("product_index"), F.col(f"a{i}").alias("accuracy"),
                        (1 - F.col(f"a{i}")).alias("error"), F.col(f"e{i}").alias("majority_error"))
               for i in sorted(forests.fitted)]
    out = row.select(F.inline(F.array(*structs)))
    train.unpersist()
    return out


def _single_label(spark: SparkSession, tables_dir: str, cols, estimator_for, max_categories=None):
    train, test = _split_training(spark, tables_dir)
    label = F.get(F.col("targets"), CCO).cast("double").alias("label")
    tr = M.assemble(train.select(*cols, label), cols)
    te = M.assemble(test.select(*cols, label), cols)
    feats = "features"
    if max_categories:
        vi = M.fit_vector_indexer(tr, max_categories)
        tr, te, feats = vi.transform(tr), vi.transform(te), "indexed"
    model = estimator_for(feats).fit(tr)
    majority = M.majority_label(tr, "label")
    errs = M.holdout_errors(model.transform(te), "label", "prediction", majority)
    n_train = tr.count()
    train.unpersist()
    return errs.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "test_error", "majority_error")


def product_forest_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest (15 trees, depth 20, 64 bins) for holding product index 2 from all 44 features."""
    return _single_label(spark, tables_dir, FEATURE_COLUMNS,
                         lambda f: M.forest("label", f, num_trees=15, max_depth=20, max_bins=64),
                         max_categories=PRODUCT_MAX_CATEGORIES)


def product_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (10 iterations) for holding product index 2 from the 24 histories."""
    return _single_label(spark, tables_dir, HIST_COLUMNS, lambda f: M.boosted_trees("label", f, max_iter=10),
                         max_categories=5)


def product_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network 24-24-2 for holding product index 2 from the 24 histories, fitted on 70%."""
    return _single_label(spark, tables_dir, HIST_COLUMNS, lambda f: M.mlp("label", [24, 24, 2], f))


def panel_als_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternating least squares on customer x product month counts (zeros included),
    then the predicted rating of every customer and product seen in training."""
    ratings = product_interactions(spark, tables_dir)
    numbers = row_index(ratings.select(ENTITY).distinct(), [ENTITY], "user")  # ALS takes 32-bit ids only
    data = ratings.join(by_shuffle(numbers), ENTITY).select(
        ENTITY, F.col("user").cast("int").alias("user"), F.col("product_index").alias("item"),
        F.col("n_months").cast("float").alias("rating"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", maxIter=5, regParam=0.01,
                coldStartStrategy="drop", seed=42).fit(data)
    return model.transform(data).select(F.col(ENTITY).cast("bigint").alias(ENTITY),
                                        F.col("item").cast("int").alias("product_index"),
                                        F.col("prediction").cast("double").alias("score"))


# --- part failure ----------------------------------------------------------------------------------

def part_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> tuple[DataFrame, list[str]]:
    """Per part: one feature vector of measurements (NULL as 9999999) and token codes, and the label.

    Written to ``path`` (new scratch folder by default) and read back, so that the many jobs of
    a fit neither join the wide tables again nor plan their hundreds of columns.
    """
    joined = MS.measure_token_join(spark, tables_dir)
    measure_names = MS.measure_columns(read_table(spark, tables_dir, "part_measures"))
    token_names = [c for c in read_table(spark, tables_dir, "part_tokens").columns if c != MS.KEY]
    values = F.concat(F.transform("measures", lambda v: F.coalesce(v, F.lit(MS.MISSING_MEASURE))), F.col("token_codes"))
    rows = joined.select(MS.KEY, F.col(MS.LABEL).cast("double").alias("label"), array_to_vector(values).alias("features"))
    path = path or scratch_path(spark, "part_rows")
    rows.write.parquet(path)
    return spark.read.parquet(path), measure_names + token_names


def _part_forest(rows: DataFrame):
    vi = M.fit_vector_indexer(rows, 5)
    model = M.forest("label", "indexed", num_trees=100).fit(vi.transform(rows))
    return vi, model


def _predict_parts(vi, model, rows: DataFrame) -> DataFrame:
    p1 = M.class_probability("probability", 1)
    return model.transform(vi.transform(rows)).select(
        MS.KEY, "label", F.col("prediction").cast("int").alias("prediction"), p1.alias("probability"))


def part_failure_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest of 100 trees fitted on inspected parts; failure predicted for the others.
    Predictions are written as Parquet and read back."""
    rows, _ = part_rows(spark, tables_dir)
    out = scratch_path(spark, "part_failure")
    train = rows.where(F.col("label").isNotNull()).cache()
    vi, model = _part_forest(train)
    model.write().overwrite().save(os.path.join(out, "forest"))
    preds = _predict_parts(vi, model, rows.where(F.col("label").isNull())).drop("label")
    preds.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    train.unpersist()
    return spark.read.parquet(os.path.join(out, "predictions"))


def _part_split(spark: SparkSession, tables_dir: str, rows: DataFrame):
    split = MS.train_test_split(spark, tables_dir)
    tagged = rows.join(by_shuffle(split), MS.KEY)
    return tagged.where(F.col("split") == "train").drop("split"), tagged.where(F.col("split") == "test").drop("split")


def part_failure_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the part failure forest against always predicting the training majority."""
    rows, _ = part_rows(spark, tables_dir)
    train, test = _part_split(spark, tables_dir, rows.where(F.col("label").isNotNull()))
    train = train.cache()
    vi, model = _part_forest(train)
    errs = M.holdout_errors(_predict_parts(vi, model, test), "label", "prediction", M.majority_label(train, "label"))
    train.unpersist()
    return errs


def part_failure_alarms(spark: SparkSession, tables_dir: str, out_dir: str | None = None, folds: int = 3) -> DataFrame:
    """What each alarm cutoff would have caught and raised for nothing, over all inspected parts.

    Failures are rare, so a forest with class weights gives probabilities, and the cutoff of
    largest Matthews correlation is chosen. Each part is judged by a forest fitted without
    it. Parts not yet inspected are scored by a forest of all others; those at or above the
    chosen cutoff are written to ``alarms``, all of them to ``scored``.
    """
    out = out_dir or scratch_path(spark, "part_alarms")
    rows, _ = part_rows(spark, tables_dir, os.path.join(out, "parts"))
    rows = M.folded(rows, MS.KEY, folds, ALARM_SEED)
    inspected = rows.where("label IS NOT NULL").cache()
    forest = M.forest("label", "features", num_trees=50, max_depth=6).setWeightCol("weight").setMinInstancesPerNode(5)

    def scores(train: DataFrame, wanted: DataFrame) -> DataFrame:
        model = forest.fit(M.balanced_weights(train, "label"))
        return model.transform(wanted).select(MS.KEY, "label", M.class_probability("probability", 1).alias("probability"))

    for fold in range(folds):
        judged = scores(inspected.where(F.col("fold") != fold), inspected.where(F.col("fold") == fold))
        judged.write.parquet(os.path.join(out, "judged", f"fold={fold}"))
    scores(inspected, rows.where("label IS NULL")).drop("label").write.parquet(os.path.join(out, "scored"))
    inspected.unpersist()
    cutoffs = alarm_cutoffs(spark.read.parquet(os.path.join(out, "judged")))
    cutoffs.write.parquet(os.path.join(out, "cutoffs"))
    cutoffs = spark.read.parquet(os.path.join(out, "cutoffs"))
    scored = spark.read.parquet(os.path.join(out, "scored"))
    chosen = cutoffs.where("chosen").select("cutoff")  # one row
    scored.join(F.broadcast(chosen), F.col("probability") >= F.col("cutoff")).drop("cutoff").write.parquet(os.path.join(out, "alarms"))
    return cutoffs


def alarm_cutoffs(judged: DataFrame) -> DataFrame:
    """Per distinct ``probability``, as cutoff: caught and missed failures, false alarms and
    cleared parts, their Matthews correlation, and whether it is the largest one."""
    steps = judged.groupBy(F.col("probability").alias("cutoff")).agg(
        F.count_if(F.col("label") == 1).alias("caught"), F.count_if(F.col("label") != 1).alias("false_alarms"))
    all_parts = steps.agg(F.sum("caught").alias("_failed"), F.sum("false_alarms").alias("_passed"))
    counts = running_totals(steps, [F.desc("cutoff")], ["caught", "false_alarms"]).crossJoin(F.broadcast(all_parts)).select(
        "cutoff", F.col("total_caught").alias("caught"), (F.col("_failed") - F.col("total_caught")).alias("missed"),
        F.col("total_false_alarms").alias("false_alarms"), (F.col("_passed") - F.col("total_false_alarms")).alias("cleared"))
    caught, missed, false_alarms, cleared = (F.col(c).cast("double") for c in counts.columns[1:])
    root = F.sqrt((caught + missed) * (false_alarms + cleared) * (caught + false_alarms) * (missed + cleared))
    rated = counts.withColumn("mcc", F.when(root == 0, 0.0).otherwise((caught * cleared - false_alarms * missed) / root))
    best = rated.agg(F.max(F.struct("mcc", "cutoff")).alias("_best"))
    return rated.crossJoin(F.broadcast(best)).withColumn("chosen", F.col("cutoff") == F.col("_best.cutoff")).drop("_best")


def forest_node_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the fitted part failure forest, with parent links and feature names."""
    rows, names = part_rows(spark, tables_dir)
    train = rows.where(F.col("label").isNotNull())
    _, model = _part_forest(train)
    return M.tree_nodes(spark, model, names, scratch_path(spark, "part_forest_nodes"))


def measure_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part: its measurements as one vector (NULL as 0), and the response. Written once and
    read back, so that each pass over them does not look for copies among the wide rows again."""
    parts, cols = MS.distinct_parts(spark, tables_dir)
    path = scratch_path(spark, "measure_vectors")
    multivariate.assemble(parts.select(MS.KEY, MS.LABEL, *cols), cols).select(MS.KEY, MS.LABEL, "features").write.parquet(path)
    return spark.read.parquet(path)


def part_failure_mlp(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Network 20-20-2 on the first 20 principal components of the measurements (NULL as 0,
    centred), fitted on the train split; held-out error."""
    vectors = measure_vectors(spark, tables_dir)
    scaler, pca = multivariate.fit_pca(vectors, "features", k)
    projected = pca.transform(scaler.transform(vectors)).select(
        MS.KEY, F.col(MS.LABEL).cast("double").alias("label"), F.col("pca").alias("features"))
    train, test = _part_split(spark, tables_dir, projected.where(F.col("label").isNotNull()))
    model = M.mlp("label", [k, 20, 2]).fit(train)
    return M.holdout_errors(model.transform(test), "label", "prediction", M.majority_label(train, "label"))
