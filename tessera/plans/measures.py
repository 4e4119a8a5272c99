"""Jobs over the wide numeric measurement table of manufactured parts.

``part_measures`` holds an ``Id``, 223 measurement columns that are NULL where a part's
route skipped a station, and ``Response`` (1 = failed inspection, NULL = not yet
inspected). Exact copies of a part count once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import multivariate, profile
from tessera.operators.joins import by_shuffle
from tessera.operators.ordering import row_index, running_totals
from tessera.operators.reshape import melt
from tessera.operators.sampling import split_label, sample_rows, sql_key_uniform
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

KEY = "Id"
LABEL = "Response"
MISSING_MEASURE = 9999999.0
SAMPLE_SEED = 42
SPLIT_SEED = 7


def measure_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL)]


def distinct_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Measurement rows with one row per part (rows sharing an Id are copies)."""
    raw = read_table(spark, tables_dir, "part_measures")
    return raw.dropDuplicates([KEY]), measure_columns(raw)


_PARTS_CTE = "WITH parts AS (SELECT DISTINCT * FROM part_measures)"
_CELLS_CTE = _PARTS_CTE + """,
cols AS (SELECT column_name AS feature, (column_index - 1)::INT AS pos FROM duckdb_columns()
         WHERE table_name = 'part_measures' AND column_name NOT IN ('Id', 'Response')),
cells AS (SELECT Id, feature, pos, value
          FROM (FROM parts UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (Id, Response)))))
          JOIN cols USING (feature))
"""


def measure_cells_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per part and measurement, carrying the response; absent values as 9999999."""
    parts, cols = distinct_parts(spark, tables_dir)
    cells = melt(parts.withColumnRenamed(LABEL, "response"), [KEY, "response"], cols, pos=None,
                 value_sql=lambda c: f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_MEASURE})")
    return cells.select(KEY, "feature", "response", "value")


MEASURE_CELLS_LABELLED_SQL = _CELLS_CTE + """
SELECT Id, feature, Response AS response, coalesce(value, 9999999.0) AS value
FROM cells JOIN parts USING (Id)
"""


def measure_token_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, shared token codes and response of each part in one row."""
    from tessera.plans.tokens import token_code_pivot
    parts, cols = distinct_parts(spark, tables_dir)
    measures = parts.select(F.col(KEY), F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in cols) + ")")
                            .alias("measures"), F.col(LABEL))
    codes = token_code_pivot(spark, tables_dir)
    return measures.join(by_shuffle(codes), KEY).select(KEY, "measures", "token_codes", LABEL)


def part_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless 0-based number of each distinct part in Id order."""
    ids = read_table(spark, tables_dir, "part_measures").select(KEY).distinct()
    return row_index(ids, [F.col(KEY)]).select(KEY, "row_index")


PART_ROW_INDEX_SQL = """
SELECT Id, row_number() OVER (ORDER BY Id) - 1 AS row_index FROM (SELECT DISTINCT Id FROM part_measures)
"""


def response_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(response | previous inspected part's response), parts in Id order.

    Parts are numbered with the distributed row index and each part is joined to the
    one numbered just before it, so no window ever holds the whole table.
    """
    parts, _ = distinct_parts(spark, tables_dir)
    inspected = parts.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    indexed = row_index(inspected, [F.col(KEY)], name="_i")
    prev = indexed.select((F.col("_i") + 1).alias("_i"), F.col(LABEL).alias("prev_response"))
    pairs = indexed.join(by_shuffle(prev), "_i").groupBy("prev_response", F.col(LABEL).alias("response")).agg(
        F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("prev_response"))
    return pairs.select("prev_response", "response", "n", share.alias("share"))


RESPONSE_TRANSITIONS_SQL = _PARTS_CTE + """,
seq AS (SELECT lag(Response) OVER (ORDER BY Id) AS prev_response, Response AS response
        FROM parts WHERE Response IS NOT NULL),
pairs AS (SELECT prev_response, response, count(*) AS n FROM seq WHERE prev_response IS NOT NULL GROUP BY ALL)
SELECT prev_response, response, n, n / sum(n) OVER (PARTITION BY prev_response) AS share FROM pairs
"""


def sample_parts(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """About one part in twenty, decided by Id and seed alone."""
    ids = read_table(spark, tables_dir, "part_measures").select(KEY).distinct()
    return sample_rows(ids, KEY, fraction, seed)


SAMPLE_PARTS_SQL = f"""
SELECT Id FROM (SELECT DISTINCT Id FROM part_measures) WHERE {sql_key_uniform('Id', SAMPLE_SEED)} < 0.05
"""


def train_test_split(spark: SparkSession, tables_dir: str, weights=(0.7, 0.3),
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Inspected parts split 70/30 by a seeded hash of Id."""
    ids = (read_table(spark, tables_dir, "part_measures").where(F.col(LABEL).isNotNull())
           .select(KEY).distinct())
    return ids.select(KEY, split_label(KEY, weights, ("train", "test"), seed).alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT Id, CASE WHEN {sql_key_uniform('Id', SPLIT_SEED)} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT Id FROM part_measures WHERE Response IS NOT NULL)
"""


def measure_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, cols = distinct_parts(spark, tables_dir)
    stats = multivariate.column_stats(parts, KEY, cols, profile.feature_list(spark, cols))
    return stats.drop("pos")


MEASURE_COLUMN_STATS_SQL = _CELLS_CTE + """
SELECT feature, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance,
       min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value <> 0) AS n_nonzero
FROM cells GROUP BY feature
"""


def measure_centering(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, cols = distinct_parts(spark, tables_dir)
    return multivariate.center_columns(parts, KEY, cols)


MEASURE_CENTERING_SQL = _CELLS_CTE + """
SELECT Id, feature, value - avg(value) OVER (PARTITION BY feature) AS centered
FROM cells WHERE value IS NOT NULL
"""


def measure_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, cols = distinct_parts(spark, tables_dir)
    return multivariate.pairwise_covariance(parts, cols)


MEASURE_COVARIANCE_SQL = _CELLS_CTE + """,
present AS (SELECT Id, feature, value FROM cells WHERE value IS NOT NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, covar_samp(a.value, b.value) AS covariance
FROM present a JOIN present b USING (Id)
GROUP BY ALL HAVING count(*) >= 2
"""


def measure_pca(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Principal components of the measurements (NULL as 0, centred) and their variance shares."""
    parts, cols = distinct_parts(spark, tables_dir)
    vectors = multivariate.assemble(parts.select(*cols), cols)
    _, pca = multivariate.fit_pca(vectors, "features", min(k, len(cols)))
    rows = multivariate.oriented_components(pca)
    return spark.createDataFrame(rows, "component int, variance_ratio double, loadings array<double>")


# --- routes ------------------------------------------------------------------------------

def _stations(columns: list[str]) -> dict[str, list[str]]:
    """Columns of each station; names are ``L{line}_S{station}_F{feature}``."""
    found: dict[str, list[str]] = {}
    for column in columns:
        found.setdefault(column.rpartition("_F")[0], []).append(column)
    return found


def route_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate of each set of stations that parts visit, from their measurements and tokens.

    A part's stations travel as packed flags, so both wide tables shrink to a few numbers a
    part before they are joined and grouped.
    """
    measures, tokens = (read_table(spark, tables_dir, t) for t in ("part_measures", "part_tokens"))
    measured, marked = _stations(measure_columns(measures)), _stations(profile.value_columns(tokens, [KEY]))
    names = sorted(measured.keys() | marked.keys(), key=lambda n: tuple(map(int, re.findall("[0-9]+", n)))[::-1])

    def flags(columns: dict, present) -> list:
        return profile.packed_flags([" OR ".join(["false", *(present(c) for c in columns.get(n, []))]) for n in names])

    parts = measures.select(KEY, LABEL, *flags(measured, profile.sql_present_value)).distinct()
    seen = profile.drop_header_rows(tokens, KEY).select(
        F.expr(f"try_cast({KEY} AS bigint)").alias("_part"), *flags(marked, profile.sql_present_token)).distinct()
    words = [c for c in parts.columns if c.startswith("_bits")]
    both = parts.alias("m").join(by_shuffle(seen.alias("t")), F.col(KEY) == F.col("_part"), "left").select(
        LABEL, *[F.expr(f"m.{w} | coalesce(t.{w}, 0L)").alias(w) for w in words])
    counts = both.groupBy(*words).agg(F.count(F.lit(1)).alias("n_parts"), F.count(LABEL).alias("n_inspected"),
                                      F.count_if(F.col(LABEL) == 1).alias("n_failed"))
    named = counts.select(profile.flagged_names(names).alias("stations"), "n_parts", "n_inspected", "n_failed")
    return named.select(F.array_join("stations", ", ").alias("route"), "*",
                        F.expr("try_divide(n_failed, n_inspected)").alias("failure_rate"))


ROUTE_FAILURE_RATES_SQL = """
WITH m AS (SELECT DISTINCT * FROM part_measures),
cells AS (SELECT Id, feature FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (Id, Response)) INTO NAME feature VALUE v)
          UNION ALL
          SELECT TRY_CAST(Id AS BIGINT), feature
          FROM (UNPIVOT (SELECT * FROM part_tokens WHERE Id <> 'Id') ON COLUMNS(* EXCLUDE (Id)) INTO NAME feature VALUE v) WHERE v <> ''),
visits AS (SELECT DISTINCT Id, regexp_extract(feature, '^L[0-9]+_S[0-9]+') AS station,
                  regexp_extract(feature, '_S([0-9]+)', 1)::INT AS number FROM cells),
routes AS (SELECT m.Id, m.Response, coalesce(list(station ORDER BY number, station) FILTER (station IS NOT NULL), [])::VARCHAR[] AS stations
           FROM m LEFT JOIN visits USING (Id) GROUP BY ALL)
SELECT array_to_string(stations, ', ') AS route, stations, count(*) AS n_parts, count(Response) AS n_inspected,
       count(*) FILTER (Response = 1) AS n_failed, count(*) FILTER (Response = 1) / nullif(count(Response), 0) AS failure_rate
FROM routes GROUP BY stations
"""


# --- what tells failed parts from passed ones ------------------------------------------------

def _splits(cells: DataFrame) -> DataFrame:
    """Cells (``feature``, ``value``, ``Response``) to failed and passed parts per distinct value."""
    return cells.groupBy("feature", "value").agg(F.count_if(F.col(LABEL) == 1).alias("failed"),
                                                 F.count_if(F.col(LABEL) == 0).alias("passed"))


def _strongest(splits: DataFrame, totals: DataFrame) -> DataFrame:
    """Per feature, the split of largest absolute gap (``failed`` and ``passed`` parts that meet it).

    Gaps of one feature have one denominator, so their whole-number numerators decide.
    """
    gap = F.col("failed") * F.col("n_passed") - F.col("passed") * F.col("n_failed")
    return splits.join(totals, "feature").groupBy("feature").agg(
        F.min(F.struct((-F.abs(gap)).alias("order"), "value", gap.alias("gap"))).alias("best"))


def part_failure_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measurement and token column, the split that best tells failed parts from passed ones.

    For a measurement that is the cutoff of the largest distance between the two groups'
    distributions, found from running totals over all its values; for tokens, one token.
    """
    checkpoint_root(spark)
    parts, measured = distinct_parts(spark, tables_dir)
    parts = parts.where(F.col(LABEL).isin(0, 1))
    tokens = profile.clean_tokens(read_table(spark, tables_dir, "part_tokens"), KEY)
    marked = profile.value_columns(tokens, [KEY])
    labels = parts.select(F.col(KEY).cast("string").alias(KEY), LABEL)
    values = _splits(melt(parts, [LABEL], measured, pos=None, keep_missing=False)).checkpoint()
    found = _splits(melt(tokens.join(by_shuffle(labels), KEY), [LABEL], marked, pos=None, keep_missing=False,
                         present_sql=lambda c: f"{c} <> ''")).checkpoint()

    totals = [t.groupBy("feature").agg(F.sum("failed").alias("n_failed"), F.sum("passed").alias("n_passed")) for t in (values, found)]
    running = running_totals(values, ["feature", "value"], ["failed", "passed"])
    start = running.groupBy("feature").agg(*[(F.max(f"total_{c}") - F.sum(c)).alias(f"_{c}") for c in ("failed", "passed")])
    below = running.join(F.broadcast(start), "feature").select(  # one row a column
        "feature", "value", *[(F.col(f"total_{c}") - F.col(f"_{c}")).alias(c) for c in ("failed", "passed")])

    best = [_strongest(below, totals[0]).select("feature", "best.gap", F.col("best.value").alias("cutoff"), F.lit(None).cast("string").alias("token")),
            _strongest(found, totals[1]).select("feature", "best.gap", F.lit(None).cast("double").alias("cutoff"), F.col("best.value").alias("token"))]
    features = profile.feature_list(spark, [*measured, *marked]).select("feature")
    n_failed, n_passed = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_failed", "n_passed"))
    rows = (features.join(totals[0].unionByName(totals[1]), "feature", "left").select("feature", n_failed, n_passed)
            .join(best[0].unionByName(best[1]), "feature", "left"))
    both = F.col("n_failed") * F.col("n_passed")
    share = F.when(both > 0, F.col("gap") / both)
    return rows.select(
        "feature", "n_failed", "n_passed", share.alias("gap"), *[F.when(both > 0, F.col(c)).alias(c) for c in ("cutoff", "token")],
        (F.abs(share) * F.sqrt(both / F.when(both > 0, F.col("n_failed") + F.col("n_passed")))).alias("strength"))


PART_FAILURE_SIGNALS_SQL = """
WITH parts AS (SELECT DISTINCT * FROM part_measures WHERE Response IN (0, 1)),
features AS (SELECT column_name AS feature FROM duckdb_columns()
             WHERE table_name IN ('part_measures', 'part_tokens') AND column_name NOT IN ('Id', 'Response')),
m AS (SELECT feature, x, count(*) FILTER (Response = 1) AS f, count(*) FILTER (Response = 0) AS p
      FROM (UNPIVOT parts ON COLUMNS(* EXCLUDE (Id, Response)) INTO NAME feature VALUE x) GROUP BY ALL),
t AS (SELECT feature, t, count(*) FILTER (Response = 1) AS f, count(*) FILTER (Response = 0) AS p
      FROM (UNPIVOT (SELECT DISTINCT * FROM part_tokens WHERE Id <> 'Id') ON COLUMNS(* EXCLUDE (Id)) INTO NAME feature VALUE t) c
      JOIN parts ON c.Id = parts.Id::VARCHAR WHERE t <> '' GROUP BY ALL),
s AS (SELECT feature, x AS cutoff, NULL::VARCHAR AS token, sum(f) OVER w AS f, sum(p) OVER w AS p,
             sum(f) OVER (PARTITION BY feature) AS nf, sum(p) OVER (PARTITION BY feature) AS np
      FROM m WINDOW w AS (PARTITION BY feature ORDER BY x)
      UNION ALL
      SELECT feature, NULL, t, f, p, sum(f) OVER (PARTITION BY feature), sum(p) OVER (PARTITION BY feature) FROM t),
best AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY abs(f * np - p * nf) DESC, cutoff, token) AS place FROM s)
SELECT feature, coalesce(nf, 0)::BIGINT AS n_failed, coalesce(np, 0)::BIGINT AS n_passed,
       CASE WHEN nf * np > 0 THEN f / nf - p / np END AS gap, CASE WHEN nf * np > 0 THEN cutoff END AS cutoff,
       CASE WHEN nf * np > 0 THEN token END AS token,
       CASE WHEN nf * np > 0 THEN abs(f / nf - p / np) * sqrt(nf * np / (nf + np)) END AS strength
FROM features LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (feature)
"""
