"""Correspondence-analysis jobs over ``tally_rows``: keyed rows of 12 non-negative counts.

The count table has one row per ``row_key`` and one column per array position. The
"by label" jobs first add up the rows sharing a ``row_label``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import correspondence as ca
from tessera.operators.neighbours import nearest_rows
from tessera.session import scratch_path
from tessera.sources.tables import read_table

KEY = "row_key"
LABEL = "row_label"
WIDTH = 12  # every tally row holds exactly 12 counts (columns 0 to 11)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tally_rows").select(KEY, LABEL, ca.COUNTS)


def _label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.sum_by(_rows(spark, tables_dir), LABEL, WIDTH)


_CELLS_CTE = """
WITH cells AS (SELECT row_key, unnest(range(len(counts)))::INT AS col, unnest(counts)::BIGINT AS n FROM tally_rows),
rt AS (SELECT row_key, sum(n) AS rtot FROM cells GROUP BY row_key HAVING sum(n) > 0),
ct AS (SELECT col, sum(n) AS ctot FROM cells GROUP BY col HAVING sum(n) > 0),
g AS (SELECT sum(n) AS tot FROM cells),
kc AS (SELECT c.row_key, c.col, c.n, rt.rtot::DOUBLE AS rtot, ct.ctot::DOUBLE AS ctot, g.tot::DOUBLE AS tot
       FROM cells c JOIN rt USING (row_key) JOIN ct USING (col) CROSS JOIN g)
"""

_LABEL_CTE = """
WITH lcells AS (SELECT row_label, unnest(range(len(counts)))::INT AS col, unnest(counts)::BIGINT AS n FROM tally_rows),
cells AS (SELECT row_label, col, sum(n) AS n FROM lcells GROUP BY ALL),
rt AS (SELECT row_label, sum(n) AS rtot FROM cells GROUP BY row_label HAVING sum(n) > 0),
ct AS (SELECT col, sum(n) AS ctot FROM cells GROUP BY col HAVING sum(n) > 0),
g AS (SELECT sum(n) AS tot FROM cells),
kc AS (SELECT c.row_label, c.col, c.n, rt.rtot::DOUBLE AS rtot, ct.ctot::DOUBLE AS ctot, g.tot::DOUBLE AS tot
       FROM cells c JOIN rt USING (row_label) JOIN ct USING (col) CROSS JOIN g)
"""


def tally_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed count rows as a long contingency table, zero cells included."""
    return ca.cells(_rows(spark, tables_dir), KEY)


TALLY_CELLS_SQL = _CELLS_CTE + "SELECT row_key, col, n FROM cells"


def tally_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir).select(KEY, ca.row_total().alias("total"))


TALLY_ROW_SUMS_SQL = "SELECT row_key, list_sum(counts)::BIGINT AS total FROM tally_rows"


def tally_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_rows(spark, tables_dir).select(LABEL, ca.COUNTS, "n_rows")


TALLY_LABEL_TOTALS_SQL = """
WITH lcells AS (SELECT row_label, unnest(range(len(counts)))::INT AS col, unnest(counts)::BIGINT AS n FROM tally_rows),
s AS (SELECT row_label, col, sum(n)::BIGINT AS n FROM lcells GROUP BY ALL)
SELECT row_label, list(n ORDER BY col) AS counts,
       (SELECT count(*) FROM tally_rows t WHERE t.row_label = s.row_label) AS n_rows
FROM s GROUP BY row_label
"""


def tally_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.margins(_rows(spark, tables_dir), KEY, WIDTH)


TALLY_MARGINS_SQL = _CELLS_CTE + """
SELECT 'row' AS axis, row_key::BIGINT AS id, rtot::BIGINT AS total, rtot / (SELECT tot FROM g) AS mass,
       (SELECT tot FROM g)::BIGINT AS grand_total FROM rt
UNION ALL
SELECT 'col', col::BIGINT, ctot::BIGINT, ctot / (SELECT tot FROM g), (SELECT tot FROM g)::BIGINT FROM ct
"""


def tally_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.frequencies(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH, nonzero=True), KEY)


TALLY_FREQUENCIES_SQL = _CELLS_CTE + "SELECT row_key, col, n / tot AS p FROM kc WHERE n <> 0"


def tally_row_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.row_profiles(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH, nonzero=True), KEY)


TALLY_ROW_PROFILES_SQL = _CELLS_CTE + "SELECT row_key, col, n / rtot AS profile FROM kc WHERE n <> 0"


def tally_column_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.column_profiles(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH, nonzero=True), KEY)


TALLY_COLUMN_PROFILES_SQL = _CELLS_CTE + "SELECT row_key, col, n / ctot AS profile FROM kc WHERE n <> 0"


def tally_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.expected(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH), KEY)


TALLY_EXPECTED_SQL = _CELLS_CTE + """
SELECT row_key, col, (rtot / tot) * (ctot / tot) AS expected, tot * (rtot / tot) * (ctot / tot) AS expected_count FROM kc
"""


def tally_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.chi_square(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH), KEY)


TALLY_CHI_SQUARE_SQL = _CELLS_CTE + """
SELECT row_key, col, n AS observed, rtot * ctot / tot AS expected_count,
       (n - rtot * ctot / tot) ^ 2 / (rtot * ctot / tot) AS chi2 FROM kc
"""


def tally_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.residuals(ca.kept_cells(_rows(spark, tables_dir), KEY, WIDTH), KEY)


TALLY_RESIDUALS_SQL = _CELLS_CTE + """
SELECT row_key, col, (n / tot - (rtot / tot) * (ctot / tot)) / sqrt((rtot / tot) * (ctot / tot)) AS s FROM kc
"""


def tally_cross_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transposed count matrix times itself: 144 column-pair sums in one aggregate pass."""
    return ca.cross_product_table(_rows(spark, tables_dir), WIDTH)


TALLY_CROSS_PRODUCTS_SQL = """
WITH cells AS (SELECT row_key, unnest(range(len(counts)))::INT AS col, unnest(counts)::BIGINT AS n FROM tally_rows)
SELECT a.col AS col_j, b.col AS col_k, sum(a.n * b.n)::BIGINT AS value
FROM cells a JOIN cells b USING (row_key) GROUP BY ALL
"""


def tally_inertia_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ca.inertia_matrix(_rows(spark, tables_dir), KEY, WIDTH)


TALLY_INERTIA_MATRIX_SQL = _CELLS_CTE + """
SELECT a.col AS col_j, b.col AS col_k,
       sum((a.n / a.tot) * (b.n / b.tot) / ((a.rtot / a.tot) * (b.ctot / b.tot))) - any_value(a.ctot / a.tot) AS t
FROM kc a JOIN kc b USING (row_key) GROUP BY ALL
"""


def tally_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Singular values of the residual matrix; their squares are the principal inertias."""
    return ca.singular_values(spark, ca.fit(_rows(spark, tables_dir), KEY, WIDTH))


def tally_row_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    model = ca.fit(rows, KEY, WIDTH)
    return ca.row_coordinates(rows, KEY, WIDTH, model).select(KEY, "axis", "coordinate")


def tally_label_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ca.profile_distances(_label_rows(spark, tables_dir), LABEL, WIDTH)
    return out.select(F.col("_a").alias("label_a"), F.col("_b").alias("label_b"), "distance")


TALLY_LABEL_DISTANCES_SQL = _LABEL_CTE + """,
prof AS (SELECT row_label, col, (n / rtot) / sqrt(ctot / tot) AS x FROM kc)
SELECT a.row_label AS label_a, b.row_label AS label_b, sqrt(sum((a.x - b.x) ^ 2)) AS distance
FROM prof a JOIN prof b USING (col) GROUP BY ALL
"""


def tally_nearest_labels(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The labels whose profiles are most like each label's, by chi-square distance."""
    points = ca.profile_points(_label_rows(spark, tables_dir), LABEL, WIDTH)
    return nearest_rows(points, LABEL, "x", k)


TALLY_NEAREST_LABELS_SQL = "WITH d AS (" + TALLY_LABEL_DISTANCES_SQL + """),
n AS (SELECT label_a, label_b, distance, row_number() OVER (PARTITION BY label_a ORDER BY distance, label_b) AS rank
      FROM d WHERE label_a <> label_b)
SELECT label_a AS row_label, rank, label_b AS neighbour, distance FROM n WHERE rank <= 5
"""


def tally_label_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each label's profile lies from the average one, and its share of the inertia."""
    return ca.profile_deviation(_label_rows(spark, tables_dir), LABEL, WIDTH)


TALLY_LABEL_DEVIATION_SQL = _LABEL_CTE + """,
d AS (SELECT row_label, max(rtot / tot) AS mass, sum((n / rtot - ctot / tot) ^ 2 / (ctot / tot)) AS d2
      FROM kc GROUP BY row_label)
SELECT row_label, mass, sqrt(d2) AS distance, mass * d2 AS inertia FROM d
"""


def tally_correspondence_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correspondence analysis of the counts summed by label, end to end.

    Writes the margins, singular values, label coordinates and the labels' distances from
    the average profile as
    Parquet under ``out_dir`` (a new folder under the checkpoint root by default) and
    returns the coordinates read back from their files.
    """
    out_dir = out_dir or scratch_path(spark, "tally_ca")
    labels = _label_rows(spark, tables_dir).select(LABEL, ca.COUNTS)
    labels.write.mode("overwrite").parquet(os.path.join(out_dir, "label_totals"))
    labels = spark.read.parquet(os.path.join(out_dir, "label_totals"))
    wm = ca.with_margins(labels, LABEL, WIDTH)
    row_margins = wm.select(F.lit("row").alias("axis"), F.col(LABEL).alias("id"), F.col("_rtot").alias("total"),
                            (F.col("_rtot") / F.col("_n")).alias("mass"), F.col("_n").alias("grand_total"))
    col_margins = ca.margins(labels, LABEL, WIDTH).where(F.col("axis") == "col") \
        .withColumn("id", F.col("id").cast("string"))
    row_margins.unionByName(col_margins).write.mode("overwrite").parquet(os.path.join(out_dir, "margins"))
    model = ca.fit(labels, LABEL, WIDTH)
    ca.singular_values(spark, model).write.mode("overwrite").parquet(os.path.join(out_dir, "singular_values"))
    ca.row_coordinates(labels, LABEL, WIDTH, model).select(LABEL, "axis", "mass", "coordinate", "inertia") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "coordinates"))
    ca.profile_deviation(labels, LABEL, WIDTH) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "distances"))
    return spark.read.parquet(os.path.join(out_dir, "coordinates"))
