"""Jobs over the wide categorical token table of manufactured parts.

Each job reads ``part_tokens`` from a tables folder. Tokens such as ``T1`` and ``T16``
are compared exactly. Stray header rows (``Id`` holding the literal ``Id``) are
dropped and exact copies of a part collapse to one row before counting. The SQL
constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import encode, profile
from tessera.operators.ordering import row_index, top_n
from tessera.operators.reshape import melt, string_slots
from tessera.sources.tables import read_table

KEY = "Id"
MAX_CROSSTAB_VALUES = 10_000  # one output column per token value; Spark's own pivot limit


def _tokens(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, tables_dir, "part_tokens")
    return profile.clean_tokens(raw, KEY), profile.value_columns(raw, [KEY])


def _present_cells(spark, tables_dir):
    parts, cols = _tokens(spark, tables_dir)
    return profile.present_cells(parts, KEY, cols), cols


# --- shape and header rows -------------------------------------------------

def stray_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines repeated inside the token data, and the data rows around them."""
    raw = read_table(spark, tables_dir, "part_tokens").select(KEY)
    is_header = F.col(KEY).eqNullSafe(F.lit(KEY))
    return raw.agg(F.count_if(is_header).alias("n_header_rows"),
                   F.count_if(~is_header).alias("n_data_rows"))


STRAY_HEADER_ROWS_SQL = """
SELECT count(*) FILTER (WHERE Id = 'Id') AS n_header_rows,
       count(*) FILTER (WHERE Id IS DISTINCT FROM 'Id') AS n_data_rows
FROM part_tokens
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct parts, columns, cells and filled cells of both wide part tables."""
    tokens = read_table(spark, tables_dir, "part_tokens")
    measures = read_table(spark, tables_dir, "part_measures")
    tok = profile.table_shape(tokens, KEY, profile.value_columns(tokens, [KEY]), profile.sql_present_token)
    mea = profile.table_shape(measures.withColumn(KEY, F.col(KEY).cast("string")), KEY,
                              profile.value_columns(measures, [KEY]), profile.sql_present_value)
    return (tok.select(F.lit("part_tokens").alias("table_name"), "*")
            .unionByName(mea.select(F.lit("part_measures").alias("table_name"), "*")))


TABLE_SHAPE_SQL = """
WITH tp AS (SELECT DISTINCT * FROM part_tokens WHERE Id <> 'Id'),
tc AS (SELECT count(*) AS n FROM (UNPIVOT tp ON COLUMNS(* EXCLUDE (Id)) INTO NAME f VALUE v) WHERE v <> ''),
mp AS (SELECT DISTINCT * FROM part_measures),
mc AS (SELECT count(*) AS n FROM (UNPIVOT mp ON COLUMNS(* EXCLUDE (Id, Response)) INTO NAME f VALUE v)),
mr AS (SELECT count(Response) AS n FROM mp),
ncol AS (SELECT table_name, count(*)::INT AS n_columns FROM duckdb_columns()
         WHERE table_name IN ('part_tokens', 'part_measures') GROUP BY table_name)
SELECT 'part_tokens' AS table_name, (SELECT count(*) FROM part_tokens) AS n_rows,
       (SELECT count(*) FROM tp) AS n_parts, n_columns,
       (SELECT count(*) FROM tp) * (n_columns - 1) AS n_cells, (SELECT n FROM tc) AS n_filled
FROM ncol WHERE table_name = 'part_tokens'
UNION ALL
SELECT 'part_measures', (SELECT count(*) FROM part_measures), (SELECT count(*) FROM mp), n_columns,
       (SELECT count(*) FROM mp) * (n_columns - 1), (SELECT n FROM mc) + (SELECT n FROM mr)
FROM ncol WHERE table_name = 'part_measures'
"""


# --- cells and value counts ------------------------------------------------

def token_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per part and token column, absent cells as NULL."""
    parts, cols = _tokens(spark, tables_dir)
    return melt(parts, [KEY], cols,
                value_sql=lambda c: f"CASE WHEN {profile.sql_present_token(c)} THEN `{c}` END")


_TOKEN_CELLS_CTE = """
WITH parts AS (SELECT DISTINCT * FROM part_tokens WHERE Id <> 'Id'),
cols AS (SELECT column_name AS feature, (column_index - 1)::INT AS pos
         FROM duckdb_columns() WHERE table_name = 'part_tokens' AND column_name <> 'Id'),
raw_cells AS (SELECT Id, feature, value
              FROM parts UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (Id))))),
cells AS (SELECT Id, feature, pos, CASE WHEN value = '' THEN NULL ELSE value END AS value
          FROM raw_cells JOIN cols USING (feature))
"""

TOKEN_CELLS_SQL = _TOKEN_CELLS_CTE + "SELECT Id, feature, pos, value FROM cells"


def token_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token occurs over all cells, absence counted as ''."""
    parts, cols = _tokens(spark, tables_dir)
    cells = melt(parts, [KEY], cols, pos=None, value_sql=encode.sql_coalesce_absent)
    return profile.value_counts(cells)


TOKEN_VALUE_COUNTS_SQL = _TOKEN_CELLS_CTE + "SELECT coalesce(value, '') AS value, count(*) AS n FROM cells GROUP BY 1"


def token_shared_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dictionary for every token column, absence included: code 0 is the most frequent."""
    return encode.frequency_codes(token_value_counts(spark, tables_dir)).select("value", "n", "code")


TOKEN_SHARED_CODES_SQL = _TOKEN_CELLS_CTE + """
SELECT value, n, (row_number() OVER (ORDER BY n DESC, value) - 1)::INT AS code
FROM (SELECT coalesce(value, '') AS value, count(*) AS n FROM cells GROUP BY 1)
"""


def token_code_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part, the shared codes of its 277 token cells as one array, in column order."""
    parts, cols = _tokens(spark, tables_dir)
    dictionary = token_shared_codes(spark, tables_dir)
    coded = encode.lookup_codes(parts, KEY, cols, dictionary, encode.sql_coalesce_absent, "token_codes")
    return coded.select(F.col(KEY).cast("bigint").alias(KEY), "token_codes")


TOKEN_CODE_PIVOT_SQL = _TOKEN_CELLS_CTE + """,
codes AS (SELECT value, (row_number() OVER (ORDER BY n DESC, value) - 1)::DOUBLE AS code
          FROM (SELECT coalesce(value, '') AS value, count(*) AS n FROM cells GROUP BY 1))
SELECT Id::BIGINT AS Id, list(code ORDER BY pos) AS token_codes
FROM cells JOIN codes ON coalesce(cells.value, '') = codes.value
GROUP BY Id
"""


def token_string_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the wide token rows from their cells, joining values per part and feature."""
    _, cols = _tokens(spark, tables_dir)
    # every part has a cell in the first column, which keeps parts without any token
    cells = token_cells(spark, tables_dir).where("value IS NOT NULL OR pos = 1")
    return string_slots(cells, [KEY], "feature", "value", cols, out="token_values")


TOKEN_STRING_PIVOT_SQL = _TOKEN_CELLS_CTE + """
SELECT Id, list(value ORDER BY pos) AS token_values FROM cells GROUP BY Id
"""


# --- per-feature profiles ----------------------------------------------------

def feature_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parts per (feature, present token)."""
    cells, _ = _present_cells(spark, tables_dir)
    return profile.feature_value_counts(cells)


FEATURE_VALUE_COUNTS_SQL = _TOKEN_CELLS_CTE + """
SELECT feature, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
"""


def top_feature_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent (feature, token) pairs."""
    counts = feature_value_counts(spark, tables_dir)
    top = top_n(counts, [F.col("n").desc(), F.col("feature").asc(), F.col("value").asc()], 20)
    return top.select("rank", "feature", "value", "n")


TOP_FEATURE_VALUES_SQL = _TOKEN_CELLS_CTE + """
SELECT (row_number() OVER (ORDER BY n DESC, feature, value))::INT AS rank, feature, value, n
FROM (SELECT feature, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
ORDER BY n DESC, feature, value LIMIT 20
"""


def feature_value_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features by token values: one count column per distinct present token, NULL if unseen.

    The value list is computed first and passed to the pivot, so Spark does not run its
    own discovery job and the column set is explicit.
    """
    counts = feature_value_counts(spark, tables_dir)
    distinct = counts.select("value").distinct()
    n_values = distinct.count()
    if n_values > MAX_CROSSTAB_VALUES:
        raise ValueError(f"{n_values} distinct tokens would make {n_values} columns; use feature_value_counts")
    values = [r[0] for r in distinct.orderBy("value").collect()]
    return profile.crosstab(counts, "feature", "value", "n", values)


def feature_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, cols = _present_cells(spark, tables_dir)
    out = profile.distinct_counts(cells, profile.feature_list(spark, cols))
    return out.select("feature", F.col("n").alias("n_distinct"))


FEATURE_DISTINCT_COUNTS_SQL = _TOKEN_CELLS_CTE + """
SELECT feature, count(DISTINCT value) AS n_distinct FROM cells GROUP BY feature
"""


def feature_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per feature, for very wide inputs."""
    cells, cols = _present_cells(spark, tables_dir)
    out = profile.distinct_counts(cells, profile.feature_list(spark, cols), approx_rsd=0.02)
    return out.select("feature", F.col("n").alias("n_distinct_approx"))


def feature_fill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parts with a present token, per feature, from the counts of their patterns."""
    # the outer form, as Spark would otherwise test every part for an empty pattern before counting
    filled = _patterns(spark, tables_dir).select(F.explode_outer("filled").alias("feature"), "n_parts")
    return filled.where("feature IS NOT NULL").groupBy("feature").agg(F.sum("n_parts").alias("n_filled"))


FEATURE_FILL_COUNTS_SQL = _TOKEN_CELLS_CTE + """
SELECT feature, count(*) AS n_filled FROM cells WHERE value IS NOT NULL GROUP BY feature
"""


def feature_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, cols = _present_cells(spark, tables_dir)
    return profile.distinct_values(cells, profile.feature_list(spark, cols)).select("feature", "values")


FEATURE_DISTINCT_VALUES_SQL = _TOKEN_CELLS_CTE + """
SELECT feature, coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), [])::VARCHAR[] AS values
FROM cells GROUP BY feature
"""


# --- per-part rows ---------------------------------------------------------

def _per_part(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    """Apply a per-row projection to the token rows, then collapse copies of a part.

    Copies of a part give identical projected rows, so deduplicating the narrow
    projection is equivalent to deduplicating the wide rows and shuffles far less.
    """
    raw = read_table(spark, tables_dir, "part_tokens")
    cols = profile.value_columns(raw, [KEY])
    return fn(profile.drop_header_rows(raw, KEY), cols).distinct()


def part_presence_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part, the names of its filled token columns, as text and as array."""
    raw = read_table(spark, tables_dir, "part_tokens")
    return profile.presence_patterns(profile.drop_header_rows(raw, KEY), KEY, profile.value_columns(raw, [KEY]))


PART_PRESENCE_PATTERNS_SQL = _TOKEN_CELLS_CTE + """
SELECT Id, coalesce(string_agg(feature, ', ' ORDER BY pos) FILTER (WHERE value IS NOT NULL), '') AS pattern,
       coalesce(list(feature ORDER BY pos) FILTER (WHERE value IS NOT NULL), [])::VARCHAR[] AS filled
FROM cells GROUP BY Id
"""


def _patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "part_tokens")
    return profile.pattern_counts(profile.drop_header_rows(raw, KEY), KEY, profile.value_columns(raw, [KEY]))


def pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which combinations of filled token columns occur, and how many parts have each."""
    counts = _patterns(spark, tables_dir).select("pattern", "n_parts")
    ranked = row_index(counts, [F.col("n_parts").desc(), F.col("pattern").asc()], name="rank", start=1)
    return ranked.select("pattern", "n_parts", F.col("rank").cast("int"))


PATTERN_COUNTS_SQL = "WITH p AS (" + PART_PRESENCE_PATTERNS_SQL + """)
SELECT pattern, count(*) AS n_parts, (row_number() OVER (ORDER BY count(*) DESC, pattern))::INT AS rank
FROM p GROUP BY pattern
"""


def part_token_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_part(spark, tables_dir, lambda rows, cols: profile.token_sequence(rows, KEY, cols))


PART_TOKEN_SEQUENCE_SQL = _TOKEN_CELLS_CTE + """
SELECT Id, coalesce(string_agg(value, ', ' ORDER BY pos) FILTER (WHERE value IS NOT NULL), '') AS tokens,
       count(value)::INT AS n_tokens
FROM cells GROUP BY Id
"""
