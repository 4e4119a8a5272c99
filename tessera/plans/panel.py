"""Jobs over the monthly customer panel ``account_months`` and the ``score_requests`` list.

Panel rows are untyped, space-padded strings; every job reads only the columns it
needs through ``typed_panel``, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import panel as P
from tessera.operators.encode import column_codes
from tessera.operators.joins import by_shuffle
from tessera.plans.panel_sql import (ITEMS_VALUES, N_HELD, PANEL_CTE, as_date, clean, typed)
from tessera.sources.panel import typed_panel
from tessera.sources.panel_schema import (ATTRIBUTE_COLUMNS, CATEGORICAL_COLUMNS, PANEL_COLUMNS,
                                          PREVIOUS_MONTH, PRODUCT_COLUMNS, TARGET_MONTH)
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

ENTITY, PERIOD = P.ENTITY, P.PERIOD
FLAGS_AND_KEYS = [PERIOD, ENTITY] + PRODUCT_COLUMNS


def raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_months")


def panel(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return typed_panel(raw_panel(spark, tables_dir), columns)


def panel_at(spark: SparkSession, tables_dir: str, periods: list[str], columns: list[str] | None = None) -> DataFrame:
    """Typed panel rows of the given snapshot dates only.

    A typed date equal to a period implies that the raw text contains it, so the raw
    ``contains`` test is a safe pre-filter, and unlike the typed comparison it is pushed
    to the Parquet scan, which can then skip row groups of other months.
    """
    raw = raw_panel(spark, tables_dir)
    cond = None
    for p in periods:
        c = F.col(PERIOD).contains(p)
        cond = c if cond is None else cond | c
    return typed_panel(raw.where(cond), columns)


def customer_month_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_months(panel(spark, tables_dir, FLAGS_AND_KEYS))


_CM_LONG = """,
items(product, product_index) AS (VALUES """ + ITEMS_VALUES + """),
cm_long AS (SELECT ncodpers, fecha_dato, product, held
            FROM (UNPIVOT cm ON COLUMNS('^ind_') INTO NAME product VALUE held))
"""


# --- typing and row filters -------------------------------------------------

def panel_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with named, typed columns; missing tokens NULL, text trimmed."""
    return panel(spark, tables_dir)


PANEL_TYPED_SQL = PANEL_CTE + "SELECT * FROM typed"


def panel_default_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed defaults for missing values: ind_nuevo '1', antiguedad 0, product flags 0."""
    raw = raw_panel(spark, tables_dir)
    return raw.select(
        text.parse_long(ENTITY).alias(ENTITY), text.trimmed(PERIOD).alias(PERIOD),
        F.coalesce(text.clean_text("ind_nuevo"), F.lit("1")).alias("ind_nuevo"),
        F.coalesce(text.parse_int("antiguedad"), F.lit(0)).alias("antiguedad"),
        *[text.parse_flag(p).alias(p) for p in PRODUCT_COLUMNS])


PANEL_DEFAULT_FILL_SQL = (
    f"SELECT {typed('ncodpers')} AS ncodpers, trim(fecha_dato) AS fecha_dato, "
    f"coalesce({clean('ind_nuevo')}, '1') AS ind_nuevo, coalesce({typed('antiguedad')}, 0) AS antiguedad, "
    + ", ".join(f"{typed(p)} AS {p}" for p in PRODUCT_COLUMNS) + " FROM account_months")


def panel_normalized_strings(spark: SparkSession, tables_dir: str, upper: bool = False) -> DataFrame:
    """Every space and double quote deleted from every field; optionally upper-cased."""
    raw = raw_panel(spark, tables_dir)
    return raw.select(*[text.strip_spaces_quotes(c, upper).alias(c) for c in PANEL_COLUMNS])


PANEL_NORMALIZED_STRINGS_SQL = "SELECT " + ", ".join(
    f"replace(replace({c}, ' ', ''), '\"', '') AS {c}" for c in PANEL_COLUMNS) + " FROM account_months"


def valid_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose snapshot and join dates are both real calendar dates, values unchanged."""
    raw = raw_panel(spark, tables_dir)
    return raw.where(text.is_real_date(PERIOD) & text.is_real_date("fecha_alta"))


VALID_DATE_ROWS_SQL = (f"SELECT * FROM account_months WHERE ({as_date('fecha_dato')}) IS NOT NULL "
                       f"AND ({as_date('fecha_alta')}) IS NOT NULL")


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no missing field (NULL, '' or 'NA' after trimming), values unchanged."""
    raw = raw_panel(spark, tables_dir)
    return raw.where(" AND ".join(f"NOT {text.sql_is_missing(c)}" for c in PANEL_COLUMNS))


COMPLETE_ROWS_SQL = "SELECT * FROM account_months WHERE " + " AND ".join(
    f"({clean(c)}) IS NOT NULL" for c in PANEL_COLUMNS)


CELL_CLASSES = ["n_null", "n_empty", "n_na", "n_int", "n_double", "n_string"]


def cell_class(c: str) -> str:
    """SQL: 0 NULL, 1 empty, 2 NA, 3 integer, 4 decimal, 5 other text.

    Numbers begin with a minus sign or a digit, and a single digit is an integer, so only
    longer texts that begin like a number are matched with the patterns.
    """
    t = text.sql_trimmed(c)
    return (f"CASE WHEN {t} IS NULL THEN 0 WHEN {t} = '' THEN 1 WHEN {t} = 'NA' THEN 2 "
            f"WHEN {t} < '-' OR {t} >= ':' THEN 5 WHEN {t} >= '0' AND length({t}) = 1 THEN 3 "
            f"WHEN {t} RLIKE {text.lit(text.INT_PATTERN)} THEN 3 "
            f"WHEN {t} RLIKE {text.lit(text.DECIMAL_PATTERN)} THEN 4 ELSE 5 END")


def panel_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, how many cells are NULL, empty, NA, integer, decimal or other text, and
    the narrowest type that holds every value.

    Rows become cells first, so that one short rule classes them all. The (column, class)
    counts are a group-by with at most 48 x 6 keys, combined map-side, so the shuffle is tiny
    whatever the row count.
    """
    cells = raw_panel(spark, tables_dir).select(F.posexplode(F.array(*PANEL_COLUMNS)).alias("_pos", "_cell"))
    classes = cells.select("_pos", F.expr(cell_class("_cell")).alias("_cls"))
    counts = classes.groupBy("_pos").agg(
        *[F.count_if(F.col("_cls") == k).alias(name) for k, name in enumerate(CELL_CLASSES)])
    names = F.array(*[F.lit(c) for c in PANEL_COLUMNS])
    inferred = (F.when(F.col("n_string") > 0, "string").when(F.col("n_double") > 0, "double")
                .when(F.col("n_int") > 0, "int").otherwise("none"))
    return counts.select(F.element_at(names, F.col("_pos") + 1).alias("column_name"), *CELL_CLASSES,
                         inferred.alias("inferred_type"))


PANEL_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE trim({c}) = '') AS n_empty, count(*) FILTER (WHERE trim({c}) = 'NA') AS n_na,
  count(*) FILTER (WHERE regexp_full_match(trim({c}), '-?[0-9]+')) AS n_int,
  count(*) FILTER (WHERE regexp_full_match(trim({c}), '-?[0-9]+\\.[0-9]+')) AS n_double,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) NOT IN ('', 'NA')
                   AND NOT regexp_full_match(trim({c}), '-?[0-9]+')
                   AND NOT regexp_full_match(trim({c}), '-?[0-9]+\\.[0-9]+')) AS n_string,
  CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) NOT IN ('', 'NA')
                   AND NOT regexp_full_match(trim({c}), '-?[0-9]+')
                   AND NOT regexp_full_match(trim({c}), '-?[0-9]+\\.[0-9]+')) > 0 THEN 'string'
       WHEN count(*) FILTER (WHERE regexp_full_match(trim({c}), '-?[0-9]+\\.[0-9]+')) > 0 THEN 'double'
       WHEN count(*) FILTER (WHERE regexp_full_match(trim({c}), '-?[0-9]+')) > 0 THEN 'int'
       ELSE 'none' END AS inferred_type
FROM account_months""" for c in PANEL_COLUMNS)


# --- dates --------------------------------------------------------------------

def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct customers per trimmed snapshot date, invalid dates included as text."""
    raw = raw_panel(spark, tables_dir).select(text.trimmed(PERIOD).alias(PERIOD),
                                              text.parse_long(ENTITY).alias(ENTITY))
    return raw.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct(ENTITY).alias("n_customers"))


SNAPSHOT_COUNTS_SQL = f"""
SELECT trim(fecha_dato) AS fecha_dato, count(*) AS n_rows, count(DISTINCT {typed('ncodpers')}) AS n_customers
FROM account_months GROUP BY 1
"""


def snapshot_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct real snapshot dates numbered from 0 in time order.

    The window runs over the distinct dates only, a table whose size is the number of
    periods, not the number of rows.
    """
    dates = panel(spark, tables_dir, [PERIOD]).where(F.col(PERIOD).isNotNull()).distinct()
    return dates.select(PERIOD, (F.row_number().over(Window.orderBy(PERIOD)) - 1).cast("int").alias("period_index"))


SNAPSHOT_INDEX_SQL = PANEL_CTE + """
SELECT fecha_dato, (dense_rank() OVER (ORDER BY fecha_dato) - 1)::INT AS period_index
FROM (SELECT DISTINCT fecha_dato FROM typed WHERE fecha_dato IS NOT NULL)
"""


def join_month_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month number of each customer's real join date, counted from January 2014."""
    raw = raw_panel(spark, tables_dir).select(text.parse_long(ENTITY).alias(ENTITY),
                                              text.parse_date("fecha_alta").alias("fecha_alta"))
    pairs = raw.where(F.col("fecha_alta").isNotNull()).distinct()
    return pairs.select(ENTITY, "fecha_alta", text.month_ordinal("fecha_alta").alias("alta_ordinal"))


JOIN_MONTH_ORDINAL_SQL = f"""
SELECT DISTINCT {typed('ncodpers')} AS ncodpers, {as_date('fecha_alta')} AS fecha_alta,
       ((year({as_date('fecha_alta')}) - 2014) * 12 + month({as_date('fecha_alta')}))::INT AS alta_ordinal
FROM account_months WHERE ({as_date('fecha_alta')}) IS NOT NULL
"""


def joined_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each snapshot's month is on or after the customer's join month."""
    raw = raw_panel(spark, tables_dir).select(
        text.parse_long(ENTITY).alias(ENTITY), text.trimmed(PERIOD).alias(PERIOD),
        text.trimmed("fecha_alta").alias("fecha_alta")).distinct()
    return raw.withColumn("on_or_after", text.month_on_or_after(PERIOD, "fecha_alta"))


JOINED_BY_SNAPSHOT_SQL = f"""
SELECT DISTINCT {typed('ncodpers')} AS ncodpers, trim(fecha_dato) AS fecha_dato, trim(fecha_alta) AS fecha_alta,
  coalesce(date_trunc('month', {as_date('fecha_dato')}) >= date_trunc('month', {as_date('fecha_alta')}), false)
    AS on_or_after
FROM account_months
"""


# --- customer-month roll-ups ------------------------------------------------------

def customer_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    cm = customer_month_table(spark, tables_dir).where(F.col(PERIOD).isNotNull())
    return cm.select(ENTITY, PERIOD, P.n_held().alias("n_products"), "n_rows")


CUSTOMER_MONTH_TOTALS_SQL = PANEL_CTE + f"""
SELECT ncodpers, fecha_dato, ({N_HELD})::INT AS n_products, n_rows FROM cm WHERE fecha_dato IS NOT NULL
"""


def active_customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = customer_month_totals(spark, tables_dir)
    return totals.where(F.col("n_products") > 0).select(ENTITY, PERIOD, "n_products")


ACTIVE_CUSTOMER_MONTHS_SQL = PANEL_CTE + f"""
SELECT ncodpers, fecha_dato, ({N_HELD})::INT AS n_products FROM cm
WHERE fecha_dato IS NOT NULL AND ({N_HELD}) > 0
"""


def customer_product_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_months(customer_month_table(spark, tables_dir))


CUSTOMER_PRODUCT_MONTHS_SQL = PANEL_CTE + "SELECT ncodpers, " + ", ".join(
    f"sum(CASE WHEN fecha_dato IS NOT NULL THEN {p} ELSE 0 END)::BIGINT AS {p}" for p in PRODUCT_COLUMNS
) + " FROM cm GROUP BY ncodpers"


def product_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer x product month counts, zeros included, as ratings for factorisation."""
    pm = customer_product_months(spark, tables_dir)
    return P.explode_items(pm, [ENTITY], value="n_months").select(ENTITY, "product_index", "n_months")


PRODUCT_INTERACTIONS_SQL = PANEL_CTE + _CM_LONG + """
SELECT ncodpers, product_index, sum(CASE WHEN fecha_dato IS NOT NULL THEN held ELSE 0 END)::BIGINT AS n_months
FROM cm_long JOIN items USING (product) GROUP BY ALL
"""


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months and distinct customers holding each product."""
    pm = customer_product_months(spark, tables_dir)
    sums = pm.agg(*[F.sum(p).alias(f"h{i}") for i, p in enumerate(PRODUCT_COLUMNS)],
                  *[F.count_if(F.col(p) > 0).alias(f"c{i}") for i, p in enumerate(PRODUCT_COLUMNS)])
    structs = [F.struct(F.lit(p).alias("product"), F.lit(i).alias("product_index"),
                        F.coalesce(F.col(f"h{i}"), F.lit(0)).cast("bigint").alias("n_holdings"),
                        F.col(f"c{i}").cast("bigint").alias("n_customers"))
               for i, p in enumerate(PRODUCT_COLUMNS)]
    return sums.select(F.inline(F.array(*structs)))


PRODUCT_POPULARITY_SQL = PANEL_CTE + _CM_LONG + """
SELECT product, product_index, coalesce(sum(held) FILTER (WHERE fecha_dato IS NOT NULL), 0)::BIGINT AS n_holdings,
       count(DISTINCT ncodpers) FILTER (WHERE fecha_dato IS NOT NULL AND held = 1) AS n_customers
FROM cm_long JOIN items USING (product) GROUP BY ALL
"""


def snapshot_holdings(spark: SparkSession, tables_dir: str, period: str = TARGET_MONTH) -> DataFrame:
    """Products each customer holds in the last snapshot month."""
    h = P.holdings_at(panel_at(spark, tables_dir, [period], FLAGS_AND_KEYS), period)
    return P.explode_items(h, [ENTITY], value="_h").where(F.col("_h") == 1).drop("_h")


SNAPSHOT_HOLDINGS_SQL = PANEL_CTE + _CM_LONG + f"""
SELECT ncodpers, product, product_index FROM cm_long JOIN items USING (product)
WHERE fecha_dato = DATE '{TARGET_MONTH}' AND held = 1
"""


def newly_added_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.newly_added(panel_at(spark, tables_dir, [TARGET_MONTH, PREVIOUS_MONTH], FLAGS_AND_KEYS),
                         TARGET_MONTH, PREVIOUS_MONTH)


NEWLY_ADDED_PRODUCTS_SQL = PANEL_CTE + _CM_LONG + f"""
SELECT t.ncodpers, t.product, i.product_index
FROM cm_long t JOIN items i USING (product)
LEFT JOIN cm_long p ON p.ncodpers = t.ncodpers AND p.product = t.product AND p.fecha_dato = DATE '{PREVIOUS_MONTH}'
WHERE t.fecha_dato = DATE '{TARGET_MONTH}' AND t.held = 1 AND coalesce(p.held, 0) = 0
"""


def customer_product_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and product, how many customers kept, added, dropped or stayed without it."""
    return P.snapshot_moves(customer_month_table(spark, tables_dir)).drop("product_index", "n_left")


_SNAPSHOTS = PANEL_CTE + _CM_LONG + """,
dates AS (SELECT DISTINCT fecha_dato FROM cm WHERE fecha_dato IS NOT NULL AND ncodpers IS NOT NULL),
steps AS (SELECT fecha_dato, lag(fecha_dato) OVER (ORDER BY fecha_dato) AS earlier FROM dates)
"""

CUSTOMER_PRODUCT_TRANSITIONS_SQL = _SNAPSHOTS + """
SELECT s.fecha_dato, i.product,
       count(*) FILTER (b.held = 1 AND n.held = 1) AS n_kept, count(*) FILTER (b.held = 0 AND n.held = 1) AS n_added,
       count(*) FILTER (b.held = 1 AND n.held = 0) AS n_dropped, count(*) FILTER (b.held = 0 AND n.held = 0) AS n_without
FROM steps s CROSS JOIN items i
LEFT JOIN cm_long n ON n.fecha_dato = s.fecha_dato AND n.product = i.product
LEFT JOIN cm_long b ON b.fecha_dato = s.earlier AND b.product = n.product AND b.ncodpers = n.ncodpers
WHERE s.earlier IS NOT NULL GROUP BY ALL
"""


def panel_monthly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and product, how many holders dropped it since the snapshot before, and
    how many of them have left the panel. A customer who left holds nothing."""
    moves = P.snapshot_moves(customer_month_table(spark, tables_dir))
    return moves.select(PERIOD, "product", "product_index", F.expr("n_kept + n_dropped + n_left AS n_held"),
                        F.expr("n_dropped + n_left AS n_dropped"), "n_left",
                        F.expr("try_divide(n_dropped + n_left, n_kept + n_dropped + n_left) AS churn_rate"))


PANEL_MONTHLY_CHURN_SQL = _SNAPSHOTS + """,
moves AS (SELECT s.fecha_dato, i.product, i.product_index, count(b.ncodpers) AS n_held,
                 count(b.ncodpers) FILTER (coalesce(n.held, 0) = 0) AS n_dropped,
                 count(b.ncodpers) FILTER (n.held IS NULL) AS n_left
          FROM steps s CROSS JOIN items i
          LEFT JOIN cm_long b ON b.fecha_dato = s.earlier AND b.product = i.product AND b.held = 1
          LEFT JOIN cm_long n ON n.fecha_dato = s.fecha_dato AND n.product = b.product AND n.ncodpers = b.ncodpers
          WHERE s.earlier IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN n_held > 0 THEN n_dropped / n_held END AS churn_rate FROM moves
"""


def customer_history_target(spark: SparkSession, tables_dir: str, target: str = TARGET_MONTH) -> DataFrame:
    return P.history_and_target(customer_month_table(spark, tables_dir), target)


CUSTOMER_HISTORY_TARGET_SQL = PANEL_CTE + "SELECT ncodpers, " + ", ".join(
    [f"sum(CASE WHEN fecha_dato < DATE '{TARGET_MONTH}' THEN {p} ELSE 0 END)::BIGINT AS {h}"
     for p, h in zip(PRODUCT_COLUMNS, P.HIST_COLUMNS)]
    + [f"coalesce(max(CASE WHEN fecha_dato = DATE '{TARGET_MONTH}' THEN {p} END), 0)::INT AS {t}"
       for p, t in zip(PRODUCT_COLUMNS, P.TARGET_COLUMNS)]) + " FROM cm GROUP BY ncodpers"


def customer_latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_attributes(panel(spark, tables_dir, [PERIOD, ENTITY] + ATTRIBUTE_COLUMNS))


CUSTOMER_LATEST_ATTRIBUTES_SQL = PANEL_CTE + """,
last AS (SELECT ncodpers, max(fecha_dato) AS last_fecha_dato FROM typed GROUP BY ncodpers)
SELECT l.ncodpers, l.last_fecha_dato, """ + ", ".join(
    f"(SELECT max(t.{a}) FROM typed t WHERE t.ncodpers = l.ncodpers AND t.fecha_dato = l.last_fecha_dato) AS {a}"
    if a not in ("age", "renta") else
    f"(SELECT max(t.{a}) FROM typed t WHERE t.ncodpers = l.ncodpers AND t.fecha_dato = "
    f"(SELECT max(u.fecha_dato) FROM typed u WHERE u.ncodpers = l.ncodpers AND u.{a} IS NOT NULL)) AS {a}"
    for a in ATTRIBUTE_COLUMNS) + " FROM last l"


# --- imputation ----------------------------------------------------------------------

def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The per-customer roll-up is read by several branches (values, group means, overall
    mean); a reliable checkpoint in the shared checkpoint folder computes it once."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)

def province_income_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing income filled with the province's mean over customers, else the overall mean."""
    la = customer_latest_attributes(spark, tables_dir).select(
        ENTITY, F.regexp_replace("nomprov", '"', "").alias("province"), "renta")
    la = _materialized(spark, la)
    return P.group_mean_impute(la, "renta", "province", "renta_imputed") \
        .select(ENTITY, "province", "renta", "renta_imputed")


def age_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing age filled with the unrounded mean age over customers."""
    la = _materialized(spark, customer_latest_attributes(spark, tables_dir).select(ENTITY, "age"))
    return P.global_mean_impute(la, "age", "age_imputed").select(ENTITY, "age", "age_imputed")


PROVINCE_INCOME_IMPUTATION_SQL = "WITH la AS (" + CUSTOMER_LATEST_ATTRIBUTES_SQL + """),
c AS (SELECT ncodpers, replace(nomprov, '"', '') AS province, renta FROM la),
g AS (SELECT province, avg(renta) AS m FROM c GROUP BY province)
SELECT c.ncodpers, c.province, coalesce(c.renta, g.m, (SELECT avg(renta) FROM c)) AS renta,
       c.renta IS NULL AS renta_imputed
FROM c LEFT JOIN g ON c.province IS NOT DISTINCT FROM g.province
"""

AGE_IMPUTATION_SQL = "WITH la AS (" + CUSTOMER_LATEST_ATTRIBUTES_SQL + """)
SELECT ncodpers, coalesce(age::DOUBLE, (SELECT avg(age) FROM la)) AS age, age IS NULL AS age_imputed FROM la
"""


def panel_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per categorical attribute, codes by descending customer count, ties in value order."""
    return column_codes(customer_latest_attributes(spark, tables_dir), CATEGORICAL_COLUMNS)


PANEL_CATEGORY_CODES_SQL = "WITH la AS (" + CUSTOMER_LATEST_ATTRIBUTES_SQL + """),
cells AS (SELECT column_name, value FROM (UNPIVOT (SELECT """ + ", ".join(CATEGORICAL_COLUMNS) + """ FROM la)
          ON COLUMNS(*) INTO NAME column_name VALUE value) WHERE value IS NOT NULL),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, value, n, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INT AS code
FROM counts
"""


# --- customers to score ---------------------------------------------------------------

def customers_to_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer numbers of the scoring requests."""
    return read_table(spark, tables_dir, "score_requests").select(text.parse_long(ENTITY).alias(ENTITY)).distinct()


def score_customers_in_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = raw_panel(spark, tables_dir).select(text.parse_long(ENTITY).alias(ENTITY)) \
        .groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n_panel_rows"))
    return customers_to_score(spark, tables_dir).join(by_shuffle(rows), ENTITY)


SCORE_CUSTOMERS_IN_PANEL_SQL = f"""
WITH r AS (SELECT DISTINCT {typed('ncodpers')} AS ncodpers FROM score_requests),
p AS (SELECT {typed('ncodpers')} AS ncodpers, count(*) AS n_panel_rows FROM account_months GROUP BY 1)
SELECT ncodpers, n_panel_rows FROM r JOIN p USING (ncodpers)
"""


def unknown_score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = raw_panel(spark, tables_dir).select(text.parse_long(ENTITY).alias(ENTITY)).distinct()
    return customers_to_score(spark, tables_dir).join(by_shuffle(ids), ENTITY, "left_anti")


UNKNOWN_SCORE_CUSTOMERS_SQL = f"""
SELECT DISTINCT {typed('ncodpers')} AS ncodpers FROM score_requests
WHERE {typed('ncodpers')} NOT IN (SELECT {typed('ncodpers')} FROM account_months WHERE {typed('ncodpers')} IS NOT NULL)
"""
