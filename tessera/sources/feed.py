"""Raw monthly extract lines to typed panel rows, with a quarantine for rejected lines.

A line is cleaned by deleting every space and double quote and split on commas.
Blank lines and header lines are skipped. 48 fields are accepted; 49 fields come
from a province name that held a comma and are repaired by joining fields 20 and 21;
any other count, or a snapshot date that is not a real date, is rejected.

The same parsing serves the batch ingest below and the streaming ingest in
``tessera.streaming``.

The batch ingest works in loads. A load writes its rows to folders of its own,

    panel/load=<id>/fecha_dato=<date>/    typed rows
    quarantine/load=<id>/                 rejected lines
    manifest/load=<id>/                   one row per extract file of the load

and the manifest last. Only loads whose manifest is complete are read, so a load that
stopped at any point counts for nothing, and the next one loads its files again, whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.sources.panel import typed_column
from tessera.sources.panel_schema import KEY_COLUMNS, PANEL_COLUMNS, PRODUCT_COLUMNS

FEED_SCHEMA = "feed_file string, line_no bigint, line string"
MANIFEST_SCHEMA = ("feed_file string, n_lines bigint, n_blank bigint, n_header bigint, n_accepted bigint, n_rejected bigint, "
                   "n_repaired bigint, n_repeated bigint, n_customers bigint, first_fecha_dato date, last_fecha_dato date")
KEYS = ["feed_file", "line_no"]
N_FIELDS = len(PANEL_COLUMNS)
SPLIT_AT = PANEL_COLUMNS.index("nomprov")  # 0-based field that a quoted comma splits in two
ATTRIBUTES = PANEL_COLUMNS[PANEL_COLUMNS.index("ind_empleado"):PANEL_COLUMNS.index("segmento") + 1]
TYPED_COLUMNS = KEYS + PANEL_COLUMNS
REJECT_COLUMNS = KEYS + ["n_fields", "line"]


def _repaired(raw: str, n: str) -> text.Sql:
    """SQL text: the fields, with the two halves of a split province name joined."""
    merged = f"array(concat(get({raw}, {SPLIT_AT}), get({raw}, {SPLIT_AT + 1})))"
    repaired = f"concat(slice({raw}, 1, {SPLIT_AT}), {merged}, slice({raw}, {SPLIT_AT + 3}, {N_FIELDS}))"
    return text.Sql(f"CASE WHEN {n} = {N_FIELDS + 1} THEN {repaired} ELSE {raw} END")


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``_kind`` (blank, header, accepted or rejected), field count and
    cleaned fields, repaired where a province name was split.

    ``inline`` makes the fields once for each line. As plain columns they would be made again
    for every mention of them in a filter on ``_kind``.
    """
    raw = f"split({text.sql_strip_spaces_quotes('line')}, ',', -1)"
    fields = f"struct(CAST(size(r) AS INT) AS n_fields, {_repaired('r', 'size(r)')} AS _fields)"
    split = lines.select("*", F.expr(f"inline(transform(array({raw}), r -> {fields}))"))
    ok_date = text.sql_parse_date(text.Sql("get(_fields, 0)"))
    kind = (f"CASE WHEN n_fields = 1 AND get(_fields, 0) = '' THEN 'blank' WHEN get(_fields, 0) = 'fecha_dato' THEN 'header' "
            f"WHEN n_fields IN ({N_FIELDS}, {N_FIELDS + 1}) AND {ok_date} IS NOT NULL THEN 'accepted' ELSE 'rejected' END")
    return split.select("*", F.expr(kind).alias("_kind"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """The data lines of ``sort_lines``, without blank and header lines."""
    return sort_lines(lines).where("_kind IN ('accepted', 'rejected')")


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed panel rows, keyed by file and line number."""
    acc = classified.where("_kind = 'accepted'")
    return acc.select(*KEYS, *[typed_column(c, text.Sql(f"get(_fields, {i})")) for i, c in enumerate(PANEL_COLUMNS)])


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with their field count and original text."""
    return classified.where("_kind = 'rejected'").select(*REJECT_COLUMNS)


def file_accounts(lines: DataFrame) -> DataFrame:
    """Per extract file: what became of each of its lines, its customers and its dates.

    Equal lines of a file are of one kind and are counted together before anything else.
    """
    counted = lines.groupBy("feed_file", "line").agg(F.count(F.lit(1)).alias("_n"))
    rows = sort_lines(counted).select(
        "feed_file", "_kind", "_n", "n_fields",
        *[F.when(F.col("_kind") == "accepted", typed_column(c, text.Sql(f"get(_fields, {i})"))).alias(c)
          for i, c in enumerate(KEY_COLUMNS)])

    def total(condition: str, n: str = "_n") -> str:
        return f"sum(CASE WHEN {condition} THEN {n} ELSE 0 END)"

    kinds = {f"n_{kind}": total(f"_kind = '{kind}'") for kind in ("blank", "header", "accepted", "rejected")}
    accounts = {"n_lines": "sum(_n)", **kinds,
                "n_repaired": total(f"_kind = 'accepted' AND n_fields = {N_FIELDS + 1}"),
                "n_repeated": total("_kind = 'accepted'", "_n - 1"), "n_customers": "count(DISTINCT ncodpers)",
                "first_fecha_dato": "min(fecha_dato)", "last_fecha_dato": "max(fecha_dato)"}
    return rows.groupBy("feed_file").agg(*[F.expr(sql).alias(name) for name, sql in accounts.items()])


def ingest_batch(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Load the extract files of ``lines`` that no complete load under ``out_dir`` holds yet.

    One load runs at a time. Folders of loads that stopped are never read.
    """
    loaded = read_manifest(spark, out_dir).select("feed_file")
    new = lines.join(loaded, "feed_file", "left_anti")
    load = f"load={uuid.uuid4().hex}"
    classified = classify_lines(new)
    typed_rows(classified).write.partitionBy("fecha_dato").parquet(os.path.join(out_dir, "panel", load))
    rejected_rows(classified).write.parquet(os.path.join(out_dir, "quarantine", load))
    file_accounts(new).write.parquet(os.path.join(out_dir, "manifest", load))


def _complete_loads(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the loads whose manifest has Spark's mark of a finished write."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, "manifest", "load=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def _read_loads(spark: SparkSession, out_dir: str, table: str, schema) -> DataFrame:
    root = os.path.join(out_dir, table)
    paths = [os.path.join(root, load) for load in _complete_loads(spark, out_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("load")


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loaded extract file."""
    return _read_loads(spark, out_dir, "manifest", MANIFEST_SCHEMA)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows of all complete loads."""
    columns = typed_rows(classify_lines(spark.createDataFrame([], FEED_SCHEMA))).schema
    return in_file_order(_read_loads(spark, out_dir, "panel", columns))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines of all complete loads."""
    return _read_loads(spark, out_dir, "quarantine", "feed_file string, line_no bigint, n_fields int, line string")


def csv_rows(lines: DataFrame) -> DataFrame:
    """Lines read as quoted CSV: customer key, 22 attributes and 24 product flags.

    Commas inside double quotes are text, and a doubled quote stands for one. Blank lines,
    header lines, lines with another number of fields, and lines without a real date or
    customer number are left out. Missing attributes are NULL, missing flags 0.
    """
    schema = ", ".join(f"{c} string" for c in PANEL_COLUMNS) + ", _bad string"
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}
    fields = lines.where("trim(line) <> ''").select(*KEYS, F.from_csv("line", schema, options).alias("_f"))
    rows = fields.select(*KEYS, "_f.*").where("_bad IS NULL")
    return rows.select(
        *KEYS, typed_column("fecha_dato"), typed_column("ncodpers"),
        F.array(*[text.clean_text(c) for c in ATTRIBUTES]).alias("attributes"),
        F.array(*[text.parse_flag(c) for c in PRODUCT_COLUMNS]).alias("flags"),
    ).where("fecha_dato IS NOT NULL AND ncodpers IS NOT NULL")


def in_file_order(typed: DataFrame) -> DataFrame:
    """Columns of a table partitioned by date, back in the order of the extract files."""
    return typed.select(*KEYS, F.col("fecha_dato").cast("date").alias("fecha_dato"), *[c for c in PANEL_COLUMNS if c != "fecha_dato"])
