"""Find benchmark passages inside documents.

Method: a prefix-filtered set join. Texts become three-word shingles. A benchmark window (ten
words, or a shorter item as a whole) lies in a document only if all its shingles do, so it is
enough to join on one of them: the rarest, by counts over all documents. The window must then
fit between the document's ends, and its whole run of shingles is compared in place.

Only shingles that occur in the benchmark leave the scan of the documents. Words are runs of
a-z, digits and characters outside ASCII, after A-Z are lower-cased. Null texts have none, and
items without words cannot occur. Every row counts as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, read_table, written

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, once A-Z are lower-cased
_OTHER_OR_SMALL = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same before
_SHINGLE = 3


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), _OTHER), ""))


def _shingles(df: DataFrame, size: int) -> DataFrame:
    """Instead of ``words``, one row for each shingle of ``size`` words: ``pos`` and ``token``."""
    rest = [c for c in df.columns if c != "words"]
    shifted = df.select(*rest, *(F.expr(f"slice(words, {k + 1}, size(words))").alias(f"w{k}") for k in range(size)))
    return (shifted.select(*rest, F.posexplode(F.arrays_zip(*(f"w{k}" for k in range(size)))).alias("pos", "part"))
            .where(f"part.w{size - 1} is not null")
            .select(*rest, "pos", F.xxhash64(*(f"part.w{k}" for k in range(size))).alias("token")))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows (``words``, ``window_id``, ``length``) and the ``items`` that have them."""
    cut = f"transform(sequence(0, greatest(size(words) - {window}, 0)), i -> slice(words, i + 1, {window}))"
    return (_with_words(benchmark.select("item_id", "text")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.expr(cut)).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .withColumn("length", F.size("words")).withColumn("window_id", F.xxhash64("words")))


def _occurrences(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """``row``, ``start``, ``length`` and ``items`` of every window found in ``docs`` (``row``, ``words``)."""
    marks = written(_shingles(windows.select("window_id", "length", "words"), size), "marks")
    known = written(marks.select("token").distinct(), "marks")
    hits = written(_shingles(docs.withColumn("n_words", F.size("words")), size).join(known, "token"), "hits")

    seen = hits.groupBy("token").agg(F.count(F.lit(1)).alias("seen"))
    rarest = written(
        marks.join(seen, "token").groupBy("window_id", "length")
        .agg(F.min(F.struct("seen", "token", "pos")).alias("first"),
             F.transform(F.sort_array(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]).alias("run"))
        .where(F.size("run") == F.col("length") - size + 1)  # else some shingle is in no document
        .select(F.col("first.token").alias("token"), F.col("first.pos").alias("shift"), "window_id", "length", "run"), "rarest")
    spots = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("pos", "token"))).alias("spots"))
    fits = (hits.join(rarest, "token").withColumn("start", F.col("pos") - F.col("shift"))
            .where("start >= 0 and start + length <= n_words"))
    # shingles in a row are neighbours among the document's spots, too
    same = F.expr("slice(spots.token, greatest(array_position(spots.pos, start), 1), size(run)) = run "
                  "and array_contains(spots.pos, start)")
    found = fits.join(spots, "row").where(same).select("row", "start", "length", "window_id").distinct()
    return found.join(windows.select("window_id", "items"), "window_id").select("row", "start", "length", "items")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` as ``row`` (hash of id and text), ``doc_id`` and ``n_words``, with
    ``n_hit`` words inside benchmark windows and the ``items`` whose windows occur."""
    windows = written(_benchmark_windows(benchmark, window), "windows")
    base = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    texts = _with_words(base).select("row", "words")
    found = None
    for size in sorted(r[0] for r in windows.select(F.least("length", F.lit(_SHINGLE))).distinct().collect()):
        part = _occurrences(texts, windows.where(F.least("length", F.lit(_SHINGLE)) == size), size)
        found = part if found is None else found.unionByName(part)
    counted = base.select("row", "doc_id", F.size(F.array_remove(F.split(
        F.coalesce("text", F.lit("")), _OTHER_OR_SMALL), "")).cast("bigint").alias("n_words"))
    if found is None:
        kind = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
        return counted.withColumns({"n_hit": F.lit(0).cast("bigint"), "items": F.array().cast(kind)})
    covered = """aggregate(array_sort(spans), named_struct('upto', 0, 'words', 0L), (s, x) -> named_struct(
        'upto', greatest(s.upto, x.start + x.length),
        'words', s.words + greatest(x.start + x.length - greatest(s.upto, x.start), 0)), s -> s.words)"""
    hits = (found.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                     F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("row", F.expr(covered).alias("n_hit"), "items"))
    return counted.join(hits, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in each document."""
    found = contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
