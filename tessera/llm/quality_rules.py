"""Quality filter whose cutoffs adapt to each language and source.

Method: every document gets a few ratios. Mergeable quantile sketches of each ratio are built
per language and source, then merged to languages and to the whole corpus. A group's cutoff
lies a multiple of its upper spread (median to third quartile) above its median, so nearly a
quarter of a group may be junk without moving it far. Groups with few documents use the cutoffs of their language, or of all.
The cutoffs, one row for each group, are joined to the documents, which are then filtered.

A word is a run of characters other than ASCII white space; null texts have none. Null
languages and sources are groups like others. Sketches are random within their error, so
documents right at a cutoff may change sides between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WORD_GAP, read_table, written

WINDOW = 8  # words in a passage that counts as repeated when found twice
#: Ratios that speak against a document when high, with the least distance from a group's
#: median to its cutoff. It only matters in groups whose texts hardly differ, where a single
#: symbol or repeated line would count. Symbols and characters a word, share of repeated lines.
RATIOS = {"symbols": ("n_symbols / n_words", 0.1), "length": ("word_chars / n_words", 0.5),
          "lines": ("n_dup_lines / n_lines", 0.1)}


def text_features(docs: DataFrame) -> DataFrame:
    """The base counts of every row, besides its ``doc_id``, ``lang`` and ``source``."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id", "lang", "source", F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    shifted = [F.expr(f"slice(words, {k + 1}, size(words))").alias(f"w{k}") for k in range(WINDOW)]
    counted = words.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), *shifted)
    zipped = F.arrays_zip(*(f"w{k}" for k in range(WINDOW)))
    plain = [c for c in counted.columns if c[0] != "w" or c == "word_chars"]
    passages = counted.select(*plain, F.slice(F.transform(zipped, lambda x: F.xxhash64(x)), F.lit(1), F.greatest(
        F.col("n_words").cast("int") - WINDOW + 1, F.lit(0))).alias("passages"))
    # start positions of passages that occur twice: neighbours once sorted by hash
    order = passages.select(*plain, "passages", F.when(
        F.size(F.array_distinct("passages")) < F.size("passages"),
        F.sort_array(F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("order"))
    pairs = order.select(*plain, F.expr("""flatten(zip_with(slice(order, 1, size(order) - 1), slice(order, 2, size(order)),
        (a, b) -> if(a.h = b.h, array(a.i, b.i), array())))""").alias("spots"))
    spots = pairs.select(*plain, F.sort_array(F.array_distinct("spots")).alias("spots"))
    covered = f"""{WINDOW} + aggregate(zip_with(slice(spots, 1, size(spots) - 1), slice(spots, 2, size(spots)),
        (a, b) -> least(b - a, {WINDOW})), 0, (s, x) -> s + x)"""
    return spots.select(*plain, F.when(F.size("spots") > 0, F.expr(covered)).otherwise(0).cast("bigint").alias("n_repeat_words"))


def _cutoffs(features: DataFrame, spread: float, least_docs: int) -> DataFrame:
    """``lang``, ``source`` and a ``<ratio>_most`` for each ratio."""
    groups = written(features.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATIOS)), "sketches")

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("docs").alias(f"{prefix}docs"), *(
            F.kll_merge_agg_double(name).alias(prefix + name) for name in RATIOS)).withColumnsRenamed({k: prefix + k for k in keys})

    wider = groups.join(merged(["lang"], "l_"), F.col("lang").eqNullSafe(F.col("l_lang"))).join(merged([], "a_"))

    def most(name: str):
        sketch = (F.when(F.col("docs") >= least_docs, F.col(name))
                  .when(F.col("l_docs") >= least_docs, F.col(f"l_{name}")).otherwise(F.col(f"a_{name}")))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return (middle + F.greatest(spread * (high - middle), F.lit(RATIOS[name][1]))).alias(f"{name}_most")

    return wider.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *map(most, RATIOS))


def judged_documents(docs: DataFrame, spread: float = 7.0, least_docs: int = 200) -> DataFrame:
    """Base counts of every row with ``base_failed`` and ``kept``.

    Texts of under 20 words, or with over 30 % of their words in passages that they repeat,
    fail at once; the others are kept if no ratio exceeds its group's cutoff.
    """
    features = written(
        text_features(docs).withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
        .withColumns({name: F.expr(f"if(base_failed, null, {ratio})") for name, (ratio, _) in RATIOS.items()}), "features")
    cutoffs = written(_cutoffs(features.where("not base_failed"), spread, least_docs), "cutoffs")
    within = " and ".join(f"{name} <= {name}_most" for name in RATIOS)
    return (features.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("kept", F.expr(f"not base_failed and coalesce({within}, true)"))
            .drop("of_lang", "of_source", *(f"{name}_most" for name in RATIOS)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and verdict of the quality filter for every document."""
    return judged_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
