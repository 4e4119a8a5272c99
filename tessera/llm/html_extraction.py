"""Main text of web pages by wrapper induction.

Method: pages of one host share a template. One page of each host serves as its reference,
and every page is aligned with it by simple tree matching. Text blocks that stay the same on
nearly all pages of the host are template; what varies is content. Elements that by name are
no article text (menus, forms, adverts, comments and so on) are left out as well, and if a
page marks its article, only that is kept.

The evidence is summed over all pages before it is shuffled. A page equal to the reference
gives none, so copies of an article do not turn it into template. Null pages are empty.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.page_tree import Node, align, parse


def _references(pages: DataFrame) -> DataFrame:
    """``host`` and the html of the page with the least hash."""
    spot = F.xxhash64("url", "html")
    return pages.where("html is not null").groupBy("host").agg(F.min_by("html", spot).alias("reference"))


class _Parsed:
    """The last parsed reference, as pages of one host often follow each other."""

    def __init__(self):
        self.of, self.tree = None, None

    def get(self, reference: str | None):
        if self.tree is None or self.of != reference:
            self.of, self.tree = reference, parse(reference)
        return self.tree


def _evidence(batches):
    """For each host and reference block: pages with a block in its place, and with the same text."""
    seen, same, references = Counter(), Counter(), _Parsed()
    for batch in batches:
        for host, page, reference in zip(*(c.to_pylist() for c in batch.columns)):
            tree, texts = parse(page)
            model, blocks = references.get(reference)
            if [t.text for t in texts] == [t.text for t in blocks]:
                continue
            for a, b in align(tree, model):
                seen[host, b.slot] += 1
                same[host, b.slot] += a.text == b.text
        if len(seen) > 100_000:  # hand over in parts, to keep memory bounded
            yield _counts(seen, same)
            seen.clear()
            same.clear()
    yield _counts(seen, same)


def _counts(seen: Counter, same: Counter) -> pa.RecordBatch:
    keys = list(seen)
    return pa.record_batch([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                            pa.array([seen[k] for k in keys], pa.int64()), pa.array([same[k] for k in keys], pa.int64())],
                           ["host", "slot", "seen", "same"])


def article_blocks(tree: Node, template: set[int]) -> list[str]:
    """Text of the article's blocks in page order, without the blocks numbered in ``template``."""
    articles: list[str] = []
    others: list[str] = []
    stack = [(tree, False)]
    while stack:
        node, inside = stack.pop()
        if node.tag == "#":
            if node.slot not in template:
                (articles if inside else others).append(node.text)
        elif not node.noise and (inside or node.tag != "header"):
            inside = inside or node.tag in ("article", "main") or " main" in node.label
            stack.extend((part, inside) for part in reversed(node.parts))
    return articles or others


def main_text(pages: DataFrame, least_pages: int = 10, percent: int = 90) -> DataFrame:
    """``page_id``, ``url`` and the ``text`` of every row of ``pages``, one line for each block.

    A block is template if it is the same on ``percent`` % of at least ``least_pages`` pages.
    """
    pages = pages.select("page_id", "url", "html", F.regexp_extract(
        F.coalesce("url", F.lit("")), "://(?:www\\.)?([^/?#]*)", 1).alias("host"))
    references = written(_references(pages), "references")
    constant = (pages.where("html is not null").join(references, "host").select("host", "html", "reference")
                .mapInArrow(_evidence, "host string, slot int, seen bigint, same bigint")
                .groupBy("host", "slot").agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
                .where((F.col("seen") >= least_pages) & (100 * F.col("same") >= percent * F.col("seen")))
                .groupBy("host").agg(F.collect_list("slot").alias("template")))
    wrappers = written(references.join(constant, "host"), "wrappers")  # hosts with a template

    def extract(batches):
        parsed = _Parsed()
        for batch in batches:
            out = []
            for page, reference, template in zip(*(batch.column(c).to_pylist() for c in ("html", "reference", "template"))):
                tree, _ = parse(page)
                drop = set()
                if template:
                    model, _ = parsed.get(reference)
                    fixed = set(template)
                    drop = {a.slot for a, b in align(tree, model) if b.slot in fixed and a.text == b.text}
                out.append("\n".join(article_blocks(tree, drop)))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())],
                                  ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(wrappers, "host", "left").select("page_id", "url", "html", "reference", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
