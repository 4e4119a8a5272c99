"""Log probabilities of texts under a three-word language model of the corpus.

All words, pairs and triples of the training texts are counted, and none is dropped, so a text is
scored with the same context however large the corpus is.

Method: texts become blocks of words, and all words are counted and numbered, frequent ones first.
Each block sends its distinct n-grams, packed and with their counts, to the parts that own their
contexts. A part merges what it receives into an n-gram trie (see ``ngram_trie``), looks every
received n-gram up and answers with quantised shares. The block then puts its texts' scores together. No process holds the model as a whole.
The followers of very common contexts are dealt over all parts.

The model is interpolated with absolute discounting: a pair or triple that was seen keeps its
discounted share of its context, and the rest of the context's mass goes to the next
shorter context, at last to the add-one probability of the word. The probabilities of a
context add up to one, but for the rounding of shares to one part in 2,000.

Words are split at ASCII white space, A-Z count as a-z, and every text ends with an end
token, which also stands before its first word. A null text is an empty one. Repeated rows are
scored and counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.llm.common import read_table, written
from tessera.llm.ngram_trie import DISCOUNT, Trie, restored

BLOCK_TOKENS = 1 << 20  # a block ends with the text that reaches this size
PART_TOKENS = 1 << 20  # tokens of the corpus for each part
COMMON = 4096  # a context with more than this fraction of all tokens is dealt over all parts
_END = np.uint64(0x0E4D)
_LOW = (1 << 32) - 1
_ADDED = ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes as the largest needs, compressed byte by byte."""
    size = np.min_scalar_type(values.max(initial=0)).itemsize
    raw = values.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T.tobytes()
    return bytes([size]) + len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size, length = data[0], int.from_bytes(data[1:9], "little")
    raw = np.frombuffer(pa.decompress(data[9:], length, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(f"<u{size}").ravel()


def _pair_context(word: np.ndarray) -> np.ndarray:
    return hashing.mix(word + np.uint64(1))


def _triple_context(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return hashing.mix(hashing.mix(first) + second)


def _before(tokens: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([[end], tokens[:-1]]).astype(np.int64)


def _common_contexts(names: np.ndarray, tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts that make up half of the common fraction in a block, and their counts."""
    least = len(tokens) / (2 * COMMON)
    v = _before(tokens, end)
    u = np.where(v == end, end, _before(v, end))
    counts = np.bincount(v, minlength=len(names))
    often = counts >= least
    pairs, n = np.unique((u << 32 | v)[often[u] & often[v]], return_counts=True)
    pairs, n = pairs[n >= least], n[n >= least]
    return (np.concatenate([_pair_context(names[often]), _triple_context(names[pairs >> 32], names[pairs & _LOW])]),
            np.concatenate([counts[often], n]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks: the rows without text, each text's tokens, and the numbered words."""
    rows, streams, sizes = [], [], []

    def block() -> pa.RecordBatch:
        names, tokens, counts = np.unique(np.concatenate(streams), return_inverse=True, return_counts=True)
        often = np.argsort(-counts, kind="stable")  # small numbers for frequent words
        names, tokens = names[often], np.argsort(often)[tokens]
        kept = pa.Table.from_batches(rows).combine_chunks().to_struct_array()
        kept = kept.combine_chunks() if isinstance(kept, pa.ChunkedArray) else kept
        length = np.concatenate(sizes)
        trains = kept.field("trains").to_numpy(zero_copy_only=False).astype(bool)
        contexts, n = _common_contexts(names, tokens, int(np.argmax(names == _END)))
        one = [0, len(kept)]
        return pa.record_batch(
            [pa.ListArray.from_arrays(pa.array(one, pa.int32()), kept), pa.array([_packed(length)]), pa.array([_packed(names)]),
             pa.array([_packed(tokens)]), pa.array([len(tokens)]), pa.array([int(length[trains].sum())]),
             pa.array([contexts.view(np.int64)], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64()))],
            ["rows", "sizes", "names", "tokens", "n_tokens", "n_train", "contexts", "context_n"])

    for batch in batches:
        others = batch.select([c for c in batch.schema.names if c != "text"])
        for first, end, data, starts in hashing.text_blocks(batch.column("text")):
            words, at = hashing.word_hashes(data, starts)
            streams.append(np.insert(words, at[1:], _END))
            sizes.append(np.diff(at) + 1)
            rows.append(others.slice(first, end - first))
            if sum(map(len, streams)) >= BLOCK_TOKENS:
                yield block()
                rows, streams, sizes = [], [], []
    if rows:
        yield block()


class _Grams(NamedTuple):
    """Distinct n-grams of a block, pairs before triples, and how they are dealt to parts."""

    pair: np.ndarray  # n-gram of each token and the one before
    triple: np.ndarray  # n-gram of each token and the two before
    words: tuple[np.ndarray, np.ndarray, np.ndarray]  # first, second and last word; -1 as the first of a pair
    common: np.ndarray  # whether the context is dealt over all parts
    order: np.ndarray  # n-grams by part
    cuts: np.ndarray  # where each part begins in ``order``


def _by_part(key: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    part = (key % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _grams(names: np.ndarray, tokens: np.ndarray, parts: int, common: np.ndarray) -> _Grams:
    tokens, end = tokens.astype(np.int64), int(np.argmax(names == _END))
    v = _before(tokens, end)
    pairs, pair = np.unique(np.append(v << 32 | tokens, end << 32 | end), return_inverse=True)
    start, pair = pair[-1], pair[:-1]  # two end tokens stand before a text
    triples, triple = np.unique(np.where(v == end, start, _before(pair, start)) << 32 | tokens, return_inverse=True)
    first = pairs[triples >> 32]
    words = (np.concatenate([np.full(len(pairs), -1), first >> 32]),
             np.concatenate([pairs >> 32, first & _LOW]), np.concatenate([pairs & _LOW, triples & _LOW]))
    context = np.concatenate([_pair_context(names)[pairs >> 32], _triple_context(names[pairs >> 32], names[pairs & _LOW])[triples >> 32]])
    cut = np.isin(context, common)
    context[cut] = hashing.mix(context[cut] + names[words[2][cut]])
    return _Grams(pair, triple + len(pairs), words, cut, *_by_part(context, parts))


def _word_requests(parts: int):
    """For each block and part: the block's words of that part, with counts in training texts."""
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                names = _unpacked(row["names"])
                n = np.bincount(_unpacked(row["tokens"]), _weights(row), len(names)).astype(np.int64)
                order, cuts = _by_part(hashing.mix(names), parts)
                chosen = [order[cuts[p]: cuts[p + 1]] for p in range(parts)]
                yield pa.record_batch([pa.array(range(parts), pa.int32()), pa.array([row["block"]] * parts, pa.int64()),
                                       pa.array([_packed(names[c]) for c in chosen]), pa.array([_packed(n[c]) for c in chosen])],
                                      ["part", "block", "names", "n"])
    return ask


def _weights(row: dict) -> np.ndarray:
    """1 for each token of a training text, 0 for the others."""
    return np.repeat(np.array(row["trains"], np.float64), _unpacked(row["sizes"]))


def _numbers(parts: int):
    """Count the words of one part and number them by falling count; numbers of all parts interleave."""
    def number(requests: pa.Table) -> pa.Table:
        names = [_unpacked(x.as_py()).astype(np.uint64) for x in requests.column("names")]
        words, place = np.unique(np.concatenate(names), return_inverse=True)
        seen = np.bincount(place, np.concatenate([_unpacked(x.as_py()) for x in requests.column("n")]), len(words)).astype(np.int64)
        part = requests.column("part")[0].as_py()
        ids = np.argsort(np.argsort(-seen, kind="stable")) * parts + part
        places = np.split(place, np.cumsum([len(x) for x in names])[:-1])
        first = [int((seen > 0).sum())] + [0] * (len(names) - 1)
        return pa.table([requests.column("part"), requests.column("block"), pa.array([_packed(ids[p]) for p in places]),
                         pa.array([_packed(seen[p]) for p in places]), pa.array(first)], ["part", "block", "ids", "seen", "n_words"])
    return number


def _dealt(answers: pa.Table, column: str, order: np.ndarray) -> np.ndarray:
    """Values that the parts sent back, in the block's own order."""
    rows = sorted((r["part"], r[column]) for r in answers.select(["part", column]).to_pylist() if r[column] is not None)
    values = np.concatenate([_unpacked(x) for _, x in rows])
    out = np.empty_like(values)
    out[order] = values
    return out


def _requests(parts: int, common: np.ndarray):
    """For each part: a block's n-grams of that part, with counts in training texts."""
    def ask(block: pa.Table, numbers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        names, tokens, weight = _unpacked(row["names"]), _unpacked(row["tokens"]), _weights(row)
        g = _grams(names, tokens, parts, common)
        ids = np.append(_dealt(numbers, "ids", _by_part(hashing.mix(names), parts)[0]).astype(np.int64) + 1, 0)  # 0 is no word
        n = (np.bincount(g.pair, weight, len(g.common)) + np.bincount(g.triple, weight, len(g.common))).astype(np.int64)
        columns = [x[g.order] for x in (*(ids[w] for w in g.words), n, g.common)]
        packed = [pa.array([_packed(x[g.cuts[p]: g.cuts[p + 1]]) for p in range(parts)]) for x in columns]
        return pa.table([pa.array(range(parts), pa.int32()), pa.array([row["block"]] * parts, pa.int64()), *packed],
                        ["part", "block", "u", "v", "w", "n", "common"])
    return ask


def _keys(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the context and the follower of n-grams of numbered words."""
    u, v, w = (x.astype(np.uint64) for x in (u, v, w))
    return hashing.mix(hashing.mix(u + np.uint64(1)) + v), hashing.mix(w)


def _answers(requests: pa.Table) -> pa.Table:
    """Merge the requests of one part into a trie, and answer each from it."""
    rows = requests.to_pylist()
    trie = Trie(*(np.concatenate(c) for c in zip(*(
        (*_keys(*(_unpacked(r[c]) for c in "uvw")), _unpacked(r["n"]), _unpacked(r["common"]).astype(bool)) for r in rows))))
    out = []
    for k, row in enumerate(rows):
        share, rest = trie.find(*_keys(*(_unpacked(row[c]) for c in "uvw")))
        context, total, kinds = trie.totals if k == 0 else (np.zeros(0, np.uint64),) * 3
        out.append({"part": row["part"], "block": row["block"], "share": _packed(share), "rest": _packed(rest),
                    "contexts": context.view(np.int64).tolist(), "totals": total.tolist(), "kinds": kinds.tolist()})
    return pa.Table.from_pylist(out, pa.schema([
        ("part", pa.int32()), ("block", pa.int64()), ("share", pa.binary()), ("rest", pa.binary()),
        *((c, pa.list_(pa.int64())) for c in ("contexts", "totals", "kinds"))]))


def _scores(parts: int, common: np.ndarray, contexts: np.ndarray, totals: np.ndarray, kinds: np.ndarray, n_train: int, n_words: int):
    """Scores of a block's texts from the answers of all parts."""
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.select(["names", "tokens", "sizes"]).to_pylist()[0]
        names, tokens = _unpacked(row["names"]), _unpacked(row["tokens"])
        g = _grams(names, tokens, parts, common)
        own = _by_part(hashing.mix(names), parts)[0]
        ids, seen = np.append(_dealt(answers, "ids", own).astype(np.int64) + 1, 0), _dealt(answers, "seen", own)
        share, rest = (restored(_dealt(answers, c, g.order)) for c in ("share", "rest"))
        if len(contexts):
            cut = np.flatnonzero(g.common)
            context, _ = _keys(*(ids[w[cut]] for w in g.words))
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            share[cut] /= np.where(known, totals[at], 1)
            rest[cut] = np.where(known, DISCOUNT * kinds[at] / totals[at], 1.0)
        word = ((seen + 1.0) / (n_train + n_words + 1))[tokens]
        chance = share[g.triple] + rest[g.triple] * (share[g.pair] + rest[g.pair] * word)
        sizes = _unpacked(row["sizes"]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        known = np.add.reduceat((seen > 0)[tokens].astype(np.int64), starts)
        kept = block.column("rows").combine_chunks().flatten()
        return pa.table([*kept.flatten(), pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), n_train, np.int64)),
                         pa.array(np.add.reduceat(np.log10(word), starts)),
                         pa.array(np.minimum(np.add.reduceat(np.log10(chance), starts), 0.0))],
                        [*(f.name for f in kept.type), *_ADDED[1:]])
    return score


def scored_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without ``text``, but with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word by word) and ``score`` (in context), both in log10.

    Input columns with the names of the added ones are replaced.
    """
    texts = docs.withColumns({"_scored": F.lit(True), "_trains": F.lit(False)}).unionByName(
        training.select("text", F.lit(False).alias("_scored"), F.lit(True).alias("_trains")), allowMissingColumns=True)
    return _scored(texts)


def _scored(texts: DataFrame) -> DataFrame:
    """Scores of the rows with ``_scored``, learnt from those with ``_trains``."""
    kept = [f for f in texts.schema if f.name not in (*_ADDED, "_scored", "_trains")]
    fields = [("scored", "boolean"), ("trains", "boolean"), *((f"c{k}", f.dataType.simpleString()) for k, f in enumerate(kept))]
    plain = texts.select("text", F.col("_scored").alias("scored"), F.col("_trains").alias("trains"),
                         *(F.col("`" + f.name.replace("`", "``") + "`").alias(f"c{k}") for k, f in enumerate(kept)))
    blocks = written(plain.mapInArrow(
        _blocks, f"rows array<struct<{', '.join(f'{n}: {t}' for n, t in fields)}>>, sizes binary, names binary, tokens binary, "
        "n_tokens bigint, n_train bigint, contexts array<bigint>, context_n array<bigint>")
        .withColumn("block", F.monotonically_increasing_id()), "blocks")

    size, n_train = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    parts = -(-size // PART_TOKENS) or 1
    found = (blocks.select(F.explode(F.arrays_zip("contexts", "context_n")).alias("x")).groupBy("x.contexts")
             .agg(F.sum("x.context_n").alias("n")).where(F.col("n") * 2 * COMMON >= size))  # at most 4 * COMMON rows
    common = np.sort(np.array([r.contexts for r in found.collect()], np.int64).view(np.uint64))

    plain_blocks = blocks.select("block", "names", "tokens", "sizes", F.col("rows.trains").alias("trains"))
    numbers = written(
        plain_blocks.mapInArrow(_word_requests(parts), "part int, block bigint, names binary, n binary").groupBy("part")
        .applyInArrow(_numbers(parts), "part int, block bigint, ids binary, seen binary, n_words bigint"), "numbers")
    requests = plain_blocks.groupBy("block").cogroup(numbers.select("block", "part", "ids").groupBy("block")).applyInArrow(
        _requests(parts, common), "part int, block bigint, u binary, v binary, w binary, n binary, common binary")
    answers = written(requests.groupBy("part").applyInArrow(
        _answers, "part int, block bigint, share binary, rest binary, contexts array<bigint>, totals array<bigint>, "
        "kinds array<bigint>"), "answers")

    n_words = numbers.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    spread = (answers.select(F.explode(F.arrays_zip("contexts", "totals", "kinds")).alias("x")).groupBy("x.contexts")
              .agg(F.sum("x.totals"), F.sum("x.kinds")).collect())  # one row for each common context
    contexts, totals, kinds = np.ascontiguousarray(np.array(spread, np.int64).reshape(-1, 3).T)
    at = np.argsort(contexts.view(np.uint64))

    added = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    replies = numbers.select("block", "part", "ids", "seen").unionByName(
        answers.select("block", "part", "share", "rest"), allowMissingColumns=True)
    scores = blocks.select("block", "rows", "names", "tokens", "sizes").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _scores(parts, common, contexts.view(np.uint64)[at], totals[at], kinds[at], n_train, n_words),
        ", ".join([*(f"{n} {t}" for n, t in fields), added]))
    return scores.where("scored").drop("scored", "trains").toDF(*(f.name for f in kept), *_ADDED[1:])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the six sevenths that are not held out."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", (part == 2).alias("held_out"), "text")
    return _scored(docs.withColumns({"_scored": F.lit(True), "_trains": ~F.col("held_out")}))
