"""Text operators against brute force, on a few documents made up for these tests."""

import collections
import math
import re
import zlib

import pytest

from tessera.llm import decontamination, language_id, line_dedup, lm_scoring, quality_rules, repeated_passages, set_join, source_mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile("[^\x20\x09-\x0D]+")


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def numbered(start, n):
    return " ".join(f"Wort{k}é" for k in range(start, start + n))


LONG = numbered(0, 120)
TEXTS = [
    None, "", " \n\t ", "A", "É é", LONG, LONG, LONG + " extra words at the end", LONG.upper(),
    numbered(60, 90) + "\nShared Line\n" + numbered(500, 30), "again and " * 20, "x" * 3000 + " " + numbered(900, 40),
    *(f"{numbered(1000 + 50 * k, 25)}\n  shared LINE \n\nlast" for k in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ["en", "fr", None][k % 3], ["b", "a", None, "c"][k % 4], None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_finds_every_link(docs, empty):
    sets = {}
    for k, text in enumerate(TEXTS):
        w = WORD.findall(low(text))
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = set_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k in sets}
    assert set_join.similar_documents(empty).count() == 0


def test_similar_documents_link_across_parts_of_a_cut_list(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_COMMON", 0)  # every list is cut
    rows = [(2 * k + j, f"{numbered(100 * k, 50)} {'changed' * j}", None, None, None) for k in range(30) for j in (0, 1)]
    found = set_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(60)}


def test_repeated_lines_leave_every_document(docs, empty):
    keys = [[low(line.strip(" \t\n\x0b\x0c\r")) for line in (t or "").split("\n")] for t in TEXTS]
    seen = collections.Counter(k for own in keys for k in set(own) if k)
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for k, text in enumerate(TEXTS):
        kept = [line for line, key in zip((text or "").split("\n"), keys[k]) if seen[key] < 10]
        assert rows[k].text == "\n".join(kept)
        assert rows[k].n_dropped == len(keys[k]) - len(kept)
    assert any(r.n_dropped for r in rows.values())
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_benchmark_passages_and_short_items(spark, docs, empty):
    items = spark.createDataFrame([(7, numbered(3, 12)), (8, "AGAIN"), (9, None), (10, numbered(5000, 12)), (11, numbered(3, 12))],
                                  "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated_documents(docs, items).collect()}
    assert (rows[5].n_hit, sorted(rows[5]["items"])) == (12, [7, 11])
    assert (rows[10].n_hit, rows[10]["items"]) == (20, [8])
    assert rows[9].n_hit == rows[0].n_hit == rows[0].n_words == 0
    assert decontamination.contaminated_documents(empty, items).count() == 0
    assert decontamination.contaminated_documents(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_quality_counts(docs, empty):
    for r in quality_rules.judged_documents(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        places = collections.defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {p for at in places.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judged_documents(empty).count() == 0


def test_quality_cutoffs_follow_the_source(spark):
    def text(k, symbols):
        return " ".join([numbered(100 * k, 40), *"#" * symbols])

    rows = [(k, text(k, 0 if k % 2 else k % 14), "en", "prose" if k % 2 else "code", None) for k in range(200)]
    rows += [(1000, text(1000, 12), "en", "prose", None), (1001, text(1001, 12), "en", "code", None)]
    found = {r.doc_id: r.kept for r in quality_rules.judged_documents(spark.createDataFrame(rows, SCHEMA), least_docs=50).collect()}
    assert [k for k, kept in found.items() if not kept] == [1000]


def test_mix_comes_near_targets_and_reruns_agree(spark, empty):
    rows = [(k, "w " * (k % 17 + 1), None, ["a", "b", "c", None][min(k % 7, 3)], None) for k in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, second = (sorted((r.doc_id, r.size, r.source_size, r.target, r.copies) for r in source_mixing.mix_sources(docs).collect())
                     for _ in range(2))
    assert first == second and len(first) == 2000
    taken, target = collections.Counter(), {}
    for doc, size, _, goal, copies in first:
        assert copies <= 2
        taken[rows[doc][3]] += size * copies
        target[rows[doc][3]] = goal
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r[1] for r in first))
    assert source_mixing.mix_sources(empty).count() == 0


def test_repeated_passages_cover_shared_windows(docs, empty):
    words = [WORD.findall(low(t)) for t in TEXTS]
    owners = collections.defaultdict(set)
    for d, w in enumerate(words):
        for k in range(len(w) - 49):
            owners[tuple(w[k:k + 50])].add(d)
    wanted = {(d, p) for d, w in enumerate(words) for k in range(len(w) - 49)
              if len(owners[tuple(w[k:k + 50])]) > 1 for p in range(k, k + 50)}
    found = {(r.doc_id, p) for r in repeated_passages.repeated_passages(docs).collect() for p in range(r.start, r.end)}
    assert found == wanted and wanted
    assert repeated_passages.repeated_passages(empty).count() == 0


@pytest.mark.parametrize("common", [lm_scoring.COMMON, 10])  # all contexts dealt over the parts, or a few
def test_scores_of_frequent_and_rare_words(docs, empty, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON", common)
    monkeypatch.setattr(lm_scoring, "PART_TOKENS", 300)  # several parts
    tokens = [[*WORD.findall(low(t)), "</s>"] for t in TEXTS]
    train = [t for k, t in enumerate(tokens) if zlib.crc32(str(k).encode()) % 7 != 2]
    seen = collections.Counter(w for t in train for w in t)
    followers = collections.defaultdict(collections.Counter)
    for t in train:
        for a, b, c in zip(["</s>", "</s>", *t], ["</s>", *t], t):
            followers[a, b][c] += 1
            followers[b,][c] += 1

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram[0]] + 1) / (seen.total() + len(seen) + 1)
        follow = followers.get(gram[:-1])
        less = chance(gram[1:])
        return (max(follow.get(gram[-1], 0) - 0.5, 0) + 0.5 * len(follow) * less) / follow.total() if follow else less

    ids = [k for k in range(len(TEXTS)) if zlib.crc32(str(k).encode()) % 7 != 2]
    for r in lm_scoring.scored_texts(docs, docs.where(docs.doc_id.isin(ids))).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), seen.total())
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        score = sum(math.log10(chance(g)) for g in zip(["</s>", "</s>", *own], ["</s>", *own], own))
        assert abs(r.score - score) <= 0.0005 * len(own) and r.score <= 0  # shares are rounded
    assert lm_scoring.scored_texts(empty, docs).count() == 0


def test_language_of_held_out_texts(spark, docs):
    words = {"en": "the house with white window was there", "fr": "cette maison était très belle avec une fenêtre"}
    rows = [(k, " ".join(text.split()[(k + j) % 7] for j in range(12)), lang, "s", None)
            for lang, text in words.items() for k in range(60)]
    model = language_id.train_filter(spark.createDataFrame(rows, SCHEMA))
    held_out = spark.createDataFrame([(1, "white house there", "x"), (2, "MAISON BELLE", "x"), (3, None, "x"), (4, "12 !", "x")],
                                     "doc_id bigint, text string, score string")
    assert {r.doc_id: r.lang_pred for r in language_id.with_language(held_out, model).collect()} == {1: "en", 2: "fr", 3: "und", 4: "und"}
    nothing = language_id.train_filter(docs.limit(0))
    assert {r.lang_pred for r in language_id.with_language(docs, nothing).collect()} == {"und"}


