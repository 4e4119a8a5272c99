"""SimHash groups against brute force, on texts and fingerprints made up for these tests."""

import random
import re

import xxhash

from tessera.llm import fingerprints

SCHEMA = "doc_id bigint, text string, bits string, anchor string, component string"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks):
    """Smallest id reachable for each (id, fingerprint), by comparing all pairs again and again."""
    found = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if found[j] < found[i] and (a ^ b).bit_count() <= 2:
                    found[i], changed = found[j], True
    return found


def test_texts_group_as_by_brute_force(spark):
    long = " ".join(f"Wort{k}é" for k in range(3000))
    texts = [None, "", " \n\t", "A", "a", "É é\x0b x", "É é X", "one two", long, long.upper(), long + " more", long.replace("Wort7é", "other"),
             "again and " * 400, "x" * 5000, *(f"text number {k} of several" for k in range(20)), long]
    rows = spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], SCHEMA)
    marks = [(k, plain_fingerprint(t)) for k, t in enumerate(texts)]
    wanted = groups(marks)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(rows).collect()}
    assert found == {k: (f"{mark:016x}", wanted[k]) for k, mark in marks}
    assert fingerprints.fingerprint_groups(rows.limit(0)).count() == 0


def test_anchors_lose_no_pair(spark):
    rng = random.Random(3)
    marks = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for _ in range(3):  # each round adds marks that differ in one to three bits, at all positions
        marks |= {m ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)) for m in list(marks)}
    signed = {m - (1 << 64) if m >> 63 else m for m in marks}
    found = fingerprints.close_pairs(spark.createDataFrame([(m,) for m in signed], "bits bigint")).collect()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 100


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "same words here", None, None, None), (4, "same words here", None, None, None),
                                  (None, "quite another text", None, None, None)], SCHEMA)
    found = {(r.doc_id, r.component_id) for r in fingerprints.fingerprint_groups(rows).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
