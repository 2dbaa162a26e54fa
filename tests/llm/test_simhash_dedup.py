"""Fingerprints and groups against plain loops over words and all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from corpus import SCHEMA, odd_documents

from statpanel.llm.common import NULL_ID
from statpanel.llm.components import components
from statpanel.llm.simhash_dedup import bucket_links, keep_one_of_each_group, simhash_groups


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    parts = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def test_groups_against_all_pairs(spark):
    docs = odd_documents(spark)
    prints = {NULL_ID if r.doc_id is None else r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    group = plain_groups(prints)
    got = simhash_groups(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_key, r.fingerprint % 2 ** 64, r.component) for r in got} == \
        {(k, v, group[k]) for k, v in prints.items()}
    stay = keep_one_of_each_group(docs)
    assert stay.columns == docs.columns
    assert {NULL_ID if r.doc_id is None else r.doc_id for r in stay.collect()} == set(group.values())


def test_bit_planes_find_every_close_pair():
    rng = random.Random(3)
    prints, bucket = [], []
    for b in range(40):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 150])):
            flips = rng.sample(range(64), rng.randint(0, 5))
            prints.append(base ^ sum(1 << f for f in flips))
            bucket.append(b)
    left, right = bucket_links(np.array(bucket), np.array(prints, np.uint64), 2)
    assert all(bucket[a] == bucket[b] and (prints[a] ^ prints[b]).bit_count() <= 2 for a, b in zip(left, right))
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in zip(left.tolist(), right.tolist()):
        group[root(a)] = root(b)
    for i in range(len(prints)):
        for j in range(i):
            if bucket[i] == bucket[j] and (prints[i] ^ prints[j]).bit_count() <= 2:
                assert root(i) == root(j)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 80: 80, 90: 80}


def test_one_row_stays_of_repeats_and_copies_without_id(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(str(rng.getrandbits(20)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, c), (None, c), (None, c.replace(" ", "  ")), (None, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    stay = [(r.doc_id, " ".join(r.text.split())) for r in keep_one_of_each_group(docs).collect()]
    assert len(stay) == 4 and set(stay) == {(1, a), (1, b), (None, c), (None, d)}


def test_no_documents(spark):
    assert keep_one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0
