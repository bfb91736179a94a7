"""Masks that cover every close pair, and groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components


def roots(links, nodes):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    return {node: find(node) for node in nodes}


def brute_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_masks_cover_all_triples():
    masks = simhash.covering_masks(list(range(64)), 3)
    assert len(masks) == 15
    for places in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << p for p in places) for mask in masks)


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_links_connect_what_close_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    values = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))}
    for seed in list(values)[:8]:  # dense clusters and chains around some values
        for _ in range(25):
            seed ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(seed)
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    expected = roots([(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & simhash.ALL_BITS).bit_count() <= 3], signed)
    links = [tuple(row) for row in simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()]
    assert all(((a ^ b) & simhash.ALL_BITS).bit_count() <= 3 for a, b in links)
    assert roots(links, signed) == expected


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, 7)]
    nodes = {node for link in links for node in link if link[0] != link[1]}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [link for link in links if link[0] != link[1]]
    assert {row.node: row.root for row in found} == roots(links, nodes)
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    prints = {row.doc_id: brute_fingerprint(row.text) for row in docs.collect()}
    groups = roots([(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3], prints)
    found = simhash.run_near_duplicates(spark, small).collect()
    assert {row.doc_id: (int(row.fingerprint, 16), row.component_id) for row in found} == {i: (prints[i], groups[i]) for i in prints}


def test_repeated_ids_in_several_groups(spark):
    mill, ship, bees = "the mill grinds flour by the river", "a ship sails north with salt and wool", "bees gather in the old orchard at noon"
    docs = spark.createDataFrame([(1, mill), (1, ship), (1, ship), (2, mill), (3, bees), (4, bees), (4, "x y z"), (5, ship)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept)) == [(1, ship), (1, mill), (3, bees), (4, "x y z")]


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    group = {row.doc_id: row.component_id for row in found}
    assert group[0] == group[1] == group[2] == 0 and group[3] == group[4] == group[None] == 3
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert ids.count(0) == ids.count(3) == ids.count(None) == 1 and not {1, 2, 4} & set(ids)
    assert simhash.near_duplicates(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0
