"""SimHash links and groups against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from fhirlake.llm import simhash
from fhirlake.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("held", [simhash.VALUES_HELD, 3000])
def test_links_of_close_fingerprints(monkeypatch, held):
    monkeypatch.setattr(simhash, "VALUES_HELD", held)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(6)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints for _ in range(6)]
    values, found = np.array(prints, np.uint64), set()
    for pairs in simhash.links_in_range(values, np.full(len(prints), 2), 64):
        assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in pairs)
        found |= {tuple(p) for p in pairs.tolist()}
    group = {i: i for i in range(len(prints))}
    for _ in range(50):
        for a, b in found:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(dict(enumerate(prints)))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PER_RANGE", 4)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Alpha", "beta", "GAMMA", "delta", "É", "eins\tzwei"], k=n)) for n in (0, 1, 2, 3, 4, 5, 40, 90, 300)]
    texts += [None, "", " \n", texts[6], texts[7] + " x", texts[8] + " one", texts[8] + " two", "\x00 a b c d", "w " * 5000]
    rows = [(i * 7, t, "clash") for i, t in enumerate(texts)] + [(7, texts[1], "clash")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, simhash string")).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    groups = plain_groups(prints)
    for r in got:
        assert (r.simhash % 2**64, r.component_id) == (prints[r.doc_id], groups[r.doc_id])


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    got = simhash.near_duplicate_documents(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_long_portions(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PORTION", 50)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text)


def test_components_of_a_chain_and_nothing(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
