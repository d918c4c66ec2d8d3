"""Fingerprints and their groups against plain loops over all pairs."""

import random
import re

import numpy as np
import xxhash

from chunkhaus.llm.bk_forest import BKForest
from chunkhaus.llm.simhash_dedup import block_masks, group_near_copies, simhash

from .samples import documents, odd_texts, text_by_id


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for k in prints:
                if group[k] < group[i] and (prints[i] ^ prints[k]).bit_count() <= radius:
                    group[i], changed = group[k], True
    return group


def test_groups_equal_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    base = [rng.choice(["ox", "elk", "cat", "bee", "owl"]) + str(rng.randint(0, 99)) for _ in range(400)]
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 9)]
    docs = documents(spark, odd_texts() + near)
    prints = {i: plain_fingerprint(text) for i, text in text_by_id(docs).items()}
    rows = group_near_copies(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints, 3)


def test_long_texts_are_hashed_whole():
    text = " ".join(f"w{i * i % 977}" for i in range(70_000))
    assert simhash(text.encode()) == plain_fingerprint(text)


def test_trees_find_every_pair_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(30)]))
    tree = rng.integers(0, 3, len(prints))
    query, node = BKForest(tree, prints).pairs(np.arange(len(prints)), 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    near &= (tree[:, None] == tree[None]) & ~np.eye(len(prints), dtype=bool)
    assert set(zip(query.tolist(), node.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_masks_cover_every_choice_of_differing_bits():
    rng = random.Random(4)
    for count in (10, 10**8, 10**11, 10**15):
        masks = block_masks(count, 3)
        for _ in range(2000):
            flipped = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(not flipped & mask for mask in masks)


def test_an_empty_table(spark):
    assert group_near_copies(documents(spark).limit(0)).count() == 0
