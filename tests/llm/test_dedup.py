import random

import numpy as np
import pytest

from shopfloor.llm import exact_dedup, simhash
from shopfloor.operators.components import connected_components


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.frombuffer(np.random.default_rng(1).bytes(32 * 5000), np.uint8).reshape(-1, 32)
    found = exact_dedup.PerfectHash.load(exact_dedup.PerfectHash.build(digests).dump())
    assert sorted(found.slots(digests)) == list(range(5000))


def test_largest_id_of_equal_texts_stays(make_docs):
    docs = make_docs([(1, "Same"), (2, "sAME"), (3, "ÄB"), (4, "äb"), (5, None), (6, "")])
    rows = {x.doc_id: (x.keep_id, x.group_size, x.kept) for x in exact_dedup.exact_copies(docs).collect()}
    assert rows == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True)}


def test_odd_rows_keep_one_of_each_text(odd_docs):
    found = exact_dedup.exact_copies(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sum(x.kept for x in found) == len({x.text_sha256 for x in found})
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({x.text_sha256 for x in found})


def test_tables_without_rows(no_docs):
    assert exact_dedup.exact_copies(no_docs).count() == 0
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def brute_groups(codes, k):
    """Smallest reachable position for each fingerprint, by comparing all pairs."""
    group = np.arange(len(codes))
    while True:
        near = [group[np.bitwise_count(codes ^ c) <= k].min() for c in codes]
        if np.array_equal(near, group):
            return near
        group = np.array(near)


@pytest.mark.parametrize("part_rows", [8, 4096])
def test_index_links_what_comparing_all_pairs_links(spark, part_rows):
    draw = random.Random(part_rows)
    centres = [draw.getrandbits(64) for _ in range(40)]
    codes = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in range(600)}
    codes = np.array(sorted(codes), np.uint64)
    signed = codes.view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 2, part_rows)
    root = {x.node: x.root for x in connected_components(links).collect()}
    found = [root.get(x, x) for x in signed]
    wanted = brute_groups(codes, 2)
    assert len({(a, b) for a, b in zip(found, wanted)}) == len(set(found)) == len(set(wanted))


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {x.root for x in connected_components(chain).collect()} == {0}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {x.component_id for x in found if x.fingerprint == "0" * 16} == {3}
    # two documents with id 6 have different texts, so they are two groups
    assert {x.component_id for x in found} == {1, 3, 5, 6, 7}
    assert simhash.drop_near_duplicates(odd_docs).count() == 6
