"""Near duplicates and benchmark overlaps against plain comparisons of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from netsift.llm import simhash
from netsift.llm.components import connected_components
from netsift.llm.decontamination import MIN_WORDS, find_overlaps
from netsift.llm.simhash import golay_keys, linked_prints, near_duplicates


def roots(links, nodes):
    """Smallest reachable node of each node, by relabelling until nothing changes."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_words_within_two_bits_share_a_golay_key():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 50_000)
    near = words ^ 1 << rng.integers(0, 23, 50_000) ^ 1 << rng.integers(0, 23, 50_000)
    shared = golay_keys(words)[:, :, None] == golay_keys(near)[:, None, :]
    assert shared.any(axis=(1, 2)).all()


def test_fingerprint_by_hand():
    texts = {None: [], "": [], "Ab cD": [b"ab cd"], "a b c d": [b"a b c", b"b c d"], "x x x x": [b"x x x"] * 2}
    for text, shingles in texts.items():
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 3) % (1 << 64) == bits


@pytest.mark.parametrize("paired", [64, 2])  # the second sends nearly all buckets the way of large ones
def test_links_join_all_close_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(paired)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for base in list(prints)[:15]:
        for _ in range(6):
            base ^= 1 << rng.randrange(63) ^ 1 << rng.randrange(63)
            prints.add(base)
    listed = sorted(prints)
    close = [(a, b) for a in listed for b in listed if a < b and (a ^ b).bit_count() <= 2]
    links = linked_prints(spark.createDataFrame([(x,) for x in listed], "print long"))
    found = {row.node: row.root for row in connected_components(links).collect()}
    expected = roots(close, listed)
    assert {x: found.get(x, x) for x in listed} == expected


def test_components_of_a_long_path(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    links = list(zip(nodes, nodes[1:40])) + list(zip(nodes[40:], nodes[41:])) + [(5000, 5000)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = {n: r for n, r in roots(links, {x for link in links for x in link}).items() if n != r}
    assert found == expected


def test_documents_get_the_smallest_id_of_their_group(spark):
    prose = " ".join(f"word{k}" for k in range(300))
    rows = [(9, prose), (4, prose.upper()), (7, prose), (3, None), (8, ""), (None, prose), (5, "something else here now"), (5, None)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs, 3).collect()
    groups = sorted((row.doc_id or -1, row.component_id) for row in found)
    assert groups == [(-1, 4), (3, 3), (4, 4), (5, 3), (5, 5), (7, 4), (8, 3), (9, 4)]
    assert {row.fingerprint for row in found if row.component_id == 3} == {"0" * 16}
    assert near_duplicates(docs.limit(0), 3).count() == 0


def test_short_items_are_found_wherever_words_changed(spark):
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(1, 13)}
    texts = []
    for n, item in items.items():
        for places in combinations(range(n), n // 5 if n < 11 else 2):  # as many as a fifth of the words
            texts.append((n, " ".join(["before", *("other" if k in places else x for k, x in enumerate(item)), "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    docs = spark.createDataFrame(texts, "doc_id int, text string").coalesce(1)
    found = find_overlaps(docs, benchmark).collect()
    assert len(found) == len(texts) and all(row.doc_id == row.item_id for row in found)


def test_benchmark_passages_are_found_despite_changed_words(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(n)] for n in (40, 25, 13, 4)]
    around = lambda item: " ".join([word() for _ in range(50)] + item + [word() for _ in range(50)])
    changed = items[0][:]
    changed[3] = changed[10] = changed[17] = "other"
    texts = [around(items[0]), around(changed), around(items[1][5:20]), ", ".join(items[2]).upper(), around(items[3]),
             around(items[3][:3]), around([]), around(items[1][:9]), None, "", around(items[0]) + " " + " ".join(items[1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(8, ""), (9, None)],
                                      "item_id int, text string")
    found = {k: [] for k in range(len(texts))}
    for row in find_overlaps(docs, benchmark).collect():
        found[row.doc_id].append(tuple(row[1:]))
    assert found[0] == [(0, 50, 0, 40, 40)]
    assert found[1] == [(0, 50, 0, 40, 37)]
    assert found[3] == [(2, 0, 0, 13, 13)]
    assert found[4] == [(3, 50, 0, 4, 4)]
    assert found[2][0][0] == 1 and found[2][0][4] == 15
    assert [len(found[k]) for k in (5, 6, 7, 8, 9)] == [0] * 5
    assert sorted(x[0] for x in found[10]) == [0, 1]
    assert find_overlaps(docs, benchmark.limit(0)).count() == find_overlaps(docs.limit(0), benchmark).count() == 0


def plain_overlap(text, item):
    """The best place of an item in a text, by laying it at every offset."""
    size, best = min(MIN_WORDS, len(item)), None
    for begin in range(-len(item), len(text)):
        inside = range(max(0, -begin), min(len(item), len(text) - begin))
        good = [k for k in inside if k + size <= inside.stop
                and sum(text[begin + j] == item[j] for j in range(k, k + size)) >= 0.8 * size]
        if good:
            stretch = range(good[0], good[-1] + size)
            equal = sum(text[begin + j] == item[j] for j in stretch)
            best = min(best or (0,), (-equal, begin + good[0], good[0], len(stretch)))
    return best and (*best[1:], -best[0])


def test_overlaps_equal_a_comparison_at_every_offset(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    phrase = rng.choices(words, k=20)  # made-up phrase that many items and texts share
    items = [rng.choices(words, k=rng.randint(5, 20)) + (phrase if k % 2 else []) + rng.choices(words, k=rng.randint(1, 20))
             for k in range(24)]
    texts = []
    for k in range(30):
        part = items[k % 24][rng.randint(0, 9):]
        for at in rng.sample(range(len(part)), len(part) // 13):  # at most one change in any 13 words or so
            part[at] = "other"
        texts.append(rng.choices(words, k=k % 7) + part + (phrase * 3 if k % 5 == 0 else []) + rng.choices(words, k=9))
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if laid := plain_overlap(text, item):
                expected.add((doc_id, item_id, *laid))
    join = lambda rows, names: spark.createDataFrame([(k, " ".join(row), 0) for k, row in enumerate(rows)], names)
    benchmark = join(items, "item_id int, text string, row int")
    found = [tuple(row) for row in find_overlaps(join(texts, "doc_id long, text string, words int"), benchmark).collect()]
    assert len(expected) > 150 and sorted(found) == sorted(expected)
    again = find_overlaps(join(texts * 2, "doc_id long, text string, seed int"), benchmark.union(benchmark)).collect()
    assert len(again) == 2 * len(expected)  # repeated items count once, repeated texts each
