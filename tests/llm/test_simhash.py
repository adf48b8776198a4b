import random
import re
from itertools import combinations

import numpy as np
import xxhash

from logsentry.llm import simhash


def fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest member reachable over all pairs at three or fewer differing bits."""
    label = {i: i for i in prints}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            a, b = sorted((top(a), top(b)))
            label[b] = a
    return {i: top(i) for i in prints}


def test_groups_equal_all_pairs(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(spark, sf001).collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    label = groups(prints)
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in texts}


def test_dense_fingerprints_link_as_all_pairs(spark):
    draw = random.Random(1)
    prints = {i: draw.getrandbits(64) for i in range(40)}
    for i in range(40, 700):  # chains and clusters a few bits apart
        prints[i] = prints[draw.randrange(i)]
        for bit in draw.sample(range(64), draw.randint(0, 5)):
            prints[i] ^= 1 << bit
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in prints.items()]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    by = {r["fingerprint"]: r["group"] for r in found.collect()}
    assert {i: by[p] for i, p in rows} == groups(prints)


def test_every_near_pair_passes_its_chain():
    draw = random.Random(4)
    apart = [sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(3000)]
    passed = set()
    for start in range(simhash.SEGMENTS):
        near, = simhash.near_in_chain(np.array(apart, np.uint64), start)
        passed |= set(near.tolist())
    assert passed == {i for i, x in enumerate(apart) if x.bit_count() <= 3}


def test_crowded_keys_lose_no_link(spark):
    draw = random.Random(2)
    prints = {i: draw.getrandbits(12) << 30 | draw.getrandbits(10) for i in range(400)}  # most keys are shared by all
    distinct = [(p,) for p in set(prints.values())]
    links = simhash.fingerprint_links(spark.createDataFrame(distinct, "fingerprint long"), crowded=50).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    linked = simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    component = {r["node"]: r["component"] for r in linked}
    label = groups(prints)
    assert len({component.get(p, p) for p in prints.values()}) == len(set(label.values()))
    assert len({(component.get(p, p), label[i]) for i, p in prints.items()}) == len(set(label.values()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text, 1), (3, text.upper(), 1), (3, text.upper(), 1), (9, None, 1), (8, " ", 1), (None, "other words here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "other words here"), (3, text.upper()), (8, " ")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
