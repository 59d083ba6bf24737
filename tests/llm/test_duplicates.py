"""Near and exact duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from nordpulse.llm import near_dedup
from nordpulse.llm.components import connected_components
from nordpulse.llm.exact_dedup import DigestIndex, exact_duplicate_groups, text_digests, update_index
from nordpulse.llm.near_dedup import near_duplicate_groups

DOCS = "doc_id long, text string, node long, digest string"


def _corpus() -> list[tuple[int, str | None]]:
    """Families of edited copies, repeated rows, short, empty and null texts."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three", "É É É É É É", "é é é é é é"]
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts.append(" ".join(f"long{i}" for i in range(30_000)))
    return list(enumerate(texts, start=3))


def _shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, 0, None) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent).collect()}
    assert got == _expected(rows, percent)


def test_crowded_regions_are_cut_without_losing_links(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        copy = list(words)
        copy[rng.randrange(150)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 20)
    keys = [(i, near_dedup.signature(near_dedup.shingle_set(t))[:16]) for i, t in rows]
    import pandas as pd

    batch = pd.DataFrame([(0, b"same" * 2 + key[:8], i, 146) for i, key in keys],
                         columns=["tree", "key", "doc_id", "n_shingles"])
    regions = [m for part in near_dedup._regions(iter([batch[:50], batch[50:]])) for m in part["members"]]
    assert set().union(*regions) == set(range(120))
    assert max(map(len, regions)) <= 20 + near_dedup.HUBS
    assert set.intersection(*map(set, regions))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 6), (6, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 5: 5, 6: 5}


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = _corpus() + [(1000, "W1 É"), (1001, "w1 É"), (1002, "w1 é")]
    digest = lambda t: hashlib.sha256("".join(c.lower() if c.isascii() else c for c in t or "").encode()).hexdigest()
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(digest(t), []).append(i)
    got = {tuple(r) for r in exact_duplicate_groups(
        spark.createDataFrame([(i, t, 0, None) for i, t in rows], DOCS)).collect()}
    assert got == {(i, max(g), len(g), i == max(g), d) for d, g in groups.items() for i in g}


def test_index_takes_in_and_withdraws_texts(spark):
    docs = lambda rows: text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    index = update_index(docs([(1, "a"), (2, "A"), (3, "b")]))
    index = update_index(docs([(4, "c"), (5, "b")]), index, withdrawn=docs([(0, "a"), (9, "never seen")]))
    want = {hashlib.sha256(b"b").digest(): (5, 2), hashlib.sha256(b"c").digest(): (4, 1)}
    assert {bytes(r.digest): (r.keep_id, r.copies) for r in index.collect()} == want


def test_digest_index_behaves_like_a_dictionary():
    rng, index, known = random.Random(1), DigestIndex(buckets=2), {}
    for step in range(6000):
        key = hashlib.sha256(str(rng.randrange(2500)).encode()).digest()
        if rng.random() < 0.3:
            assert index.delete(key) == (known.pop(key, None) is not None)
        elif key not in known:
            known[key] = [step]
            index.insert(key, [step])
        assert index.get(key) == known.get(key)
    assert dict(index.items()) == known
