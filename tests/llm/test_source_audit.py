"""The source audit against counting all terms at once."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from nordpulse.llm import source_audit

DOCS = "text string, lang string, source string, n int, term string"


def by_counting(rows, min_documents, top):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s in sources}
        everywhere = {t: sum(counts[lang, s][t] for s in sources) for t in kept}
        whole = {t: 1 + 10**9 * (everywhere[t] + 5) // (sum(everywhere.values()) + 5 * len(kept)) for t in kept}
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_counting_all_terms(spark, monkeypatch, small):
    if small:
        # Many tiles and pieces, and prefixes that share bits.
        for name, value in {"TILE_SOURCES": 2, "TILE_TERMS": 5, "FILTER_BITS": 8, "BITMAP_BITS": 8}.items():
            monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(6)
    words = ["The", "the", "été", "ÉTÉ", "a", "don't", "x1y", "prefix", "prefixed", "prefixes", "prefixing", "日本語" * 9,
             "long" * 30, "long" * 30 + "er", "same\0ness", "tail space", "_under_", "abcdef", "abcdefghijkl"]
    words += [f"common{chr(97 + i)}" * (1 + i % 3) for i in range(20)] + [f"rare{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(9)]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "de"]),
             rng.choice(["a", "b", "c", "é", "Z", None]), 1, "x") for _ in range(300)]
    rows += [(None, "en", "without text", 1, "x"), ("", None, "", 1, "x"), ("one text", None, "y", 1, "x"),
             ("alone", "xx", "z", 1, "x"), ("the " * 50_000, "en", "b", 1, "x")] + rows[:20]
    got = [tuple(r) for r in source_audit.source_divergence(spark.createDataFrame(rows, DOCS), 12, 60).collect()]
    want = by_counting(rows, 12, 60)
    assert set(got) == want and len(got) == len(want)
    assert {t for _, _, part, t, *_ in want if part == "term"} & {"long" * 30, "prefixes", "日本語" * 9}


def test_shares_are_exact_for_huge_counts(spark):
    count, total, n_terms = 8 * 10**17, 9 * 10**18, 10**6
    row = spark.range(1).select(source_audit._share(*[source_audit.F.lit(x) for x in (count, total, n_terms)])).first()
    assert row[0] == 1 + 10**9 * (count + 5) // (total + 5 * n_terms)


def test_no_documents_give_no_rows(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
