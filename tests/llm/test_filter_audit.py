"""The filter audit against running every order of filters over the rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from nordpulse.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good int, E string"


def fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return ({"A"} if len(words) < 100 else set()) | ({"B"} if 100 * len(set(words)) < 80 * len(words) else set()) | (
        {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()) | (
        {"D"} if re.search(r"[#$%&*|]", text) else set())


def by_running(rows, quality, toxic):
    failing = {}
    for doc_id, text, lang, *_ in rows:
        earlier = any((other or "") == (text or "") and i < doc_id for i, other, *_ in rows)
        failing[doc_id] = (lang or "", fails(text or "") | ({"E"} if earlier else set()))
    result, shapley = {}, Counter()
    for part in {p for p, _ in failing.values()}:
        for order in permutations("ABCDE"):
            left = {i: f for i, (p, f) in failing.items() if p == part}
            everything = dict(left)
            for step, name in enumerate(order, 1):
                out = {i for i, f in left.items() if name in f}
                left = {i: f for i, f in left.items() if i not in out}
                shapley[part, name] += len(out)
                result[part, "".join(order), step] = [
                    len(left), len(out), sum(name in f for i, f in everything.items()) - len(out),
                    sum(f == {name} for f in everything.values()),
                    sum(quality.get(i) == 1 for i in out), sum(toxic.get(i) == 1 for i in out)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "A", "# one", "same text", "w x\x0by\x1cz", "x " * 50_000]
    texts += [" ".join(rng.choices([f"{'W' * rng.randrange(2)}w{i}" for i in range(400)], k=rng.choice([20, 99, 100, 150, 400]))
                       + ["$"] * rng.randrange(2)) for _ in range(40)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), 7, "extra") for i in rng.sample(range(1000), 150)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows[::2]] + [(None, 1, 1), (5000, 1, 1)]
    judged = filter_audit.judged_documents(spark.createDataFrame(rows, DOCS),
                                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = filter_audit.filter_interactions(judged).collect()
    want = by_running(rows, {i: q for i, q, _ in labels}, {i: t for i, _, t in labels})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want
    assert len(got) == len(want) == 3 * 600


def test_rows_with_equal_or_missing_ids(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en"), (None, "b", "en")]
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    judged = filter_audit.judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert sorted((r.E, r.good, r.toxic) for r in judged.collect()) == [
        (False, False, False), (False, True, True), (False, True, True), (True, False, False), (True, False, False)]


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.judged_documents(empty, labels)).count() == 0


def test_contractions_take_pass_fail_or_all():
    tensor = np.arange(8).reshape(1, 2, 2, 2)
    takes = np.array([[filter_audit.PASS, filter_audit.FAIL, filter_audit.ALL]])
    assert filter_audit.contract(tensor, takes).tolist() == [[2 + 3]]
