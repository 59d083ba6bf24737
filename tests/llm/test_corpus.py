"""Decontamination, toxicity, sharding, URL rules, boilerplate, token files and mixing."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nordpulse.llm import decontamination, mixing, sharding, token_records, toxicity, url_rules
from nordpulse.llm.boilerplate import page_text, without_boilerplate

TEXTS = "doc_id long, text string"


def test_benchmark_items_are_found_with_other_values(spark):
    item = ("A train leaves the station with 120 people and travels 45 km until it meets Anna who rides with 120 "
            "others back to the same old town.")
    other = item.replace("120", "77").replace("45 km", "9 miles").replace("Anna", "Boris")
    uneven = item.replace("120 people", "77 people")
    docs = [(1, f"Some words before. {item} And after."), (2, f"Now {other}"), (3, uneven), (4, None), (5, ""),
            (6, "A train leaves the station with 3 people."), (7, item.upper().replace("ANNA", "Anna"))]
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.benchmark_matches(
        spark.createDataFrame(docs, TEXTS),
        spark.createDataFrame([(9, item), (9, item), (8, None), (7, "too short to tell")], "item_id long, text string")).collect()}
    assert got[1, 9] is False and got[2, 9] is True and got[3, 9] is True
    assert not {d for d, _ in got} & {4, 5, 6}


def test_changed_numbers_may_become_equal_or_different(spark):
    item = "If you buy {} pens and {} books in the shop then how many things do you have"
    docs = [(1, item.format(4, 4)), (2, item.format(3, 5)), (3, item.format(3, 4))]
    items = [(1, item.format(3, 5)), (2, item.format(5, 5))]
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.benchmark_matches(
        spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(d, i): (d, i) != (2, 1) for d in (1, 2, 3) for i in (1, 2)}


def test_short_benchmark_items_are_found_anywhere(spark):
    items = ["What is the capital of France?", "Add 17 and 25", "one fish two fish red fish blue fish old fish",
             "Anna 12 Boris 15 Carla 18 Dora 21 Emil 24 Fritz 27"]
    # The third item may lose its last word and still counts.
    copies = [items[0], items[1], items[2].removesuffix(" fish"), items[3]]
    docs = [(10 * i + n, "so " * n + copy + " and so on") for i, copy in enumerate(copies) for n in range(4)]
    docs += [(90, "Add 18 and 25"), (91, "Gerd 1 Hans 2 Ida 3 Jan 4 Karl 5 Lena 6"), (92, "What is the capital of Spain?")]
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(
        spark.createDataFrame(docs, TEXTS),
        spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}
    assert got == {(10 * i + n, i) for i in range(4) for n in range(4)} | {(92, 0)}


def test_no_benchmark_gives_no_matches(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], TEXTS)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_matches(docs, empty).count() == 0


def test_nearest_examples_equal_brute_force():
    rng = random.Random(3)
    index = toxicity.ExampleIndex({str(i): i for i in range(30)}, np.linspace(1, 5, 30), 0.2)
    examples = [(i, i % 2, Counter(rng.choices(range(30), k=rng.randrange(6)))) for i in range(900)]
    index.fill(examples)
    vectors = {i: dict(zip(*map(np.ndarray.tolist, index.vector(c)))) for i, _, c in examples if c}
    for _ in range(50):
        terms, weights = index.vector(Counter(rng.choices(range(30), k=4)))
        query = dict(zip(terms.tolist(), weights.tolist()))
        exact = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors.values()), reverse=True)
        places, cosines = index.nearest(terms, weights)
        assert np.allclose(cosines, exact[:len(cosines)])
        assert len(places) == min(toxicity.NEIGHBOURS, sum(c > 0 for c in exact))


def test_blocks_that_cannot_hold_neighbours_are_skipped(monkeypatch):
    index = toxicity.ExampleIndex({str(i): i for i in range(30)}, np.ones(30), 0.2)
    index.fill([(i, 0, {0: 1, 1 + i // 600: 1}) for i in range(3000)])
    read, best = [], index._best
    monkeypatch.setattr(index, "_best", lambda present, blocks, k: (
        read.append(blocks.mean()) or best(present, blocks, k)))
    index.nearest(*index.vector({0: 1, 2: 1}))
    assert max(read) < 0.5


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(4)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["nastyword"] * (i % 5 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], TEXTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (401, None)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert scores[900] == scores[901] < 0.5
    assert {r.score for r in toxicity.toxicity_scores(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_rare_insults_count_among_many_examples(spark):
    # Made-up insults: one in most toxic texts, one in six of them.
    rows = [(i, "some plain words " + ("" if i % 10 else "rareinsult" if i < 60 else "nastyword")) for i in range(6000)]
    docs = spark.createDataFrame(rows + [(9000, "some other rareinsult"), (9001, "some other words")], TEXTS)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(6000)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit(docs, labels)).collect()}
    assert scores[9000] >= 0.5 > scores[9001]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(400) if i % 7 else None) for i in range(1500)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, TEXTS), 5).collect()
    texts, shards, slots, loads = dict(rows), defaultdict(set), defaultdict(list), Counter()
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text.encode()))
        shards[text].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert len(got) == 1500 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values()) / 5
    assert sharding.balanced_shards(spark.createDataFrame([], TEXTS), 5).count() == 0


def test_site_rules_and_mined_rules(spark):
    urls = {1: "https://WWW.example.com/en/1", 2: "http://a.example.com/en/2?x", 3: "https://b.net/es/#t", 4: None,
            5: "no scheme", 6: "https://example.com", 7: "http://notexample.com/en/", 8: "http://c.org/x://y.com/en/"}
    pages = [*urls.items()] + [(i, f"http://{'bets' if i % 4 == 0 else 'news'}.site.org/p/{i}") for i in range(100, 300)]
    labels = [(i, int(i % 4 != 0)) for i in range(100, 260)] + [(5, None)]
    got = {r.page_id: r for r in url_rules.judged_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert {i: (got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in urls} == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("a.example.com", "/en/2", "example.com/en/", "block"), 3: ("b.net", "/es/", "net/es/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("example.com", "", None, "allow"),
        7: ("notexample.com", "/en/", "com/", "allow"), 8: ("c.org", "/x://y.com/en/", None, "allow")}
    assert all((got[i].verdict == "block") == (i % 4 == 0) for i in range(100, 300))


def test_few_bad_pages_make_a_rule_among_many_labels(spark):
    long_path = "/".join(f"part{i}" for i in range(40))
    pages = spark.range(20_000).selectExpr("id as page_id", f"""case when id < 25 then 'http://bets.org/{long_path}'
        else concat('http://news', id % 7, '.org/a/', id) end as url""")
    labels = spark.range(20_000).selectExpr("id as doc_id", "int(id >= 25 and id % 10 > 0) as quality")
    blocked = url_rules.judged_urls(pages, labels).where("verdict = 'block'").select("page_id").collect()
    assert sorted(r.page_id for r in blocked) == list(range(25))


def test_boilerplate_lines_go_per_site(spark):
    rows = [(i, "a" if i < 20 else None, f"menu\nown {i}\n\n menu " if i % 2 else f"own {i}\nrare") for i in range(30)]
    rows.append((99, "b", "menu\nx"))
    rows.append((98, "a", None))
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(
        rows, "doc_id long, source string, text string"), "doc_id", "source").collect()}
    assert got[1].text == "own 1\n" and (got[1].n_lines, got[1].n_dropped) == (4, 2)
    assert got[99].text == "menu\nx" and got[98].text is None and len(got) == len(rows)


def test_long_lines_go_from_few_pages_but_copies_of_a_page_stay(spark):
    rows = [(i, "a", f"own {i}" + "\nAll rights are reserved." * (i % 100 == 0) + "\nYes." * (i % 50 == 0))
            for i in range(400)]
    rows += [(1000 + i, "a", "This page has many copies.\nNone of them is emptied.") for i in range(50)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(
        rows, "doc_id long, source string, text string"), "doc_id", "source").collect()}
    assert got == {i: text.replace("\nAll rights are reserved.", "") for i, _, text in rows}


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't STOP now...  ok?\n\tTabs, été 12.5!!", "<|endoftext|> <|ENDOFTEXT|> İstanbul ΣΑΣ", "a " * 40_000,
             "\x1c odd\u00a0space\u2003 e\u0301 ,\u0301", "same", "same"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    folder = f"{tmp_path}/tokens"
    token_records.write_token_files(spark.createDataFrame(rows, TEXTS + ", record string"), folder, path)
    index = token_records.index_token_files(spark, folder, path).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in index] == list(range(len(texts)))
    for row, text in zip(index, texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            payload, _ = token_records.record_at(file.read(row.length), 0)
        assert np.frombuffer(payload, "<u2", offset=8).tolist() == ids.tolist()


def test_new_words_are_encoded_together_and_words_in_use_remembered(monkeypatch):
    monkeypatch.setattr(token_records, "CACHED_WORDS", 500)
    encoder = token_records.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, encoded = encoder.tokenizer, []

    class Noting:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Noting()
    many = " ".join(f"word{n}" for n in range(900))
    # The control characters are put there for the test.
    for texts, calls in (([many, "word1 Word2"], 1), (["word1 word2", ""], 2), (["word2\nword1"], 2),
                         (["a\x01b \x01 c", "word1 d"], 7)):
        ids = encoder.encode(pa.array(texts))
        assert [np.frombuffer(i, "<u2").tolist() for i in ids] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert len(encoded) == calls


def test_damaged_records_are_noticed():
    record = bytearray(token_records.frame(b"12345678abcd"))
    for at in (0, 5, 12, len(record) - 2):
        # Deliberately corrupted for the test.
        damaged = bytes(record[:at]) + bytes([record[at] ^ 1]) + bytes(record[at + 1:])
        with pytest.raises(ValueError):
            token_records.record_at(damaged, 0)


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    sources = ["a"] * 600 + ["b"] * 60 + ["c"] * 20 + [None] * 200
    rows = [(i, "w " * rng.randrange(200), s) for i, s in enumerate(sources)] + [(5000, None, "a"), (5001, "", "d")]
    docs = spark.createDataFrame(rows, TEXTS + ", source string")
    mixed, sizes, targets = mixing.mix(docs)
    size = {i: len((t or "").split()) for i, t, _ in rows}
    assert {r.doc_id: r.size for r in sizes.collect()} == size
    total, by_source = sum(size.values()), Counter()
    for i, _, s in rows:
        by_source[s] += size[i]
    wanted = {r.source: r.target for r in targets.collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    low, high = 0.0, 10.0 * total
    for _ in range(200):
        level = (low + high) / 2
        enough = sum(min(3 * by_source[s], weight[s] * level) for s in weight) >= total
        low, high = (low, level) if enough else (level, high)
    assert all(abs(wanted[s] - min(3 * by_source[s], weight[s] * high)) < 1e-3 * total for s in weight)
    taken, per_source = Counter(), Counter()
    for r in mixed.collect():
        taken[r.doc_id] += r.n_words
    for i, _, s in rows:
        per_source[s] += taken[i]
        assert taken[i] <= 3 * size[i]
    assert all(abs(per_source[s] - wanted[s]) <= 0.01 * total for s in weight)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_tiny_sources_reach_their_targets_beside_a_huge_one(spark):
    # Sizes alone: 5 billion words, nearly all of them in one source.
    sizes = {"a": 5_000_000_000, "b": 500, "c": 1500, "d": 3000, "e": 20_000, "f": 40, None: 700}
    targets = mixing.source_targets(spark.createDataFrame([*sizes.items()], "source string, size long")).persist()
    taken = {r.source_no: r.n for r in mixing.schedule(targets).groupBy("source_no").agg(
        mixing.F.count("*").alias("n")).collect()}
    for row in targets.collect():
        assert abs(taken[row.source_no] * row.block_words - row.target) <= 0.05 * row.target, row


def test_a_tiny_source_is_mixed_whole(spark):
    words = "w " * 50_000
    docs = spark.createDataFrame([(i, words, "big") for i in range(40)] + [(100 + i, "a b c", "tiny") for i in range(30)],
                                 TEXTS + ", source string")
    mixed, _, _ = mixing.mix(docs)
    taken = {r.tiny: r.n for r in mixed.groupBy((mixing.F.col("doc_id") >= 100).alias("tiny")).agg(
        mixing.F.sum("n_words").alias("n")).collect()}
    assert abs(taken[True] - 270) <= 14 and abs(taken[False] - 2_000_000) <= 20_000


def test_long_texts_with_many_copies_of_an_item_take_linear_time(spark):
    item = "If you buy 3 pens and 5 books in the shop then how many things do you have"
    docs = spark.createDataFrame([(1, f"{item}. " * 16_000), (2, "no item here " * 50_000)], TEXTS)
    begin = time.monotonic()
    got = decontamination.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in got] == [(1, 7, False)]
    assert time.monotonic() - begin < 60


def test_many_tokens_of_bad_pages_make_no_combinations(spark):
    rng = random.Random(7)
    bad = [(i, "http://x.org/" + "/".join(f"part{j}" for j in range(40) if rng.random() < 0.9)) for i in range(1000)]
    good = [(i, f"http://x.org/{'part3' if i % 2 else 'news'}/{i}") for i in range(2000, 4000)]
    labels = spark.createDataFrame([(i, int(i >= 2000)) for i, _ in bad + good], "doc_id long, quality int")
    pages = spark.createDataFrame(bad + good, "page_id long, url string")
    blocked = {r.page_id for r in url_rules.judged_urls(pages, labels).where("verdict = 'block'").collect()}
    assert blocked == {i for i, _ in bad}


def test_boilerplate_equals_counting_by_hand(spark):
    rng = random.Random(11)
    lines = [f"common line {i}" for i in range(4)] + ["menu", "ok", " ", ""] + [f"own {i}" for i in range(400)]
    rows = [(i, rng.choice(["a", "b", None]), "\n".join(rng.choices(lines, weights=[9] * 8 + [1] * 400, k=rng.randrange(9))), 1)
            for i in range(300)] + [(900, "a", None, 1), (901, "c", "menu\n" * 30_000, 1)]
    texts = defaultdict(set)
    for _, site, text, _ in rows:
        texts[site].add(text)

    def drops(site, line):
        n = sum(line.strip() in {x.strip() for x in (t or "").split("\n")} for t in texts[site])
        least, share = (3, 0.001) if len(line.split()) >= 3 else (5, 0.1)
        return bool(line.strip()) and n >= least and n > share * len(texts[site] - {None})

    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not drops(s, x)) for i, s, t, _ in rows if i != 901}
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string, n_lines int")
    got = {r.doc_id: r.text for r in without_boilerplate(docs, "doc_id", "site").collect()}
    assert got.pop(901) == rows[-1][2] and got == want
    assert without_boilerplate(docs.limit(0), "doc_id", "site").count() == 0


def test_html_becomes_lines(spark):
    html = ("<html><head><title>T</title></head><body><!-- <p>no</p> --><ul><li>One</li><li><a href='/'>Two</a> &amp; more</li></ul>"
            "<script>var x = '</p>';</script><p>Three<br>four<b>teen</b></p>  <PRE>five</PRE></body></html>")
    rows = spark.createDataFrame([(html,), (None,), ("plain",)], "html string").select(page_text("html").alias("text")).collect()
    assert [r.text for r in rows] == ["One\nTwo &amp; more\nThree\nfourteen\nfive", None, "plain"]
