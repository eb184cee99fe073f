"""Operators on whole texts against plain Python, with null, empty, repeated and long rows."""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

import corpus_pipeline
from fanmart.llm import (decontamination, language_id, main_text, near_duplicates, packing, personal_data, quality_rules,
                         quoted_replies, token_counts, url_filter)
from fanmart.session import fresh_dir
from pyspark.sql import functions as F

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def words(n, seed, stock=400):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(stock)}" for _ in range(n))


def texts_table(spark, texts):
    """Rows with a repeated row and a column named like an operator's own."""
    rows = [(i, text, "en", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, n_words int")


@needs_tokenizers
def test_token_counts_equal_the_library(spark, monkeypatch):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rnd = random.Random(1)
    texts = [None, "", " ", "a ", "  b  c", "▁a▁", "</s>", "中文" * 50, words(3000, 1)]
    texts += ["".join(rnd.choice(" ab\n▁.é<>s/") for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    counter = token_counts.PieceCounter(model)
    expected = [len(ids) for ids in counter.model.encode([t or "" for t in texts], num_threads=1)]
    got = token_counts.with_token_counts(texts_table(spark, texts), model).collect()
    assert {r.doc_id: r.n_tokens for r in got} == dict(enumerate(expected)) and len(got) == len(texts) + 1
    monkeypatch.setattr(token_counts, "LONG_PART", 7)
    assert counter.counts([t or "" for t in texts]) == expected


def test_languages_are_learned_and_rejected(spark):
    rnd = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ein", "ber"]}
    make = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(40))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 !?", "bb"), (903, "x" * 600_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 4 <> 0"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predicted_language("text", model).alias("p")).collect()}
    assert all(got[i].language == lang for i, _, lang in rows)
    assert [got[i].language for i in (900, 901, 902)] == ["und"] * 3 and got[903].language in sounds
    assert language_id.fit(docs.where("lang = 'none'")) is None


def test_every_labelled_language_is_learned(spark):
    # 80 languages of three letters each; the last has a single row
    make = lambda lang, seed: " ".join("".join(random.Random(seed + at).choices([chr(0x4E00 + 3 * lang + i) for i in range(3)], k=5))
                                       for at in range(20))
    rows = [(100 * lang + i, make(lang, i), f"l{lang:02}") for lang in range(80) for i in range(1 if lang == 79 else 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert len(model.languages) == 80
    got = docs.select("lang", language_id.predicted_language("text", model).alias("p")).collect()
    assert sum(r.lang == r.p.language for r in got) > 0.95 * len(rows)


def test_wildcards_match_like_a_regular_expression():
    rnd = random.Random(3)
    patterns = ["".join(rnd.choice("ab?*") for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rnd.choice("abc") for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    rules = [re.compile("".join({"*": ".*", "?": "."}.get(c, c) for c in p)) for p in patterns]
    assert (url_filter.WildcardSet(patterns).matches(texts) == [[bool(r.fullmatch(t)) for r in rules] for t in texts]).all()


def test_longest_host_rule_decides(spark):
    expected = {"http://A.example.net/en/1": ("example.net/en/", "allow"), "http://example.net/EN/1": ("net/", "block"),
                "http://x.net": (None, "allow"), "https://myexample.com/de/": (None, "allow"),
                "https://example.com/de/?a": ("example.com/de/", "block"), "http://o.org/x.net/fr/": (None, "allow"),
                "http://my.casino.org/en": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in expected], "url string, verdict string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()} == expected


@pytest.mark.parametrize(("html", "expected"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<nav><a href=x>menu</a></nav>", ""),
    ("<body><nav>m</nav><article><h1>T</h1><p>one <b>two\n <br><p>three</article><footer>f", "T\none two\nthree"),
    ('<div><h1>T</h1><p>first text</p><p>second text</p></div><div class="ad">buy</div>', "T\nfirst text\nsecond text"),
    ('<main><p>text</p><form>f</form><script>"</p>"</script><div id="comments"><p>nice long comment</div></main>', "text"),
    ("<section><p>aaa bbb</p><p>ccc ddd</p></section><section><p>eee fff</p></section>", "aaa bbb\nccc ddd\neee fff"),
    ('<article id="on-comments"><p>first</p><section id="search-algorithms"><h2 id="social-policy"><a href="#s">S</a></h2>'
     '<p>second</p></section><div class="share">s</div><ul class="related-posts"><li><a href="x">more</a></ul></article>',
     "first\nS\nsecond"),
    ("<article><p>aaa bbb</p><p>ccc ddd</p></article><article><p>eee fff</p></article>", "aaa bbb\nccc ddd\neee fff"),
    ("<main><div><p>a long first paragraph</p><p>a long second paragraph</p></div><ul><li><a href=x>more</a></ul></main>",
     "a long first paragraph\na long second paragraph"),
    ("<article>so <a href=x>it</a> is<p>short</p><div><p>a long first paragraph</p><p>a long second paragraph</p></div>"
     "<ul><li><a href=x>more</a></ul></article>", "so it is\nshort\na long first paragraph\na long second paragraph"),
])
def test_main_text(html, expected):
    assert main_text.main_text(html) == expected


@pytest.mark.parametrize("html", [
    '<a "' * 20_000, """<a "'>""" * 14_000, "<div>" * 10_000 + "x", "<div>" * 10_000 + "</section>" * 10_000, "<p" * 40_000,
    "<!--" * 20_000, "<article>" * 5_000 + "<b id='" * 5_000])
def test_broken_pages_take_time_in_proportion_to_their_length(html):
    began = time.process_time()
    main_text.main_text(html)
    assert time.process_time() - began < 1


def test_quotes_hide_the_end_of_a_tag_unless_they_stay_open():
    assert main_text.main_text('<p title="a > b">one</p><p title="x>two</p><p>three</p>') == "one\ntwo\nthree"
    assert main_text.main_text("<p>a < b</p><p>c <!-- d") == "a < b\nc"


def test_reply_threads_follow_nested_quotes(spark):
    # made-up messages; the third quotes the first through the second
    rows = [("c", 0, "user", "Where is it?\nI looked."), ("c", 1, "user", "Another topic"),
            ("c", 2, "assistant", "> where  is it?\nIn the box."), ("c", 3, "user", ">> Where is it?\n> In the box.\nThanks"),
            ("d", 0, "user", "> Where is it?\nnot quoted here"), ("d", 1, "user", None), (None, 5, "user", "x"),
            ("e", 0, "user", "\n  if x:\n    go()\n>>> go()\n"), ("e", 1, "user", ">   if x:\n>\n> from a book\n  yes")]
    got = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in quoted_replies.reply_threads(
        spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), fresh_dir(spark, "t")).collect()}
    assert got == {("c", 0): (0, None, "Where is it?\nI looked."), ("c", 1): (1, None, "Another topic"),
                   ("c", 2): (0, 0, "In the box."), ("c", 3): (0, 2, "Thanks"),
                   ("d", 0): (0, None, "> Where is it?\nnot quoted here"), ("d", 1): (1, None, ""), (None, 5): (5, None, "x"),
                   ("e", 0): (0, None, "  if x:\n    go()\n>>> go()"), ("e", 1): (0, 0, "> from a book\n  yes")}


def test_strict_spans_equal_plain_matching(spark):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+"}
    valid = {"email": lambda v, d: True, "ip": lambda v, d: all(int(x) <= 255 for x in v.split(".")),
             "card": lambda v, d: 16 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 8 <= len(d) <= 15}
    rnd = random.Random(4)  # made-up numbers and addresses
    stock = ["1", "22", ".", "-", " ", "+", "(", "@", "a", "b_c", "é", "😀", "256", "4111 1111 1111 1111", "a@b.c", "1.2.3.4", "+1 555 12345"]
    texts = [None, "", "9" * 50_000] + ["".join(rnd.choices(stock, k=rnd.randint(1, 30))) for _ in range(800)]
    found = personal_data.with_personal_data(texts_table(spark, texts), None).withColumn(
        "clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()
    for row in found:
        expected = [(kind, m.start(), m.end()) for kind in personal_data.KINDS for m in re.finditer(patterns[kind], row.text or "")
                    if valid[kind](m[0], re.sub("[^0-9]", "", m[0]))]
        assert [tuple(s) for s in row.strict_spans] == expected
        assert (row.clean == row.text) == (not expected)


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    items = [(i, words(30, 100 + i)) for i in range(5)] + [(8, None), (9, "too short")]
    changed = items[2][1].split()
    changed[3] = changed[11] = changed[19] = changed[27] = "other"
    texts = [None, "", words(200, 7), f"{words(50, 8)} {items[1][1].upper()}! {words(20, 9)}", " ".join(changed), "too short"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = texts_table(spark, texts)
    assert {r.doc_id: r.item_id for r in decontamination.contaminated(docs, benchmark).collect()} == {3: 1, 4: 2, 5: 9}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 2] and kept.columns == docs.columns
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", range(8, 20))
def test_no_fifth_of_its_words_hides_an_item(size):
    item = [f"w{at}" for at in range(size)]
    seeds = set(decontamination.text_seeds(" ".join(item))[1].tolist())
    masks = decontamination.item_masks(size)
    for changed in combinations(range(size), size // 5):
        text = " ".join("other" if at in changed else word for at, word in enumerate(item))
        assert not seeds.isdisjoint(decontamination.text_seeds(text, masks)[1].tolist())


def test_benchmark_items_without_spaces_and_short_ones_are_found(spark):
    rnd = random.Random(6)
    chinese, thai = ("".join(chr(rnd.randrange(*span)) for _ in range(40)) for span in ((0x4E00, 0x9000), (0x0E01, 0x0E2F)))
    items = [(1, f"{chinese[:20]}，{chinese[20:]}。"), (2, thai), (3, "Seven words are still not very many"), (4, words(30, 1))]
    texts = [f"{words(9, 2)}{chinese}{words(9, 3)}", f"x {thai}", "so seven words are still not very many!", "seven words are still not so many",
             f"{words(30, 1)} {chinese} {thai}", chinese[::-1]]
    found = decontamination.contaminated(texts_table(spark, texts[1:]), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_items) for r in found.collect()) == [(0, 1), (0, 1), (1, 1), (3, 3)]
    found = decontamination.contaminated(texts_table(spark, texts[:1]), spark.createDataFrame(items, "item_id long, text string"))
    assert [r.item_id for r in found.collect()] == [1, 1]


def test_quality_counts_and_certified_cutoffs(spark):
    texts = [None, "", " \n\t", "a b c a b c a b", "x | y\nx | y\n", words(60, 1)] + [words(80, i) for i in range(2, 150)]
    texts += [" ".join(f"{w}###" for w in words(80, i).split()) for i in range(150, 200)]
    docs = texts_table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 154)) for i in range(6, len(texts))], "doc_id long, quality int")
    measured = quality_rules.measure_quality(docs)
    rows = quality_rules.judge_quality(measured, quality_rules.choose_cutoffs(measured, labels)).collect()
    for r in rows:
        own = (r.text or "").split()
        grams = Counter(zip(own, own[1:], own[2:]))
        covered = {j for i in range(len(own) - 2) if grams[tuple(own[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
    assert {r.doc_id for r in rows if r.kept} == set(range(5, 154))
    kept = quality_rules.passing_documents(docs, labels, fresh_dir(spark, "quality"))
    assert {r.doc_id for r in kept.collect()} == set(range(5, 154)) and kept.schema == docs.schema
    assert quality_rules.choose_cutoffs(measured, labels.where("doc_id < 30")) == {}  # too few to be certain
    assert quality_rules.chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_every_label_counts_for_the_cutoffs(spark):
    # a language with 0.2% of the labels: 120 good documents, and 80 bad ones that shout
    measured = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 500 == 0, "rare").otherwise("common").alias("lang"),
        F.when(F.col("id") < 60_000, 0.1).otherwise(9.0).alias("worst_fault"))
    labels = measured.select("doc_id", (F.col("worst_fault") < 1).cast("int").alias("quality"))
    assert quality_rules.choose_cutoffs(measured, labels) == {"common": 8.0, "rare": 8.0}
    assert quality_rules.chance_of_at_most(50_000_000, 1_000_000_000, 0.05) == pytest.approx(0.5, abs=0.001)
    assert quality_rules.chance_of_at_most(900_000_000, 1_000_000_000, 0.05) == pytest.approx(1, abs=0.001)


def test_super_minhash_estimates_similarity():
    base = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    equal = [np.mean(near_duplicates.super_minhash(base[s:s + 90]) == near_duplicates.super_minhash(base[s + 10:s + 100]))
             for s in range(0, 20_000, 500)]
    assert np.mean(equal) == pytest.approx(0.8, abs=0.02)


def test_sketches_count_the_slots_that_differ(spark):
    one, other = (np.random.default_rng(seed).integers(0, 6, 140).astype(np.uint64) for seed in (1, 2))
    rows = spark.createDataFrame([tuple(near_duplicates.sketch(s).tolist() for s in (one, other))], "a array<long>, b array<long>")
    assert rows.select(near_duplicates.sketch_differences(F.col("a"), F.col("b"))).first()[0] == (one != other).sum()


def test_odd_counts_never_hide_a_link(spark):
    rnd = np.random.default_rng(3)
    rows, linked = [], []
    for size in (1, 2, 9, 100, 147, 900, 6000):
        for changed in {0, 1, size // 10, size // 9, size // 8, size // 5, size}:
            one = rnd.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            other = np.concatenate([one[changed:], rnd.integers(0, 1 << 63, changed, dtype=np.uint64) * np.uint64(2)])
            about = [(len(own), [0] * 12, near_duplicates.odd_counts(own).tolist()) for own in (one, other)]
            rows.append(tuple(about))
            linked.append((100 * (size - changed) >= 80 * (size + changed), 100 <= size < 1000 and changed >= size // 5))
    kind = "struct<n_shingles: long, sketch: array<long>, odd: array<long>>"
    pairs = spark.createDataFrame(rows, f"a {kind}, b {kind}").coalesce(1)
    got = [r[0] for r in pairs.select(near_duplicates.may_be_linked(F.col("a"), F.col("b"), 80)).collect()]
    assert all(may for may, (is_linked, _) in zip(got, linked) if is_linked)
    assert not any(may for may, (_, is_far) in zip(got, linked) if is_far)


def test_near_duplicate_components_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", "one two", "ONE two", "one two three"]
    for seed in range(12):
        base = words(120, seed).split()
        for _ in range(rnd.randint(1, 8)):
            copy = list(base)
            for at in rnd.sample(range(120), rnd.randint(0, 4)):
                copy[at] = f"new{rnd.random()}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 4]) for i in range(max(len(own) - 3, min(len(own), 1)))})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicate_components(texts_table(spark, texts), fresh_dir(spark, "near")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group)) and len(got) == len(texts) + 1


def test_pipeline_keeps_one_row_of_each_near_duplicate_group(spark):
    base, other = words(400, 1, 10_000).split(), words(60, 2)
    # one changed word in 40: above 80% of the four-word shingles are shared, below 80% of the five-word ones
    changed = [f"new{at}" if at % 40 == 20 else word for at, word in enumerate(base)]
    alike = [f"new{at}" if at == 200 else word for at, word in enumerate(base)]
    rows = [(3, " ".join(base)), (3, " ".join(base)), (2, " ".join(changed)), (7, " ".join(alike)), (None, " ".join(base)),
            (None, other), (None, other), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], rows[5], rows[7], rows[9]])


@needs_tokenizers
def test_packing_is_a_round_trip(spark):
    texts = [None, ""] + [words(n, n) for n in (1, 5, 5, 40, 90, 300, 700)] + [words(12, i) for i in range(40)]
    docs = texts_table(spark, texts)
    pieces = packing.token_pieces(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), capacity=256)
    packed = packing.pack(pieces, fresh_dir(spark, "packing"), capacity=256)
    rows = packed.collect()
    tokenizer = packing.word_encoder(os.path.join(TOKENIZERS, "word_bpe_49k.json")).tokenizer
    for i, text in enumerate(texts[1:], 1):
        own = b"".join(r.token_ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(own, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    total = sum(ends.values())
    assert max(ends.values()) <= 256 and len(ends) <= -(-total // 256) + 1
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert {k: len(r.token_ids) // 4 for k, r in whole.items()} == dict(ends)


@needs_tokenizers
def test_western_words_with_punctuation_skip_the_whole_tokenizer():
    encoder = packing.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    tokenizer = encoder.tokenizer
    encoder.tokenizer = Mock(wraps=tokenizer)
    text = "Été, STRASSE straße?! the end... ÿ' 3rd don't <|endoftext|> İl."
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    encoded = [part for call in encoder.tokenizer.encode_batch_fast.call_args_list for part in call.args[0]]
    assert sorted(encoded) == ["3rd", "<|endoftext|>", "don't", "İl."]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_duplicates.near_duplicate_components(docs, fresh_dir(spark, "near")).count() == 0
    assert personal_data.with_personal_data(docs, personal_data.fit_span_model(docs)).count() == 0
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality_rules.passing_documents(docs, labels, fresh_dir(spark, "quality")).count() == 0
    assert docs.select(language_id.predicted_language("text", language_id.fit(docs))).count() == 0


def test_span_model_learns_from_every_document(spark):
    # numbers made up for the test; few among many texts without any
    few = spark.range(40).selectExpr("id AS doc_id", "CASE WHEN id % 2 = 0 THEN concat('call +49 170 1234', id + 100)"
                                      " ELSE concat('order 98765432', id) END AS text")
    many = few.union(spark.range(1000, 401_000).selectExpr("id", "'no number'"))
    alone, among = personal_data.fit_span_model(few), personal_data.fit_span_model(many)
    assert alone.thresholds and among.thresholds == alone.thresholds


def test_span_thresholds_count_every_document(spark):
    # numbers and address made up for the test; a single text holds the only email
    docs = spark.range(40).selectExpr("id AS doc_id", "CASE WHEN id = 7 THEN 'write to ann@example.org' WHEN id % 2 = 0"
                                      " THEN concat('call +49 170 1234', id + 100) ELSE concat('order 98765432', id) END AS text")
    assert "email" in personal_data.fit_span_model(docs).thresholds
