"""Toxicity, source divergence and filter interactions against plain Python, and their jobs on whole tables."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanmart.llm import filter_interactions, jobs, source_divergence, toxicity
from fanmart.session import fresh_dir

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture
def sf01(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.1")


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_folding_undoes_disguises():
    # made-up spellings of one harmless word
    spellings = ["flannel", "FLANNEL", "f1anne1", "fl@nn3l", "flаnnеl", "ｆｌａｎｎｅｌ", "fIannel!!", "f|annel"]
    assert {toxicity.folded(s) for s in spellings} == {toxicity.folded("flannel")}
    assert toxicity.folded(None) == toxicity.folded(" \n") == "  " and toxicity.folded("no, never!") == " no never "


def test_toxic_words_stems_and_exceptions_are_learned(spark):
    # made-up words stand for insults: the word "grolk", every word on "zwinn", and "grolk soup", which is harmless
    rnd = random.Random(1)
    plain = lambda: [f"w{rnd.randrange(500):03}x" for _ in range(80)]

    def with_words(*phrases):
        own = plain()
        for phrase in phrases:
            own[rnd.randrange(80)] = phrase
        return " ".join(own)

    rows = [(with_words("grolk", "GR0LK"), 1) for _ in range(60)]
    rows += [(with_words(f"zwinn{rnd.choice('abcdefgh')}{rnd.randrange(99)}", "zwinnert"), 1) for _ in range(60)]
    rows += [(with_words("grolk soup"), 0) for _ in range(25)] + [(with_words(), 0) for _ in range(400)]
    rows += [(None, 0), ("", 1), ("x" * 300_000, None)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(rows.drop("toxic"), rows.drop("text").union(rows.drop("text").limit(3)))
    new = [with_words("grоlk!", "grolk"), with_words("zwinnxyz", "zwinnq"), with_words("grolk soup", "grolk soup"), with_words(),
           None, "", "long " * 200_000]
    scores = lexicon.scores(np.array(list(lexicon.densities(new))))
    assert (scores >= 0.3).tolist() == [True, True, False, False, False, False, False]
    nothing = toxicity.fit(rows.drop("toxic"), rows.where("toxic = 0"))
    assert spark.createDataFrame([("text",), (None,)], "text string").select(toxicity.toxicity("text", nothing)).distinct().count() == 1


def test_toxicity_job_finds_held_out_documents(spark, sf01):
    rows = jobs.document_toxicity(spark, sf01).join(read(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == kind] for kind in (1, 0))
    assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.02 * len(clean)


def divergences(rows, least_docs, top):
    """The audit, worked out source by source and term by term."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts, found_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= least_docs]
        whole = Counter()
        for s in own:
            whole.update({t: counts[lang, s][t] for t in kept})

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        share, typical = {s: shares(counts[lang, s]) for s in own}, shares(whole)
        for s in own:
            apart = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in own if o != s]
            marked = [(typical[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > typical[t]]
            for part, found in (("pair", sorted(apart)), ("term", sorted(marked)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(16, 8192), (2, 3)])
def test_source_divergence_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", blocks[0])
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", blocks[1])
    rnd = random.Random(2)
    stock = ["Ä", "ä", "the", "THE", "naïve", "x1y", "don't", "中文", "🙂", "a_b"] + [f"q{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rnd.choices(stock[rnd.randrange(12):], k=rnd.randrange(1, 30))), rnd.choice(["en", "de", None]),
             rnd.choice(["s1", "s2", "s3", "S", "é", None, ""])) for i in range(200)]
    rows += [(900, None, "en", "silent"), (901, "few words", "rare", "s1"), (902, "", "rare", "s2"), (903, "the " * 50_000, "de", "s1")]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("n", F.lit("mine"))
    got = source_divergence.divergence_audit(docs, fresh_dir(spark, "divergence"), least_docs=10, top=4)
    assert sorted(map(tuple, got.collect())) == divergences([(r[2], r[3], r[1]) for r in rows], 10, 4)
    assert source_divergence.divergence_audit(docs.limit(0), fresh_dir(spark, "divergence")).count() == 0


def test_source_divergence_job_equals_brute_force(spark, odd):
    rows = read(spark, odd, "documents").select("lang", "source", "text").collect()
    assert sorted(map(tuple, jobs.source_divergences(spark, odd).collect())) == divergences(rows, 30, 50)


def interactions(rows, labels):
    """All orders of the filters, applied one after the other to the documents of each part."""
    first, parts, out = {}, defaultdict(list), []
    good, toxic = ({r.doc_id for r in labels if r[label] == 1} for label in ("quality", "toxic"))
    for r in rows:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text), first[text] < r.doc_id)
        parts[r.lang or ""].append(({c for c, failed in zip("ABCDE", fails) if failed}, r.doc_id in good, r.doc_id in toxic))
    for part, docs in parts.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                redundant = sum(letter in d[0] for d in gone)
                left, gone = [d for d in left if letter not in d[0]], gone + removed
                total[letter] += len(removed)
                steps.append((letter, part, "".join(order), step, len(left), len(removed), redundant,
                              sum(d[0] == {letter} for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed)))
        out += [(*step[1:], total[step[0]]) for step in steps]
    return sorted(out)


def test_filter_interactions_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = [None, "", "A", "Same text", "same text", "É" * 30 + "ABC", "x " * 200_000, " ".join(f"w{i}" for i in range(120)),
             " ".join(f"w{i}" for i in range(99)) + " #", " ".join(f"W{i}" for i in range(150)), "a\x0bb\x1cc\xa0d"]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", None]), "s") for i in range(150)]
    rows += [(3, rows[3][1], "en", "again"), (3, "another text", "fr", "s")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(0, 150, 2)] + [(1, 1, 0), (1, None, 1), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_interactions.filter_interactions(docs, labels, fresh_dir(spark, "orders"))
    assert sorted(map(tuple, got.collect())) == interactions(docs.collect(), labels.collect())
    assert filter_interactions.filter_interactions(docs.limit(0), labels, fresh_dir(spark, "orders")).count() == 0


def test_filter_interactions_job_equals_brute_force(spark, odd):
    got = jobs.filter_order_effects(spark, odd)
    assert sorted(map(tuple, got.collect())) == interactions(read(spark, odd, "documents").collect(), read(spark, odd, "labels").collect())
