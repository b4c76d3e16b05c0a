"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import collocations


def expected(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[n:n + size]) for n in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        ranked = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            if any(len(q) == 3 and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a
                   for q, b in frequent.items() if len(phrase) == 2):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(3)
    words = ["The", "cat", "émue", "x y", "\x1c", "\x00", "ÄB", "a", "b", "new", "York", "日本"]
    rows = [(None, "und es war"), ("en", None), ("en", ""), ("en", " . , "), (None, None)]
    for _ in range(400):
        text = "".join(rng.choice(words[:rng.randint(2, 12)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "\x85"])
                       for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows + [("de", "one two three " * 5_000)] + [("en", "exact copy of this, and that")] * 12


def test_phrases_match_plain_counting(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows],
                                  "lang string, text string, n int, chunk string").repartition(3)
    for top in (7, 2000):
        found = collocations.find_collocations(table, top=top).collect()
        assert sorted(tuple(row) for row in found) == expected(rows, 10, top)


def test_no_texts(spark):
    for rows in ([], [(None, None)]):
        assert collocations.find_collocations(
            spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_counters_can_be_read_back():
    rng = np.random.default_rng(1)
    for bits in (8, 12, 20, 32):
        words = rng.integers(0, 2**bits, (3, 10_000)).astype(np.uint64)
        words[:2, :5000] = 0
        quotient, remainder = collocations.permute(*words, bits)
        assert max(quotient.max(), remainder.max()) < 2 ** (bits * 3 // 2)
        assert (np.array(collocations.restore(quotient, remainder, bits)) == words).all()
        if bits > 12:  # even neighbouring numbers are spread over all shards
            spread = np.bincount((quotient[:5000] >> np.uint64(bits * 3 // 2 - 4)).astype(int), minlength=16)
            assert spread.min() > 200


def test_scores_beyond_64_bits(spark):
    a, left, right = 123_456_789_012_345, 123_456_789_012_346, 987_654_321_098_765
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(
        collocations.cut_score(F.col("a"), F.col("l"), F.col("r"))).first()
    assert row[0] == 1_000_000 * a * a // (left * right)
