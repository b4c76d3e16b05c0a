"""Usual forms of misspelt words, against a plain comparison of all pairs. All words are made up."""

import random
import re
from collections import Counter

from basketry.llm import spelling_variants

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:n] + a[n + 1:] == b for n in range(len(a)))


def expected(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in WORD.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        usual = form.get(word)
        rows.add((word, counts[word], len(near[word]), usual, counts.get(usual), root))
    return rows


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "  ", "œuvre œuvre œuvre", "Straße straße STRAßE Àpfel àpfel Àpfel xĀabcde"]
    bases = ["".join(rng.choices("abcÄé", k=rng.randint(4, 9))) for _ in range(60)]
    for base in bases:
        for _ in range(6):
            word = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choices("abcÄé", k=rng.randint(0, 2))
            texts.append(" ".join(["".join(word)] * rng.choice((3, 4, 6, 13, 30))))
    texts.append("abcdefgh " * 20_000 + "abcdefg " * 5)
    return texts * 2


def test_forms_match_all_pairs(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)],
                                  "doc_id long, text string, word string, n int")
    wanted = expected(texts)
    assert len({row[3] for row in wanted}) > 10
    for tile_words in (2, 512):
        found = spelling_variants.group_variants(table, tile_words=tile_words).select(
            "word", "n", "n_near", "form", "form_n", "root").collect()
        assert len(found) == len(wanted) and {tuple(row) for row in found} == wanted


def test_no_words(spark):
    for rows in ([], [(None,), ("",)]):
        found = spelling_variants.group_variants(spark.createDataFrame(rows, "text string"))
        assert found.count() == 0
