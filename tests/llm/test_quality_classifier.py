"""The quality classifier on texts that were made up for the tests and on held-out labels."""

import random

import numpy as np

from basketry.llm import quality_classifier, queries

ODD = [None, "", " ", "\x00", "\n" * 50, "x " * 50_000, "日本語" * 1_000]


def prose(rng, good):
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
    if not good:
        words = [word.upper() + "!!" for word in words] if rng.random() < 0.5 else [words[0]] * 40
    return " ".join(words)


def test_learns_without_bad_examples(spark):
    rng = random.Random(2)
    truth = [rng.random() < 0.7 for _ in range(900)]
    rows = [(n, prose(rng, good), 1.0) for n, good in enumerate(truth)]
    documents = spark.createDataFrame(rows + [(None, None, None), (None, "two words", None), rows[0]],
                                      "doc_id long, text string, form double")
    trusted = spark.createDataFrame([(n,) for n in range(300) if truth[n]], "doc_id long")
    model = quality_classifier.fit(documents, trusted)
    assert 0.55 < model.prior < 0.85
    scores = dict(documents.dropna().select(
        "doc_id", quality_classifier.score(documents["text"], model)).collect())
    unseen = [(scores[n] >= 0.5) == truth[n] for n in range(300, 900)]
    assert np.mean(unseen) > 0.97


def test_odd_texts_have_scores(spark):
    table = spark.createDataFrame([(n, text) for n, text in enumerate(ODD)], "doc_id long, text string")
    for good in (table, table.limit(0)):
        model = quality_classifier.fit(table, good.select("doc_id"))
        found = table.select(quality_classifier.score(table["text"], model)).collect()
        assert len(found) == len(ODD) and all(0 <= row[0] <= 1 for row in found)
    model = quality_classifier.fit(table.limit(0), table.select("doc_id"))
    assert table.limit(0).select(quality_classifier.score(table["text"], model)).count() == 0


def test_held_out_labels(spark, mid_dir):
    scored = queries.quality_scores(spark, mid_dir).filter("held_out")
    labels = queries.read(spark, mid_dir, "labels")
    right = [row["predicted"] == row["quality"] for row in scored.join(labels, "doc_id").collect()]
    assert len(right) > 50 and np.mean(right) > 0.95
