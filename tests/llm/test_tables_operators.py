"""Embedding groups, URL lists and transcripts, on small made-up rows."""

import datetime as dt

import numpy as np

from basketry.llm import chat_format, embedding_dedup, url_filters


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 32))
    near = base[:10].repeat(4, axis=0) + rng.normal(size=(40, 32)) * 0.08
    vectors = [v.tolist() for v in np.vstack([base, near, base[:3] * 2, base[:3]])]
    rows = [(n, v, n % 2) for n, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    rows += [(1_000 + n, v, 0) for n, v in enumerate(odd)] + [(2_000, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    smallest = np.arange(len(unit))
    for _ in unit:
        smallest = np.minimum(smallest, np.where(linked, smallest, len(unit)).min(axis=1))
    found = {r[0]: (r[1], r[2]) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert linked.sum() > 20
    assert found == {n: (int(linked[n].sum()), int(smallest[n])) for n in range(len(unit))} | {
        r[0]: (0, r[0]) for r in rows[len(unit):]}


def test_url_lists_hold_only_between_their_changes(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame([
        ("bad", "Spam.example.org", "add", day(5)), ("bad", "spam.example.org", "remove", day(10)),
        ("ads", "site.example.com/ad", "add", day(1)), ("bad", None, "add", day(1)),
    ], "list string, entry string, change string, changed_at timestamp")
    captures = [(1, "http://a.spam.example.org/x", day(4)), (2, "http://a.spam.example.org/x", day(5)),
                (3, "HTTPS://SPAM.example.org:80", day(10)), (4, "http://site.example.com/ad/?q#f", day(2)),
                (5, "http://notspam.example.org", day(6)), (6, None, day(6)), (7, "no url", None),
                (2, "http://a.spam.example.org/x", day(5))]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    found = url_filters.listed_captures(table, changes).collect()
    assert sorted((r["page_id"], *r["lists"]) for r in found) == [
        (1,), (2, "bad"), (2, "bad"), (3,), (4, "ads"), (5,), (6,), (7,)]


def test_transcript_roles(spark):
    lines = [("User: What is it?", "user", True, None), ("Please tell.", "user", False, "user"),
             ("AI: It is this.", "assistant", True, "user"), ("- one", "assistant", False, "assistant"),
             ("User: Thanks", "user", True, "assistant")] * 20
    model = chat_format.fit(spark.createDataFrame(
        lines, "line string, role string, begins boolean, previous_role string"))
    text = "User: Why?\nPlease tell.\nAI: So.\n- first\nUser: Thanks"
    assert [(t["role"], t["text"]) for t in chat_format.parse_transcript(text, model)] == [
        ("user", "Why?\nPlease tell."), ("assistant", "So.\n- first"), ("user", "Thanks")]
    assert chat_format.parse_transcript("  \n", model) == []
