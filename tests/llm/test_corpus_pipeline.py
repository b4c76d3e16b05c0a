"""Single stages of the corpus pipeline, on small made-up documents."""

import os
import tempfile

import corpus_pipeline


def stored(spark, work_dir, rows):
    """Documents as a stage reads them: from Parquet."""
    path = os.path.join(tempfile.mkdtemp(dir=work_dir), "documents.parquet")
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(path)
    return spark.read.parquet(path)


def test_unlabelled_documents_with_letters_stay(spark, work_dir):
    texts = ["A plain text.", "Ein Satz über Äpfel.", "文字", "12 !?", "", None]
    docs = stored(spark, work_dir, [(n, text, None, "a", 1) for n, text in enumerate(texts)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 2]


def test_missing_languages_are_named(spark, work_dir):
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gingen nach Hause"
    rows = [(n, text + f" {n}", lang, "a", 1) for n in range(40)
            for text, lang in ((english, "en"), (german, "de"))]
    docs = stored(spark, work_dir, rows + [(50, english, None, "a", 1), (51, german, None, "a", 1),
                                           (52, "zwölf Boxkämpfer", "en", "a", 1), (53, "12", "en", "a", 1)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").filter("doc_id >= 50")
    assert {row["doc_id"]: row["lang"] for row in kept.collect()} == {50: "en", 51: "de", 52: "en"}


def test_one_row_of_each_near_duplicate_group_stays(spark, work_dir):
    copied, single, other = (" ".join(f"{word}{n}" for n in range(30)) for word in "abc")
    rows = [(None, copied), (7, copied), (3, copied), (3, copied), (None, single), (None, single), (3, other)]
    docs = stored(spark, work_dir, [(doc_id, text, "en", "a", 1) for doc_id, text in rows])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row["text"], row["doc_id"]) for row in kept.collect()) == [
        (copied, 3), (single, None), (other, 3)]


def test_rows_to_keep_do_not_pass_through_the_driver(spark, work_dir):
    docs = stored(spark, work_dir, [(n, f"text number {n}", "en", "a", 1) for n in range(9)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_benchmark_leaks_go_by_row(spark, work_dir):
    passage = " ".join(f"item{n}" for n in range(12))
    source_dir = tempfile.mkdtemp(dir=work_dir)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        os.path.join(source_dir, "benchmark.parquet"))
    rows = [(None, f"before {passage}"), (None, "clean"), (5, passage), (5, "clean too")]
    docs = stored(spark, work_dir, [(doc_id, text, "en", "a", 1) for doc_id, text in rows])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, source_dir)
    assert sorted(row["text"] for row in kept.collect()) == ["clean", "clean too"]
