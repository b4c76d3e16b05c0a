"""Benchmark decontamination with a positional inverted index.

Test items are cut into windows of consecutive words. The corpus is read once to
count the test terms, and once more to store postings (document, position) for the
rarest terms of every window. Subtracting a term's offset in the window turns its
positions into possible starts of the window, so a phrase occurs where the lists of
its rarest terms agree on a start. Each posting also keeps the test terms around it,
which settles the remaining words of the phrase and finds proximity matches.

Test items are handled in blocks of a bounded number of words, so the terms sent to
the executors have a fixed size limit whatever the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import scratch_path

#: Words are runs of a-z, 0-9 and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else
                   ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))

RAREST_TERMS = 2

POSTINGS_TYPE = ("struct<n_words: long, "
                 "postings: array<struct<term: int, position: int, around: array<int>>>>")


def words(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def _item_blocks(items: DataFrame, item_column: str, text_column: str,
                 block_words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """(item id, words) of all items with words, in blocks of about ``block_words`` words.

    Without any words there is one empty block.
    """
    block, size, given = [], 0, False
    for item, text in items.select(item_column, text_column).toLocalIterator():
        if found := words(text):
            block.append((item, found))
            size += len(found)
        if size >= block_words:
            yield block
            block, size, given = [], 0, True
    if block or not given:
        yield block


def _term_counts(documents: DataFrame, text_column: str, terms: dict[bytes, int]) -> dict[int, int]:
    """Occurrences of each test term in the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, counts = shared.value.get, Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(None, map(number, words(text.as_py()))))
            pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
            ["term", "n"])

    rows = (documents.select(text_column).mapInArrow(count, "term int, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    return {row["term"]: row["n"] for row in rows}


def _index(documents: DataFrame, text_column: str, terms: dict[bytes, int], posted: set[bytes],
           reach: int) -> DataFrame:
    """The documents with a struct of their word count and postings of the ``posted`` terms.

    ``around`` holds the test terms from ``reach`` words before the position to ``reach``
    words after it, 0 for other words and places outside the text.
    """
    is_posted = np.zeros(len(terms) + 1, bool)
    is_posted[[terms[word] for word in posted]] = True
    shared = documents.sparkSession.sparkContext.broadcast((terms, is_posted))
    width = 2 * reach + 1

    @F.arrow_udf(POSTINGS_TYPE)
    def index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers, kept = shared.value
        for batch in batches:
            n_words, sizes = [], []
            positions, around = [np.zeros(0, np.int32)], [np.zeros((0, width), np.int32)]
            for text in batch:
                found = [numbers.get(word, 0) for word in words(text.as_py())]
                places = np.flatnonzero(kept[np.array(found, np.int32)])
                n_words.append(len(found))
                sizes.append(len(places))
                if len(places):
                    padded = np.pad(np.array(found, np.int32), reach)
                    positions.append(places.astype(np.int32))
                    around.append(np.lib.stride_tricks.sliding_window_view(padded, width)[places])
            yield _posting_lists(n_words, sizes, np.concatenate(positions), np.concatenate(around))
            pa.default_memory_pool().release_unused()

    return documents.withColumn("found", index(F.col(text_column)))


def _posting_lists(n_words: list[int], sizes: list[int], positions: np.ndarray,
                   around: np.ndarray) -> pa.StructArray:
    """Postings of consecutive texts, ``sizes`` postings each; their terms stand in the middle."""
    width = around.shape[1]
    near = pa.ListArray.from_arrays(
        pa.array(np.arange(0, around.size + 1, width), pa.int32()), pa.array(around.ravel()))
    postings = pa.StructArray.from_arrays(
        [pa.array(around[:, width // 2].copy()), pa.array(positions), near],
        ["term", "position", "around"])
    ends = pa.array(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(ends, postings)],
        ["n_words", "postings"])


def find_test_phrases(documents: DataFrame, items: DataFrame, window_words: int = 10,
                      id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text",
                      block_words: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Where windows of the test items occur in the documents.

    Returns two tables:

    - documents: (``row``, id, ``n_words``), one row per input row;
    - matches: (``row``, ``item``, ``start``, ``length``, ``exact``), one row per window of
      an item and place. ``exact`` matches are the phrase itself, from word ``start``
      (counted from 0) on. The others are proximity matches: every word of the window lies
      within ``window_words - 1`` words of its rarest word.

    An item with fewer words than a window is one window; items and documents without words
    (null or empty texts) match nothing. Repeated rows are reported each on their own.
    """
    spark = documents.sparkSession
    source = documents.select(F.monotonically_increasing_id().alias("row"),
                              F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    reach = window_words - 1
    counted, matches = None, []
    blocks = _item_blocks(items, item_column, item_text_column, block_words)
    first_blocks = [next(blocks), *filter(None, [next(blocks, None)])]
    if len(first_blocks) > 1:
        # Row numbers depend on how a scan is split, so all blocks must read the same numbered rows.
        path = scratch_path(spark, "numbered-documents")
        source.write.parquet(path)
        source = spark.read.parquet(path)
    for block in chain(first_blocks, blocks):
        terms = {word: n for n, word in enumerate(
            sorted({word for _, found in block for word in found}), 1)}
        counts = _term_counts(source, "text", terms)
        windows, posted = {}, set()
        for item, found in block:
            for at in range(max(1, len(found) - reach)):
                window = tuple(found[at:at + window_words])
                windows.setdefault(window, set()).add(item)
        lists = []
        for number, (window, owners) in enumerate(windows.items()):
            phrase = [terms[word] for word in window]
            order = sorted(range(len(window)), key=lambda at: (counts.get(phrase[at], 0), at))
            rarest = order[:RAREST_TERMS]
            posted |= {window[at] for at in rarest}
            lists += [(phrase[at], at, number, at == rarest[0], len(rarest), phrase, list(owners))
                      for at in rarest]
        item_type = items.schema[item_column].dataType.simpleString()
        anchors = spark.createDataFrame(lists, (
            "term int, offset int, window int, first boolean, lists int, phrase array<int>, "
            f"items array<{item_type}>"))
        path = scratch_path(spark, "test-term-postings")
        _index(source, "text", terms, posted, reach).select(
            "row", "id", "found.*").write.parquet(path)
        index = spark.read.parquet(path)
        counted = counted or index.select("row", F.col("id").alias(id_column), "n_words")
        starts = (index.select("row", F.explode("postings").alias("p")).select("row", "p.*")
                  .join(anchors, "term").withColumn("start", F.col("position") - F.col("offset")))
        near = starts.filter(F.col("first") & (F.size(F.array_except("phrase", "around")) == 0))
        agreed = starts.groupBy("row", "window", "start").agg(F.count("*").alias("agreeing"))
        length = F.size("phrase")
        exact = ((F.col("agreeing") == F.col("lists")) & (
            F.slice("around", F.lit(window_words) - F.col("offset"), length) == F.col("phrase")))
        matches.append(near.join(agreed, ["row", "window", "start"]).select(
            "row", F.explode("items").alias("item"), "start", length.alias("length"),
            exact.alias("exact")))
    return counted, reduce(DataFrame.unionByName, matches)


def contamination(documents: DataFrame, items: DataFrame, window_words: int = 10,
                  id_column: str = "doc_id", **columns: str) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any exact occurrence of a window of the test items,
    and ``items`` lists the ids of those items as sorted distinct strings. ``columns`` name
    other columns as in ``find_test_phrases``.
    """
    counted, matches = find_test_phrases(documents, items, window_words, id_column, **columns)
    exact = matches.filter("exact")
    found = exact.groupBy("row").agg(
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = (exact.select("row", "start", "length").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).alias("n_hit")))
    return (counted.join(covered.join(found, "row"), "row", "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
