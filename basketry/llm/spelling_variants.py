"""Grouping the spelling variants of a corpus under their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such
an edit leaves everything before it and everything after it alone, so the common prefix and
the common suffix of the words together reach the longer word's length minus one. That test is
made densely: the letters of two tiles of words stand in padded matrices, and every word of one
tile is compared with every word of the other at once.

Only words that can be near share a block. The edit lies in one half of the longer word, so the
words agree on the other half: blocks are keyed by the longer word's length and one of its
halves. A block of more than ``tile_words`` words is cut into tiles by hash, and each pair of
tiles is a task's work of its own, so no block has to fit into one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path

#: UTF-8 characters beyond ASCII that are not U+00C0 to U+00FF.
OTHER_CHARACTERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")

#: What is left of other bytes: letters stay, A-Z become a-z, the rest becomes a space.
LETTER_BYTES = bytes(b if 97 <= b <= 122 or 128 <= b <= 191 or b == 0xC3 else
                     b + 32 if 65 <= b <= 90 else 32 for b in range(256))

COUNTED_WORDS = 500_000


def words(text: str | None) -> list[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF as UTF-8, A-Z in lower case."""
    return OTHER_CHARACTERS.sub(b" ", (text or "").encode()).translate(LETTER_BYTES).split()


def count_words(documents: DataFrame, text_column: str = "text", min_letters: int = 5,
                min_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words long and frequent enough."""
    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [word for word in counts if len(word) - word.count(b"\xc3") >= min_letters]
        return pa.RecordBatch.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()),
             pa.array([counts[word] for word in kept], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
            pa.default_memory_pool().release_unused()
        yield rows(counts)

    counted = documents.select(text_column).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _tile_pairs(counted: DataFrame, tile_words: int) -> DataFrame:
    """Every pair of tiles of every block, with the words of both.

    A word takes part in the blocks of its own length and of the next length, where it is the
    shorter word of a pair.
    """
    length = F.length("word")
    blocks = []
    for longest in (length, length + 1):
        head = F.floor(longest / 2).cast("int")
        for by_head, half in ((True, F.left(F.col("word"), head)),
                              (False, F.right(F.col("word"), longest - head))):
            blocks.append(F.struct(F.lit(by_head).alias("by_head"), longest.alias("longest"),
                                   half.alias("half")))
    placed = counted.select("word", "n", F.explode(F.array(*blocks)).alias("block"))
    sizes = placed.groupBy("block").agg(F.count("*").alias("size"))
    large = sizes.filter(F.col("size") > tile_words).select(
        "block", F.ceil(F.col("size") / tile_words).cast("int").alias("tiles"))
    tiled = placed.join(large, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    member = F.struct("word", "n", (F.col("tile") <= F.col("other")).alias("in_first"))
    return (met.select("block", F.least("tile", "other").alias("first"),
                       F.greatest("tile", "other").alias("second"), member.alias("member"))
            .groupBy("block", "first", "second").agg(F.collect_list("member").alias("words"))
            .filter(F.size("words") > 1)
            .select("block.by_head", "block.longest", (F.col("first") == F.col("second"))
                    .alias("same_tile"), "words"))


def _common_prefixes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``left`` with every row of ``right``."""
    return (left[:, None, :] == right[None, :, :]).argmin(axis=2)


def _single_edits(letters: list[bytes], in_first: np.ndarray, same_tile: bool, by_head: bool,
                  longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are one edit apart, one of them with ``longest`` letters."""
    size = len(letters)
    heads = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in letters), np.uint8)
    tails = np.frombuffer(b"".join(w[::-1].ljust(longest, b"\0") for w in letters), np.uint8)
    heads, tails = heads.reshape(size, longest), tails.reshape(size, longest)
    full = heads[:, -1] != 0
    rows = np.arange(size) if same_tile else np.flatnonzero(in_first)
    columns = rows if same_tile else np.flatnonzero(~in_first)
    prefix = _common_prefixes(heads[rows], heads[columns])
    near = prefix + _common_prefixes(tails[rows], tails[columns]) >= longest - 1
    near &= full[rows][:, None] | full[columns][None, :]
    if not by_head:  # such pairs are also in the block of their first half
        near &= prefix < longest // 2
    if same_tile:
        near = np.triu(near, 1)
    left, right = np.nonzero(near)
    return rows[left], columns[right]


def near_words(counted: DataFrame, tile_words: int = 512) -> DataFrame:
    """Both directions of every pair of near words: ``word``, ``near`` and the latter's ``n``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_head, longest, same_tile = (batch.column(n).to_pylist() for n in range(3))
            members = batch.column(3).flatten()
            ends = np.cumsum([0, *batch.column(3).value_lengths().to_pylist()])
            texts, in_first = members.field("word"), np.array(members.field("in_first"))
            letters = [text.encode("latin-1") for text in texts.to_pylist()]
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, (start, end) in enumerate(zip(ends, ends[1:])):
                one, two = _single_edits(letters[start:end], in_first[start:end], same_tile[row],
                                         by_head[row], longest[row])
                left.append(start + one)
                right.append(start + two)
            word = pa.array(np.concatenate(left + right))
            near = pa.array(np.concatenate(right + left))
            yield pa.RecordBatch.from_arrays(
                [texts.take(word), texts.take(near), members.field("n").take(near)],
                ["word", "near", "n"])
            pa.default_memory_pool().release_unused()

    return _tile_pairs(counted, tile_words).mapInArrow(compare, "word string, near string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word; every round doubles the steps taken."""
    spark = forms.sparkSession
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = scratch_path(spark, "spelling-roots")
        forms.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")).write.parquet(path)
        forms = spark.read.parquet(path)
        if forms.filter("moved").isEmpty():
            return forms.select("word", "root")


def group_variants(documents: DataFrame, text_column: str = "text", min_letters: int = 5,
                   min_count: int = 3, dominance: int = 2, tile_words: int = 512) -> DataFrame:
    """The usual form of every word of the texts.

    Returns ``word``, its occurrences ``n``, ``n_near`` (other words one edit away), ``form``
    with ``form_n``, and ``root``. The form is the most frequent near word (of equals the
    smallest in code-point order), if it occurs at least ``dominance`` times as often as the
    word; else it is null. The root is the end of the chain of forms, the word itself if it has
    none. Null and empty texts have no words; repeated rows count each time.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "spelling-words")
    count_words(documents, text_column, min_letters, min_count).write.parquet(path)
    counted = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form")))
    path = scratch_path(spark, "spelling-forms")
    found = near_words(counted, tile_words).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    counted.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= dominance * F.col("n"),
               F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
        .alias("usual")).write.parquet(path)
    known = spark.read.parquet(path)
    roots = _roots(known.filter("usual is not null")
                   .select("word", F.col("usual.form").alias("root")))
    return known.join(roots, "word", "left").select(
        "word", "n", "n_near", "usual.form", "usual.form_n",
        F.coalesce("root", "word").alias("root"))
