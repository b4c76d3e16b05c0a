"""Collocations: word sequences that occur together far more often than their parts suggest.

Sequences of two and three words are counted in counting quotient filters. Every frequent word
of a language has a number; the numbers of a sequence, packed into as few bits as the vocabulary
needs, are permuted invertibly, which spreads even very similar sequences evenly. The high half of
the bits is the quotient: it gives the filter's shard and the counter's place in it. The low half
is kept in full as the remainder, so counters never mix and the words can be read back from them.
A shard of a filter is sorted, and filters of different parts of the corpus are merged shard by
shard.

The texts are read once. They are stored in chunks of bounded size as numbers of the chunk's own
word list, and only these lists are joined with the table of all words, which may be of any size.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import scratch_path

UNKNOWN_LANGUAGE = "und"

#: A-Z become a-z, and the characters that end a piece of text become 0xFF, which UTF-8 never has.
PIECE_END = b"\xff"
PIECE_BYTES = bytes(0xFF if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b
                    for b in range(256))

CHUNK_TOKENS = 1_000_000
LEAST_SHARD_BITS = 12
NUMBERING_BUCKETS = 1024
RANKING_PARTS = 64

CHUNK_TYPE = "chunk string, lang string, n long, words array<string>, counts array<long>, tokens binary"
FILTER_TYPE = "shard long, quotients binary, remainders binary, counts binary"
COUNTED_TYPE = "first long, second long, third long, n long"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with ``PIECE_END`` between its pieces and after the last one.

    Pieces end at ``.,;:!?`` and at line breaks; words are separated by spaces and tabs.
    """
    ended = (text or "").encode().translate(PIECE_BYTES) + PIECE_END
    return ended.replace(PIECE_END, b" \xff ").split()


def _chunks(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """The texts as token numbers, in chunks of one language with a word list each.

    A word's place in the list, counted from 1, is its number; 0 ends a piece.
    """
    names = ["chunk", "lang", "n", "words", "counts", "tokens"]

    def rows(parts: dict[str, tuple[dict, list]]) -> pa.RecordBatch:
        columns = [[] for _ in names]
        for language, (numbers, held) in parts.items():
            found = np.concatenate(held)
            counts = np.bincount(found, minlength=len(numbers))[1:]
            words = pa.array(list(numbers)[1:], pa.binary()).cast(pa.string())
            for column, value in zip(columns, (uuid.uuid4().hex, language, int(counts.sum()), words,
                                               counts, found.tobytes())):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.string())),
             pa.array(columns[4], pa.list_(pa.int64())), pa.array(columns[5], pa.binary())], names)

    def fresh() -> tuple[dict, list]:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[PIECE_END]
        return numbers, []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = defaultdict(fresh), 0
        for batch in batches:
            for language, text in zip(batch.column(0), batch.column(1)):
                numbers, held = parts[language.as_py()]
                found = tokens(text.as_py())
                held.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= CHUNK_TOKENS:
                    yield rows(parts)
                    parts, size = defaultdict(fresh), 0
            pa.default_memory_pool().release_unused()
        if parts:
            yield rows(parts)

    language = F.coalesce(F.col(language_column), F.lit(UNKNOWN_LANGUAGE))
    return documents.select(language, text_column).mapInArrow(cut, CHUNK_TYPE)


def _numbered_words(chunks: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``word``, ``n`` and a distinct 32-bit ``id`` of every frequent word."""
    listed = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    frequent = (listed.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
                .filter(F.col("n") >= min_count))
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBERING_BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return (frequent.withColumn("bucket", bucket)
            .select("lang", "word", "n", (place * NUMBERING_BUCKETS + F.col("bucket")).alias("id")))


#: Multipliers of the rounds: odd 64-bit numbers from the golden ratio and the square root of 3.
ROUNDS = (0x9E3779B97F4A7C15, 0xBB67AE8584CAA73B)


def _mix(values: np.ndarray, factor: int, bits: int) -> np.ndarray:
    """``bits`` scrambled bits that depend on all bits of the values."""
    mixed = (values ^ (values >> np.uint64(15))) * np.uint64(factor)
    return mixed >> np.uint64(64 - bits)


def permute(first: np.ndarray, second: np.ndarray, third: np.ndarray,
            bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders, 1.5 ``bits`` wide each, of three numbers of ``bits`` (an even number)."""
    half, width, wide = np.uint64(bits // 2), np.uint64(bits), bits * 3 // 2
    high = first << half | second >> half
    low = (second & _ones(bits // 2)) << width | third
    high = high ^ _mix(low, ROUNDS[0], wide)
    low = low ^ _mix(high, ROUNDS[1], wide)
    return high ^ _mix(low, ROUNDS[0], wide), low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers from which ``permute`` made these quotients and remainders."""
    half, width, wide = np.uint64(bits // 2), np.uint64(bits), bits * 3 // 2
    high = high ^ _mix(low, ROUNDS[0], wide)
    low = low ^ _mix(high, ROUNDS[1], wide)
    high = high ^ _mix(low, ROUNDS[0], wide)
    return high >> half, (high & _ones(bits // 2)) << half | low >> width, low & _ones(bits)


def _ones(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _merged(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple:
    """Sorted distinct counters, with the counts of equal ones added."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    starts = np.flatnonzero(new)
    return quotients[starts], remainders[starts], np.add.reduceat(counts[order], starts)


LOW = np.uint64(2**32 - 1)
HALF = np.uint64(32)


def _sequences(found: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Word ids (the first is 0 in pairs) and counts of a chunk's pairs and triples of words."""
    held = np.where(ids[found] > 0, found, 0).astype(np.uint64)
    whole = (held[:-1] > 0) & (held[1:] > 0)
    pairs, place, counts = np.unique((held[:-1] << HALF | held[1:])[whole], return_inverse=True,
                                     return_counts=True)
    ahead, behind = (ids[part.astype(np.int64)] for part in (pairs >> HALF, pairs & LOW))
    yield np.zeros_like(ahead), ahead, behind, counts
    number = np.zeros(len(whole), np.uint64)
    number[whole] = place
    longer = whole[:-1] & whole[1:]
    triples, counts = np.unique((number[:-1] << HALF | held[2:])[longer], return_counts=True)
    pair, last = (triples >> HALF).astype(np.int64), (triples & LOW).astype(np.int64)
    yield ahead[pair], behind[pair], ids[last], counts


def _packed(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each value, first the highest bytes of all values.

    The high bytes of sorted or small numbers hardly differ and so compress well.
    """
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - size:].T.tobytes()


def _unpacked(parts: list[bytes], size: int) -> np.ndarray:
    values = np.zeros((sum(map(len, parts)) // size, 8), np.uint8)
    start = 0
    for part in parts:
        end = start + len(part) // size
        values[start:end, 8 - size:] = np.frombuffer(part, np.uint8).reshape(size, -1).T
        start = end
    return values.view(">u8").ravel().astype(np.uint64)


def _filters(numbered: DataFrame, bits: int, shard_bits: int) -> DataFrame:
    """One counting quotient filter for each chunk, cut into shards."""
    rest = bits * 3 // 2 - shard_bits  # bits of a quotient within its shard
    sizes = (-(-rest // 8), -(-bits * 3 // 16), 4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                found = np.frombuffer(chunk["tokens"], np.int32)
                ids = np.zeros(chunk["size"] + 1, np.uint64)
                ids[chunk["places"]] = chunk["ids"]
                keys = [permute(*words, bits) + (counts,) for *words, counts in _sequences(found, ids)]
                filled = _merged(*(np.concatenate(part) for part in zip(*keys)))
                shards, starts = np.unique(filled[0] >> np.uint64(rest), return_index=True)
                columns = (filled[0] & _ones(rest), *filled[1:])
                parts = [[_packed(column[start:end], size) for start, end in
                          zip(starts, [*starts[1:], len(column)])] for column, size in zip(columns, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards.astype(np.int64))] + [pa.array(part, pa.binary()) for part in parts],
                    ["shard", "quotients", "remainders", "counts"])
                pa.default_memory_pool().release_unused()

    return numbered.mapInArrow(count, FILTER_TYPE)


def _merge(filters: DataFrame, bits: int, shard_bits: int, min_count: int) -> DataFrame:
    """Counts over the whole corpus of the word sequences that occur often enough."""
    rest = bits * 3 // 2 - shard_bits
    sizes = (-(-rest // 8), -(-bits * 3 // 16), 4)

    def counted(shard: int, parts: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        columns = [_unpacked(part, size) for part, size in zip(zip(*parts), sizes)]
        quotients, remainders, counts = _merged(*columns)
        often = counts >= min_count
        words = restore(quotients[often] | np.uint64(shard << rest), remainders[often], bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(column.astype(np.int64)) for column in (*words, counts[often])],
            ["first", "second", "third", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for shard, *part in zip(*(column.to_pylist() for column in batch.columns)):
                if parts and shard != current:
                    yield counted(current, parts)
                    parts = []
                current = shard
                parts.append(part)
            pa.default_memory_pool().release_unused()
        if parts:
            yield counted(current, parts)

    return filters.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, COUNTED_TYPE)


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left · right)), exact for counts of up to 15 digits."""
    a, left, right = (n.cast("decimal(15,0)") for n in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _scored(counted: DataFrame, words: DataFrame, share: int) -> DataFrame:
    """Phrases with their lowest-scoring cut, without those inside a longer frequent phrase."""
    pairs = counted.filter("first = 0").select("second", "third", "n")
    triples = counted.filter("first > 0")

    def word(column: str) -> DataFrame:
        return words.select(F.col("id").alias(column), F.col("n").alias(f"{column}_n"))

    inside = triples.select("n", F.explode(F.array(
        F.struct(F.col("first").alias("second"), F.col("second").alias("third")),
        F.struct("second", "third"))).alias("pair")).select("pair.*", "n").groupBy("second", "third").agg(F.max("n").alias("longer"))
    apart = (pairs.join(inside, ["second", "third"], "left")
             .filter(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
             .join(word("second"), "second").join(word("third"), "third"))
    head = pairs.select(F.col("second").alias("first"), F.col("third").alias("second"),
                        F.col("n").alias("head_n"))
    tail = pairs.withColumnRenamed("n", "tail_n")
    longer = (triples.join(head, ["first", "second"]).join(tail, ["second", "third"])
              .join(word("first"), "first").join(word("third"), "third"))

    def cut(at: int, left: str, right: str) -> Column:
        return F.struct(cut_score(F.col("n"), F.col(left), F.col(right)).alias("score"),
                        F.lit(at).alias("at"), F.col(left).alias("l"), F.col(right).alias("r"))

    return apart.select(F.lit(0).cast("long").alias("first"), "second", "third", "n",
                        cut(1, "second_n", "third_n").alias("cut")).unionByName(
        longer.select("first", "second", "third", "n", F.least(
            cut(1, "first_n", "tail_n"), cut(2, "head_n", "third_n")).alias("cut")))


def find_collocations(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                      min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase is scored by its weakest cut into two parts: 1,000,000 times its squared count
    ``a`` over the product of the parts' counts ``l`` and ``r``. A phrase that stands inside a
    longer one in at least ``inside_percent`` of its occurrences is left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``,
    ranked by score, then count, then phrase. Phrases lie within a sentence part. Null and empty
    texts have no words; texts without a language form one of their own, ``und``. Repeated rows
    count each time.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    chunks = stored(_chunks(documents, text_column, language_column), "text-chunks")
    words = stored(_numbered_words(chunks, min_count), "frequent-words")
    listed = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word"))
    lists = listed.join(words, ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.col("place") + 1).alias("places"), F.collect_list("id").alias("ids"))
    numbered = chunks.select("chunk", "tokens", F.size("words").alias("size")).join(lists, "chunk")
    largest = words.agg(F.max("id")).first()[0] or 0
    bits = max(8, largest.bit_length() + largest.bit_length() % 2)
    # A shard of the merged filter is about as large as one chunk's whole filter, or smaller.
    shard_bits = min(max(LEAST_SHARD_BITS, chunks.count().bit_length()), bits * 3 // 2)
    counted = stored(_merge(_filters(numbered, bits, shard_bits), bits, shard_bits, min_count),
                     "word-sequences")

    scored = _scored(counted, words, inside_percent).select(
        "first", "second", "third", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    spelled = scored
    for column in ("third", "second", "first"):
        spelled = spelled.join(words.select(
            F.col("id").alias(column), F.col("word").alias(f"{column}_word"),
            *(["lang"] if column == "third" else [])), column, "left")
    phrases = spelled.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word")
                             .alias("phrase"), "a", "l", "r", "score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The first phrases of each part of a language hold the first phrases of the language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = (phrases.withColumn("part", part)
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
               .filter(F.col("rank") <= top))
    ranked = (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .filter(F.col("rank") <= top))
    totals = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
