"""SimHash near-duplicate groups by anchor-point covering.

A document's 64-bit fingerprint holds, per bit, the majority vote of the
XXH64 hashes of its word shingles. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Links are found with a covering code. The 64 bits are cut into blocks so that
a linked pair differs by at most one bit in some block. Within a block, the
code words of a perfect Hamming code are the anchors: every value lies within
one bit of its home anchor (covering radius 1). Each fingerprint is sent to its
home anchor, and replicated to every anchor within radius + 1 = 2 bits. If two
values differ by at most one bit, the home anchor of one is among the anchors
of the other, so comparing per anchor finds every link.

Equal fingerprints are reduced to one row before any comparison, so a group of
copies of any size costs one row. Tables of fingerprints grow with the documents,
so they are merged, never broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import min_label_components
from basketry.session import checkpoint_root

HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned fingerprint of one text; 0 when it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
    if not hashes:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a (signed) long."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [simhash(value.as_py(), shingle_words) for value in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64))
            pa.default_memory_pool().release_unused()

    return fingerprints(text)


def _anchors(block: Column, length: int) -> tuple[Column, Column]:
    """Nearest Hamming code word of a block value, and all code words within two bits.

    ``length`` is 2^r - 1. The syndrome names the one bit (counted from 1) that
    separates the value from its home anchor, or is 0 if the value is an anchor.
    """
    syndrome = F.lit(0)
    for power in range(length.bit_length()):
        positions = sum(1 << (i - 1) for i in range(1, length + 1) if i >> power & 1)
        parity = F.bit_count(block.bitwiseAND(F.lit(positions))) % 2
        syndrome = syndrome + parity * (1 << power)
    bit = F.lit([0] + [1 << i for i in range(length)]).cast("array<bigint>")
    home = block.bitwiseXOR(F.get(bit, syndrome))
    others = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(length)),
                 lambda i: (syndrome > 0) & (i < i.bitwiseXOR(syndrome))),
        lambda i: block.bitwiseXOR(F.get(bit, i)).bitwiseXOR(F.get(bit, i.bitwiseXOR(syndrome))))
    return home, F.concat(F.array(home), others)


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct values of ``fingerprint`` within ``max_bits`` bits."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    length = (1 << ((width + 1).bit_length() - 1)) - 1
    parts = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[
            F.shiftrightunsigned("fingerprint", number * width)
             .bitwiseAND(F.lit((1 << length) - 1)) for number in range(blocks)]))
        .alias("part", "block"))
    home, near = _anchors(F.col("block"), length)
    homes = parts.select(F.col("fingerprint").alias("x"), "part", home.alias("anchor"))
    visits = parts.select(F.col("fingerprint").alias("y"), "part", F.explode(near).alias("anchor"))
    differing = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    return (homes.join(visits.hint("merge"), ["part", "anchor"])
                 .filter((F.col("x") != F.col("y")) & (differing <= max_bits))
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and group of every row: (id, ``fingerprint``, ``component_id``).

    ``component_id`` is the smallest id that links reach. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows each get a row.
    Rows with a null id belong to groups but never name one; a group of null ids
    only has a null ``component_id``. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select(
        F.col(id_column).alias("id"),
        fingerprint(F.col(text_column), shingle_words).alias("fingerprint")).checkpoint()
    copies = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = linked_fingerprints(copies, max_bits).checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value"))
    labels = min_label_components(ends, ends)
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = copies.join(labels.hint("merge"), copies["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", group)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "group").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")
