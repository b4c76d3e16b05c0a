"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Vectors are scaled to length 1 and projected onto many random directions. Each projection is
sorted, and a pair collides in it when one value lies within a window centred on the other.
Pairs that collide in enough projections are verified by their exact cosine. Two unit
vectors with cosine c are sqrt(2 - 2c) apart, which bounds their expected difference in
every projection; window and count are calibrated from it so that a pair exactly at the
threshold is missed in at most ``MISS_RATE`` of all cases.

The first projection also deals out the work. Its values, sorted within each label, are
cut into slices of about ``SLICE_ROWS`` vectors, and two slices are compared if a window
around one reaches the other. So a task holds two slices at a time, whatever the size of a
label.

Equal vectors are reduced to one before any comparison and counted by their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketry.operators.components import min_label_components
from basketry.session import checkpoint_root

PROJECTIONS = 16
WINDOW_DEVIATIONS = 2.5
DEALING_DEVIATIONS = 4.5
MISS_RATE = 1e-5
SLICE_ROWS = 2_000
SEED = 42


def window_and_count(dimensions: int, projections: int, cosine: float) -> tuple[float, int]:
    """Half-width of a collision window, and the collisions that a linked pair reaches.

    A linked pair's difference has a length of up to sqrt(2 - 2 * cosine) and a direction
    unrelated to the projections, so its projections are close to normal. A window of
    ``WINDOW_DEVIATIONS`` deviations catches each with the same chance, and the count is the
    largest that a pair fails to reach in at most ``MISS_RATE`` of all cases.
    """
    distance = math.sqrt(2 - 2 * cosine)
    caught = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
    missed = 0.0
    for count in range(projections):
        missed += math.comb(projections, count) * caught**count * (1 - caught)**(projections - count)
        if missed > MISS_RATE:
            break
    return min(distance, WINDOW_DEVIATIONS * distance / math.sqrt(dimensions)), count


def _directions(dimensions: int) -> np.ndarray:
    """Random unit vectors to project on, one per column; the same in every task."""
    drawn = np.random.default_rng(SEED).normal(size=(dimensions, PROJECTIONS))
    return drawn / np.linalg.norm(drawn, axis=0)


def _unit(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@F.arrow_udf(DoubleType())
def first_projection(embeddings: pa.Array) -> pa.Array:
    """Value of each vector, once scaled to length 1, in the first projection.

    Null for vectors that are null, empty or zero, or hold null or non-finite components.
    """
    values = []
    for vector in embeddings.to_pylist():
        usable = bool(vector) and None not in vector and any(vector) and all(map(math.isfinite, vector))
        values.append(float((_unit([vector]) @ _directions(len(vector))[:, 0])[0]) if usable else None)
    return pa.array(values, pa.float64())


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component."""
    roots = np.arange(count)
    while True:
        fresh = roots.copy()
        np.minimum.at(fresh, left, roots[right])
        np.minimum.at(fresh, right, roots[left])
        fresh = fresh[fresh]
        if (fresh == roots).all():
            return roots
        roots = fresh


def compare_slices(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between two slices (``side`` 0 and 1), or within one if side 1 is empty.

    Returns each linked vector with the number of vectors it links to, copies included,
    and one vector of its component within these slices.
    """
    order = rows.column("side").to_numpy().argsort(kind="stable")
    rows = rows.take(pa.array(order))
    copies = rows.column("copies").to_numpy()
    vectors = _unit(rows.column("embedding").to_pylist())
    cut = int((rows.column("side").to_numpy() == 0).sum())
    own = cut == len(vectors)
    others = np.arange(0 if own else cut, len(vectors))
    projected = (vectors @ _directions(vectors.shape[1])).T
    window, needed = window_and_count(vectors.shape[1], PROJECTIONS, cosine)
    collisions = np.zeros((cut, len(others)), np.uint8)
    for values in projected:
        by_value = values[others].argsort()
        ordered = values[others[by_value]]
        first = ordered.searchsorted(values[:cut] - window, "left")
        last = ordered.searchsorted(values[:cut] + window, "right")
        for counts, start, end in zip(collisions, first, last):
            counts[by_value[start:end]] += 1
    if own:
        np.fill_diagonal(collisions, 0)
    passing = collisions >= max(1, needed)
    left = np.flatnonzero(passing.any(axis=1))
    right = np.flatnonzero(passing.any(axis=0))
    linked = passing[np.ix_(left, right)] & (vectors[left] @ vectors[others[right]].T >= cosine)
    links = np.zeros(len(vectors), np.int64)
    links[left] += linked @ copies[others[right]]
    if not own:
        links[others[right]] += copies[left] @ linked
    a, b = np.nonzero(linked)
    roots = _roots(len(vectors), left[a], others[right[b]])
    found = np.flatnonzero(links)
    ids = rows.column("id")
    return pa.table({"id": ids.take(pa.array(found)), "root": ids.take(pa.array(roots[found])),
                     "links": pa.array(links[found])})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id",
                           embedding_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """Links and groups of vectors with equal labels: (id, ``n_links``, ``component_id``).

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``, and
    ``component_id`` is the smallest id that links reach. Vectors of different lengths do not
    link, nor do rows without a label, or with an unusable vector (see ``first_projection``).
    Repeated rows link to each other like any copies. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    source = vectors.select(
        F.col(id_column).alias("id"), F.col(embedding_column).alias("embedding"),
        F.col(label_column).alias("label")).withColumn(
        "place", F.when(F.col("label").isNotNull(), first_projection("embedding")))
    distinct = (source.filter("place is not null").groupBy("label", "embedding")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("place").alias("place")))
    distinct = distinct.checkpoint()
    slices = max(1, math.ceil(distinct.count() / SLICE_ROWS))
    group = F.struct("label", F.size("embedding").alias("size"))
    dealt = (distinct.withColumn("group", group).repartitionByRange(slices, "group", "place")
             .withColumn("slice", F.spark_partition_id()).checkpoint())
    bounds = dealt.groupBy("group", "slice").agg(
        F.min("place").alias("low"), F.max("place").alias("high"))
    a, b = bounds.alias("a"), bounds.alias("b")
    reach = F.least(F.lit(1.0), DEALING_DEVIATIONS / F.sqrt(F.col("a.group.size"))) * math.sqrt(2 - 2 * cosine)
    pairs = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.slice") <= F.col("b.slice"))
                   & (F.col("b.low") - F.col("a.high") <= reach)).select(
        F.col("a.group").alias("group"), F.col("a.slice").alias("left"), F.col("b.slice").alias("right"))
    columns = ["group", "left", "right", "side", "id", "copies", "embedding"]
    queries = dealt.join(pairs.withColumn("slice", F.col("left")), ["group", "slice"])
    reached = dealt.join(pairs.filter("left < right").withColumn("slice", F.col("right")),
                         ["group", "slice"])
    id_type = source.schema["id"].dataType.simpleString()
    found = (queries.withColumn("side", F.lit(0)).select(columns)
             .unionByName(reached.withColumn("side", F.lit(1)).select(columns))
             .groupBy("group", "left", "right")
             .applyInArrow(lambda rows: compare_slices(rows, cosine),
                           f"id {id_type}, root {id_type}, links long").checkpoint())
    components = min_label_components(
        found.select(F.col("id").alias("node")),
        found.select(F.explode(F.array("id", "root")).alias("node"), F.col("root").alias("value")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (distinct.join(linked, "id", "left").join(components, F.col("id") == F.col("node"), "left")
             .select("label", "embedding",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (source.join(named, ["label", "embedding"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
