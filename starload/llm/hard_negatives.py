"""Hard negatives: vectors of another label that come close to an anchor.

Candidates lie in buckets of similar length. Each bucket holds, for every coordinate,
its unit vectors in the order of that coordinate. To reach a score, a candidate must
point within some angle of the anchor, wherever in the bucket it lies; that confines each of
its coordinates to a range. The ranges of the anchor's largest coordinates (its focus) are
cut out of the sorted lists and intersected. For what is left, the products of the largest
coordinates are added up step by step, and a candidate goes as soon as the rest can't make up
for what is missing. The remaining few are compared exactly. The angle narrows as better
candidates turn up, longest buckets first.

Spark pairs blocks of anchors with runs of buckets, so no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import written

_LOWEST = np.iinfo(np.int64).min
_BLOCK = "width int, block_no long, longest double, ids binary, labels binary, vectors binary"
_FOUND = "anchor_id long, positive_id long, other_id long, positive_score long, score long"


@dataclass
class Bucket:
    """Candidates of similar length with their sorted coordinate lists."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray = field(init=False)
    longest: float = field(init=False)
    units: np.ndarray = field(init=False)
    order: np.ndarray = field(init=False)
    ranked: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        self.longest = float(self.lengths.max(initial=0))
        self.units = np.ascontiguousarray((self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T)  # one row per coordinate
        self.order = np.argsort(self.units, axis=1)
        self.ranked = np.take_along_axis(self.units, self.order, 1)

    def reaching(self, anchor: np.ndarray, least: float, focus: int) -> np.ndarray:
        """Rows that may have an inner product of ``least`` or more with the anchor."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if least <= 0 or not len(self.ids):
            return np.arange(len(self.ids))
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(0, dtype=np.int64)
        unit = anchor / length
        spread = np.arccos(min(1.0, least / (length * self.longest)))
        by_size = np.argsort(-np.abs(unit))
        places = by_size[:focus]
        angle = np.arccos(np.clip(unit[places], -1, 1))
        low = np.cos(np.minimum(np.pi, angle + spread)) - 1e-7
        high = np.cos(np.maximum(0, angle - spread)) + 1e-7
        ranges = [(np.searchsorted(self.ranked[c], x), np.searchsorted(self.ranked[c], y, "right")) for c, x, y in zip(places, low, high, strict=True)]
        first = min(range(len(places)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = self.order[places[first], slice(*ranges[first])]
        for i, c in enumerate(places):
            if i != first and len(rows):
                rows = rows[(self.units[c, rows] >= low[i]) & (self.units[c, rows] <= high[i])]
        return self._after_partial_products(unit, by_size, rows, least / length)

    def _after_partial_products(self, unit: np.ndarray, by_size: np.ndarray, rows: np.ndarray, least: float) -> np.ndarray:
        """Rows whose largest coordinates leave room for the inner product ``least`` with ``unit``."""
        product, used, missing = np.zeros(len(rows)), np.zeros(len(rows)), 1.0
        quarter = -(-len(unit) // 4)
        for places in (by_size[:quarter], by_size[quarter : 2 * quarter], by_size[2 * quarter : 3 * quarter]):
            part = self.units[places][:, rows]
            product, used, missing = product + unit[places] @ part, used + (part**2).sum(axis=0), missing - float((unit[places] ** 2).sum())
            most = product + np.sqrt(max(0.0, missing)) * np.sqrt(np.maximum(0, 1 - used))
            keep = (most + 1e-7) * self.lengths[rows] >= least
            rows, product, used = rows[keep], product[keep], used[keep]
        return rows

    def products(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products as integers; floating point is exact below 2**53."""
        if self.longest * np.sqrt((anchor.astype(float) ** 2).sum()) < 2**52:
            return np.rint(self.vectors[rows].astype(float) @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor


@dataclass
class Best:
    """The ``k`` highest scores so far; ties go to the smaller id."""

    k: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else _LOWEST

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            order = np.lexsort((ids, ~scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


class PositiveSearch:
    """An anchor's best other rows of its own label."""

    def __init__(self, anchor_id: int, label: int, vector: np.ndarray, k: int) -> None:
        self.anchor_id, self.label, self.vector, self.best = anchor_id, label, vector, Best(k)

    def visit(self, bucket: Bucket, focus: int) -> None:
        rows = bucket.reaching(self.vector, self.best.least, focus)
        rows = rows[(bucket.labels[rows] == self.label) & (bucket.ids[rows] != self.anchor_id)]
        self.best.add(bucket.ids[rows], bucket.products(rows, self.vector))

    def found(self) -> Iterator[tuple[int, ...]]:
        for other, score in zip(self.best.ids.tolist(), self.best.scores.tolist(), strict=True):
            yield self.anchor_id, other, other, score, score


class NegativeSearch:
    """For each positive of an anchor, the best rows of other labels within its band."""

    def __init__(self, anchor_id: int, label: int, vector: np.ndarray, positives: list[tuple[int, int]], k: int, band: tuple[int, int]) -> None:
        self.anchor_id, self.label, self.vector = anchor_id, label, vector
        # 100 * score lies between both percentages of the positive's score; a negative one leaves no room.
        bands = [(p, score, -(-band[0] * score // 100), band[1] * score // 100) for p, score in positives]
        self.wanted = [(*b, Best(k)) for b in bands if b[2] <= b[3]]

    def visit(self, bucket: Bucket, focus: int) -> None:
        if not self.wanted:
            return
        rows = bucket.reaching(self.vector, min(max(low, best.least) for *_, low, _, best in self.wanted), focus)
        rows = rows[bucket.labels[rows] != self.label]
        scores, ids = bucket.products(rows, self.vector), bucket.ids[rows]
        for *_, low, high, best in self.wanted:
            inside = (scores >= max(low, best.least)) & (scores <= high)
            best.add(ids[inside], scores[inside])

    def found(self) -> Iterator[tuple[int, ...]]:
        for positive, positive_score, _, _, best in self.wanted:
            for other, score in zip(best.ids.tolist(), best.scores.tolist(), strict=True):
                yield self.anchor_id, positive, other, positive_score, score


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(rows["vector"].tolist(), dtype=np.int64)
    longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max())
    binary = [rows[c].to_numpy(np.int64).tobytes() for c in ("vec_id", "label")]
    return pd.DataFrame([[vectors.shape[1], int(rows["block_no"].iloc[0]), longest, *binary, vectors.tobytes()]], columns=[c.split()[0] for c in _BLOCK.split(", ")])


def length_buckets(vectors: DataFrame, bucket_rows: int) -> DataFrame:
    """``vectors`` (``vec_id, label, vector, width, length``) packed into buckets of similar
    length. Vectors of equal length, however many, are spread over several buckets."""
    classes = max(1, min(1000, vectors.count() // bucket_rows))
    steps = F.array(*[F.lit(i / classes) for i in range(1, classes)]) if classes > 1 else None
    edges = sorted(set(vectors.agg(F.percentile_approx("length", steps)).first()[0] or [])) if classes > 1 else []
    length_class = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda e: e < F.col("length"))) if edges else F.lit(0)
    classed = vectors.withColumn("class", length_class)
    parts = classed.groupBy("width", "class").agg(F.count(F.lit(1)).alias("rows")).select("width", "class", F.ceil(F.col("rows") / bucket_rows).alias("parts"))
    # One row per length class and width: a thousand classes at most.
    dealt = classed.join(F.broadcast(parts), ["width", "class"])
    block_no = F.col("class") * F.lit(2**32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return written(dealt.withColumn("block_no", block_no).select("vec_id", "label", "vector", "width", "block_no").groupBy("width", "block_no").applyInPandas(_pack, _BLOCK), "length-buckets")


def _search(searches_of, focus: int):
    """Run the searches of each anchor block over its buckets, which arrive next to each other."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, searches = None, []
        columns = [c.split()[0] for c in _FOUND.split(", ")]
        results = lambda: pd.DataFrame([row for s in searches for row in s.found()], columns=columns, dtype="int64")
        for batch in batches:
            for row in batch.itertuples():
                if (row.anchor_block, row.run) != at:
                    if searches:
                        yield results()
                    at, searches = (row.anchor_block, row.run), searches_of(row.anchors)
                ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
                bucket = Bucket(ids, labels, np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1))
                for search in searches:
                    search.visit(bucket, focus)
        if searches:
            yield results()

    return run


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: float = 256.0,
    focus: int = 6,
    anchor_rows: int = 512,
    bucket_rows: int = 4096,
    run_length: int = 64,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``; a score is the integer inner product with
    the anchor, ties go to the smaller ``vec_id``. Anchors are the rows that meet
    ``is_anchor``; their positives are the best other rows of the same label. Negatives
    have another label and a score within ``band``, in percent of the positive's score.
    Fewer are returned where fewer exist.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite
    component take no part. Rows that repeat an id each count as candidates, but not for an
    anchor of that id; of several anchors with one id the smallest by label and vector is used.
    Vectors of different lengths are never compared. Labels and ids are integers; other columns are not read.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.size(x).alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    vectors = written(whole.withColumn("length", length), "integer-vectors")
    buckets = length_buckets(vectors, bucket_rows)
    chosen = vectors.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "width")).alias("a")).select("vec_id", "a.*")
    anchors = written(chosen, "anchors")
    blocks = max(1, -(-anchors.count() // anchor_rows))

    def over_buckets(anchors: DataFrame, fields: list[str], searches_of) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("anchor_block")
        packed = anchors.groupBy("width", block).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("anchors"))
        # Longest first within a run, so that later buckets meet high scores to beat.
        order = F.row_number().over(Window.partitionBy("width").orderBy(F.desc("longest"), "block_no"))
        numbered = written(buckets.select("width", "block_no", "longest").withColumn("place", order), "bucket-order").drop("longest")
        runs = buckets.join(F.broadcast(numbered), ["width", "block_no"]).withColumn("run", F.pmod(F.col("place"), F.ceil(F.lit(numbered.count() / run_length))))
        paired = runs.join(written(packed, "anchor-blocks"), "width").repartition("width", "anchor_block", "run").sortWithinPartitions("width", "anchor_block", "run", "place")
        return paired.select("anchor_block", "run", "anchors", "ids", "labels", "vectors").mapInPandas(_search(searches_of, focus), _FOUND)

    def for_positives(rows) -> list[PositiveSearch]:
        return [PositiveSearch(r["vec_id"], r["label"], np.array(r["vector"], np.int64), positives) for r in rows]

    def for_negatives(rows) -> list[NegativeSearch]:
        return [NegativeSearch(r["vec_id"], r["label"], np.array(r["vector"], np.int64), [(p["positive_id"], p["score"]) for p in r["positives"]], negatives, band) for r in rows]

    near = _ranked(over_buckets(anchors, ["vec_id", "label", "vector"], for_positives), ["anchor_id"], positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct(F.col("other_id").alias("positive_id"), "score")).alias("positives"))
    with_positives = written(anchors.join(pairs, "vec_id"), "anchors-with-positives")
    found = over_buckets(with_positives, ["vec_id", "label", "vector", "positives"], for_negatives)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
