"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source is dealt into blocks of about ``block_words`` words by a hash of
the document's id, text and source, which is a random permutation that every run repeats. A
source's target becomes an exact quota of blocks: whole passes over all its
blocks, then blocks in order until the rest is used up, the last one in part.

The quotas are divided among output shards by a binary tree. At each node the
left half of the shards draws its blocks from the node's quotas without
replacement (a multivariate hypergeometric draw), the right half gets what is
left. Every node's draw is seeded by its place in the tree, so a shard walks
from the root to its leaf alone and all shards agree. Blocks of a shard are
then shuffled document by document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import id_text, join_smaller, row_key, with_id_type, written

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks whose running totals are summed together, so that no task orders all blocks of a source.
BLOCKS_PER_SPAN = 1000


@dataclass(frozen=True)
class SourcePlan:
    source: str | None
    words: int
    target: float
    blocks: int

    @property
    def passes(self) -> int:
        return int(self.target // self.words) if self.words else 0

    @property
    def rest(self) -> float:
        """Words to take beyond the whole passes."""
        return self.target - self.passes * self.words


def share_by_weight(sizes: Sequence[int], weights: Sequence[float], most_repeats: int) -> list[float]:
    """Targets that add up to all sizes, in proportion to the weights. A target
    stops at ``most_repeats`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last draw of each source that ``shard`` gets."""
    first, left, low, high = np.zeros_like(quotas), quotas.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        total = int(left.sum())
        drawn = rng.multivariate_hypergeometric(left, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            left, high = drawn, middle
        else:
            first, left, low = first + drawn, left - drawn, middle
    return first, first + left


def _blocks_of_shards(plans: list[SourcePlan], taken_blocks: dict[int, int], shards: int, seed: int):
    quotas = np.array([p.passes * p.blocks + taken_blocks.get(i, 0) for i, p in enumerate(plans)], dtype=np.int64)
    blocks = np.array([p.blocks for p in plans], dtype=np.int64)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                start, end = shard_quotas(quotas, shards, int(shard), seed)
                source = np.repeat(np.arange(len(quotas)), end - start)
                draw = np.concatenate([np.arange(a, b) for a, b in zip(start, end, strict=True)] or [np.zeros(0, np.int64)])
                yield pd.DataFrame({"source_no": source, "block": draw % blocks[source], "pass": draw // blocks[source], "shard": int(shard)})

    return walk


def _take_documents(block: pd.DataFrame) -> pd.DataFrame:
    """Give each document of one block its shards: all whole passes, and the
    last pass for the documents that fit into what the block may still give."""
    block = block.sort_values(["place", "doc_id", "size"], kind="stable")
    shards = list(block["shards"].iloc[0]) if block["shards"].iloc[0] is not None else []
    passes, left = int(block["passes"].iloc[0]), float(block["rest_here"].iloc[0])
    sizes = block["size"].to_numpy()
    extra = np.zeros(len(block), dtype=bool)
    for i, size in enumerate(sizes):
        if size <= left:
            extra[i] = True
            left -= size
    waiting = np.where(extra, np.iinfo(np.int64).max, sizes)
    nearest = int(waiting.argmin())
    if left > 0 and waiting[nearest] - left < left:
        extra[nearest] = True
    extra &= len(shards) > passes
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "source_no": block["source_no"],
            "shards": [shards[: passes + int(x)] for x in extra],
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 1_000_000,
    blocks_per_shard: int = 64,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, shards``.

    ``size`` counts the words of the text (null: 0). ``shards`` lists the output
    shards that get the document, one entry per repeat; an empty list leaves it
    out. Sources are ordered by code point, a null source last, and weigh
    ``weights`` in turn. Targets add up to all words; none is above
    ``most_repeats`` times its source. A source's taken words miss its target
    by less than its smallest left-out document. An empty table gives an empty
    result. Only ``doc_id``, ``source`` and ``text`` are read.

    One row per source (not per document) goes through the driver program.
    """
    return _mix_sizes(_sizes(docs, docs["doc_id"]), weights, most_repeats, block_words, blocks_per_shard, seed)


def _mix_key(docs: DataFrame) -> Column:
    """Decides a document's place in the mix: its id, text and source."""
    return F.xxhash64(row_key(docs), docs["source"].isNull(), docs["source"])


def _sizes(docs: DataFrame, name: Column) -> DataFrame:
    """``doc_id, mix_key, source, size`` of every document, called ``name``."""
    words = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(WORD)).cast("long")
    return docs.select(name.alias("doc_id"), _mix_key(docs).alias("mix_key"), docs["source"].cast("string").alias("source"), words.alias("size"))


def _mix_sizes(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, block_words: int = 1_000_000, blocks_per_shard: int = 64, seed: int = 17
) -> DataFrame:
    spark, sizes = sizes.sparkSession, written(sizes, "word-counts")
    totals = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_by_weight([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most_repeats)
    plans = [SourcePlan(s, totals[s], t, max(1, -(-totals[s] // block_words))) for s, t in zip(names, targets, strict=True)]
    sources = spark.createDataFrame(
        [(i, p.source, p.words, p.target, p.blocks, p.passes, p.rest) for i, p in enumerate(plans)],
        "source_no long, name string, source_size long, target double, blocks long, passes int, rest double",
    )

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mix_key"), 11) / F.lit(float(2**53))
    placed = (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("place", place)
        .withColumn("block", F.floor(F.col("place") * F.col("blocks")))
        .withColumn("span", F.floor(F.col("block") / BLOCKS_PER_SPAN))
    )
    block_words_ = placed.groupBy("source_no", "span", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("passes").alias("passes"))
    spans = block_words_.groupBy("source_no", "span").agg(F.sum("words").alias("span_words"))
    before_span = F.sum("span_words").over(Window.partitionBy("source_no").orderBy("span")) - F.col("span_words")
    before = F.sum("words").over(Window.partitionBy("source_no", "span").orderBy("block")) - F.col("words")
    budget = written(
        block_words_.withColumn("before", before)
        .join(spans.withColumn("before_span", before_span), ["source_no", "span"])
        .withColumn("rest_here", F.greatest(F.lit(0.0), F.least(F.col("words").cast("double"), F.col("rest") - F.col("before") - F.col("before_span"))))
        .select("source_no", "block", "passes", "rest_here"),
        "block-budgets",
    )
    # Blocks without documents hold no words; they count as drawn only before the last one in use.
    last_block = {r["source_no"]: r["n"] for r in budget.where("rest_here > 0").groupBy("source_no").agg((F.max("block") + 1).alias("n")).collect()}
    draws = sum(p.passes * p.blocks + last_block.get(i, 0) for i, p in enumerate(plans))
    shards = max(1, -(-draws // blocks_per_shard))
    dealt = (
        spark.range(shards)
        .mapInPandas(_blocks_of_shards(plans, last_block, shards, seed), "source_no long, block long, pass long, shard int")
        .groupBy("source_no", "block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("shards"))
    )
    taken = (
        placed.select(id_text("doc_id"), "size", "place", "source_no", "block")
        .join(budget.join(dealt, ["source_no", "block"], "left"), ["source_no", "block"])
        .groupBy("source_no", "block")
        .applyInPandas(_take_documents, "doc_id string, size long, source_no long, shards array<int>")
    )
    return with_id_type(taken, "doc_id", sizes).join(sources, "source_no").select("doc_id", "size", F.col("name").alias("source"), "source_size", "target", "shards")


def mixed_documents(docs: DataFrame, seed: int = 17, **mix) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeated as often as the mix
    takes them, each shard's documents together and in random order.

    Rows are told apart by id, text and source, so null and repeated ids lose or multiply
    nothing. Rows that repeat all three are taken together, each equally often.
    All columns are kept, whatever their names."""
    key = _mix_key(docs)
    sizes = _sizes(docs, key).groupBy("doc_id", "mix_key", "source").agg(F.sum("size").alias("size"))
    repeats = written(_mix_sizes(sizes, seed=seed, **mix).select("doc_id", F.posexplode("shards").alias("repeat_no", "shard_no")), "repeats")
    return (
        join_smaller(docs.select(key.alias("doc_id"), F.struct(*(docs[c] for c in docs.columns)).alias("document")), repeats, "doc_id")
        .repartition("shard_no")
        .sortWithinPartitions("shard_no", F.xxhash64(F.lit(seed), "doc_id", "repeat_no"))
        .select("document.*")
    )
