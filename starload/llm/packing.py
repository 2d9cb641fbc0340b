"""Packing documents into training sequences of several permitted lengths.

Documents are dealt by a hash of their id into groups of about
``group_words`` words, and each group is packed on its own from lengths alone.
Longest first, a piece goes into the open sequence that it fills best. When
none has room, a new sequence is opened at the length with the least expected
cost per word: what it costs, over what the piece and the words still waiting
can fill. At the end every sequence shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import id_text, with_id_type, written

WORD = r"[^\x20\x09-\x0D]+"


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int], overhead: float) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each length (none above the largest capacity), and each bin's capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    waiting = sum(lengths)
    bin_of, offset_of = [0] * len(lengths), [0] * len(lengths)
    room: list[tuple[int, int]] = []  # (free words, bin), ascending: the first that fits is the best fit
    opened, used = [], []
    for i in order:
        n = lengths[i]
        waiting -= n
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            size = min((c for c in capacities if c >= n), key=lambda c: ((c + overhead) / min(c, n + waiting) if n else c, c))
            free, b = size, len(opened)
            opened.append(size)
            used.append(0)
        bin_of[i], offset_of[i] = b, used[b]
        used[b] += n
        if free > n:
            insort(room, (free - n, b))
    return bin_of, offset_of, [capacities[bisect_left(capacities, u)] for u in used]


def _pack_group(capacities: Sequence[int], overhead: float):
    largest = max(capacities)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_words", "doc_id"], kind="stable")
        sizes = group["n_words"].to_numpy()
        pieces = np.maximum(1, -(-sizes // largest))
        row = np.repeat(np.arange(len(group)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
        length = np.minimum(sizes[row] - start, largest)
        bins, offsets, sized = pack_lengths(length.tolist(), capacities, overhead)
        out = pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[row], "first_word": start, "n_words": length})
        out["bin_id"] = (int(group["group_no"].iloc[0]) << 32) + np.array(bins, dtype=np.int64)
        out["bin_words"] = np.array(sized, dtype=np.int64)[bins]
        out["offset"] = np.array(offsets, dtype=np.int64)
        return out

    return pack


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 16.0,
    group_words: int = 4_000_000,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, first_word, n_words, bin_id,
    bin_words, offset``.

    Documents are whole unless longer than the largest capacity; those are cut
    into pieces of that length and a rest. ``bin_words`` is the final length of
    the sequence, ``offset`` the piece's place in it. ``overhead`` is the fixed
    cost of a sequence, in words. Null and empty texts have no words; each
    gets one row with ``n_words`` 0. An empty table gives an empty result; rows that repeat
    an id are packed one by one. Only ``doc_id`` and ``text`` are read.
    """
    lengths = written(
        docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")),
        "document-lengths",
    )
    n, words = lengths.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    groups = max(1, -(-words // group_words), -(-n // 200_000))
    grouped = lengths.withColumn("group_no", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(groups)))
    schema = "doc_id string, first_word long, n_words long, bin_id long, bin_words long, offset long"
    packed = grouped.select("group_no", id_text("doc_id"), "n_words").groupBy("group_no").applyInPandas(_pack_group(capacities, overhead), schema)
    return with_id_type(packed, "doc_id", docs)
