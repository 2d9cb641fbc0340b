"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text falls into groups, and tokens whose bytes overlap are linked. The more
often two ids are linked in the corpus, the better one stands for the other.

All steps work on Arrow columns. Token lists are flattened with their parent
indices, running sums of token lengths give the end of every token, and a hash
join on the ends brings both sides together: between two neighbouring ends lies
exactly one linked pair. A text is cut at single spaces first. No token of either
tokenizer crosses such a place, so each distinct piece is encoded and aligned once
for all documents of a batch, and short pieces are remembered for the next batches.
Links are counted per batch and the counts merged by
Spark; a second pass looks them up for each document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import written

#: A single space between two visible characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPACE = "▁"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others counted up from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Tokenizer A (byte-level BPE, JSON) and B (SentencePiece with byte fallback)."""

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        spelled = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = pa.array([bytes(alphabet.get(c, 0) for c in spelled.get(i, "")) for i in range(max(spelled) + 1)], pa.binary())
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)], pa.binary())
        splitter = json.loads(byte_level).get("pre_tokenizer") or {}
        by_words = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and self.a.normalizer is None
        # Pieces with a space behind another character would cross a cut.
        self.cuts = by_words and not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)

    def parts(self, text: str) -> list[str]:
        """The text behind one added space, cut where no token of A or B can cross."""
        spaced = " " + text
        return _CUT.split(spaced) if self.cuts else [spaced]

    def encode(self, parts: list[str], at_once: int = 20_000) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of each part by both tokenizers, few parts at a time: their Python objects
        take many times the room of the arrays."""
        kind, a, b = pa.list_(pa.int32()), [], []
        for start in range(0, len(parts), at_once):
            some = parts[start : start + at_once]
            a.append(pa.array([e.ids for e in self.a.encode_batch_fast(some, add_special_tokens=False)], kind))
            b.append(pa.array(self.b.encode([p[1:] for p in some], num_threads=1), kind))  # B adds the space itself
        return pa.concat_arrays(a or [pa.array([], kind)]), pa.concat_arrays(b or [pa.array([], kind)])


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _joined(values: pa.Array, lengths: np.ndarray, separator: str | bytes) -> pa.Array:
    return pc.binary_join(_lists(values, lengths), separator)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _token_ends(tokens: pa.ListArray, spelled: pa.Array, side: str) -> pa.Table:
    """Each token's id, place in the flat list and end, in bytes from the first part on."""
    flat = tokens.flatten()
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(spelled.take(flat)), pa.int64()))
    return pa.table({"end": ends, side: pc.cast(flat, pa.int64()), f"{side}_at": np.arange(len(flat)), f"{side}_part": pc.cast(pc.list_parent_indices(tokens), pa.int64())})


def align_parts(pair: TokenizerPair, parts: pa.Array) -> pa.Table:
    """One row per text part: the ``part``, whether both tokenizers give back its bytes (``same``), its
    numbers of tokens, groups and links, its groups as text, and its links ``a << 32 | b``. Parts that
    aren't the same have nulls."""
    a, b = pair.encode(parts.to_pylist())
    wanted, same = pc.cast(parts, pa.binary()), np.ones(len(parts), dtype=bool)
    for tokens, spelled in ((a, pair.a_bytes), (b, pair.b_bytes)):
        lengths = tokens.value_lengths().to_numpy(zero_copy_only=False)
        same &= pc.equal(_joined(spelled.take(tokens.flatten()), lengths, b""), wanted).to_numpy(zero_copy_only=False)
    a, b = a.filter(pa.array(same)), b.filter(pa.array(same))
    sides = _token_ends(a, pair.a_bytes, "a"), _token_ends(b, pair.b_bytes, "b")
    met = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    column = lambda name: met[name].combine_chunks() if met.num_rows else pa.array([], pa.int64())
    at = [column(f"{side}_at") for side in "ab"]
    both = pc.and_(pc.is_valid(at[0]), pc.is_valid(at[1]))
    of_part = pc.fill_null_backward(column("a_part")).to_numpy(zero_copy_only=False)
    covering = [pc.fill_null_backward(column(side)).to_numpy(zero_copy_only=False) for side in "ab"]
    good = int(same.sum())
    out = {"n_links": np.bincount(of_part, minlength=good), "n_groups": np.bincount(of_part[both.to_numpy(zero_copy_only=False)], minlength=good)}
    texts = []
    for side, tokens, places in (("a", a, at[0]), ("b", b, at[1])):
        out[f"n_{side}"] = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = places.filter(both).to_numpy(zero_copy_only=False)
        texts.append(_joined(pc.cast(tokens.flatten(), pa.string()), np.diff(ends, prepend=-1), ","))
    out["groups"] = _joined(pc.binary_join_element_wise(*texts, "|"), out["n_groups"], ";")
    out["links"] = _lists(pa.array((covering[0] << 32) | covering[1], pa.int64()), out["n_links"])
    found = pa.table(out)
    if good < len(parts):
        found = found.take(pa.array(np.cumsum(same) - 1, mask=~same))
    return found.append_column("part", parts).append_column("same", pa.array(same))


class PartAligner:
    """``align_parts`` that remembers the short parts seen last: most words of a text were in earlier texts."""

    def __init__(self, pair: TokenizerPair, most_kept: int = 200_000, most_bytes: int = 40) -> None:
        self.pair, self.most_kept, self.most_bytes = pair, most_kept, most_bytes
        self.known = align_parts(pair, pa.array([], pa.string()))

    def align(self, parts: pa.Array) -> pa.Table:
        """The rows of ``align_parts`` for distinct ``parts``."""
        at = pc.index_in(parts, value_set=self.known["part"].combine_chunks())
        is_new = at.is_null().to_numpy(zero_copy_only=False)
        places = np.where(is_new, len(self.known) + np.cumsum(is_new) - 1, at.fill_null(0).to_numpy(zero_copy_only=False))
        rows = pa.concat_tables([self.known, align_parts(self.pair, parts.filter(pa.array(is_new)))]).combine_chunks()
        found = rows.take(pa.array(places))
        unused = np.ones(len(self.known), dtype=bool)
        unused[places[~is_new]] = False
        kept = pa.concat_tables([found.filter(pc.less_equal(pc.binary_length(found["part"]), self.most_bytes)), self.known.filter(pa.array(unused))])
        self.known = kept.slice(0, self.most_kept).combine_chunks()
        return found


def align_texts(aligner: PartAligner, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """One row per text with the columns of ``_ALIGNED``."""
    cut = [aligner.pair.parts(t) if t else [] for t in texts]
    lengths = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
    coded = pa.array([p for parts in cut for p in parts], pa.string()).dictionary_encode()
    found = aligner.align(coded.dictionary)
    places = coded.indices.to_numpy(zero_copy_only=False)
    usable = _sums(~found["same"].to_numpy()[places], lengths) == 0
    # From here on only parts of usable texts count; texts without tokens have none.
    places = places[np.repeat(usable, lengths)]
    lengths = np.where(usable, lengths, 0)
    sums = {name: _sums(found[name].fill_null(0).to_numpy()[places], lengths) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups, links = (found[name].combine_chunks().take(pa.array(places)) for name in ("groups", "links"))
    groups, links = _joined(groups, lengths, ";").to_pylist(), links.flatten()
    per_pair = pa.table({"doc": np.repeat(np.arange(len(texts)), sums["n_links"]), "pair": links}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    per_pair = per_pair.sort_by([("doc", "ascending"), ("pair", "ascending")]).combine_chunks()
    distinct = np.bincount(per_pair["doc"].to_numpy(), minlength=len(texts))
    nested = [_lists(pa.concat_arrays(per_pair[name].chunks or [pa.array([], pa.int64())]), distinct) for name in ("pair", "count_all")]
    hashes = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string())
    return pa.RecordBatch.from_arrays([doc_ids, *[pa.array(sums[n], pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], hashes, *nested], names=[c.split()[0] for c in _ALIGNED.split(", ")])


def _chunks(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most this much text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = pa.table({"pair": batch["pairs"].flatten(), "n": batch["times"].flatten()})
        counts = flat.group_by("pair", use_threads=False).aggregate([("n", "sum")]).select(["pair", "n_sum"]).rename_columns(["pair", "n"])
        yield from counts.to_batches()


def _look_up(shared):
    """Add the counts of one share of the linked pairs to each document's sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = (np.frombuffer(b, t) for b, t in zip(shared.value, (np.int64, np.int64, bool), strict=True))
        for batch in batches:
            lengths = batch["pairs"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            asked, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, asked), max(0, len(pairs) - 1))
            times = times * (pairs[at] == asked) if len(pairs) else times * 0
            found = {"n_best": times * best[at], "count_sum": times * counts[at]} if len(pairs) else {"n_best": times, "count_sum": times}
            columns = {name: batch[name] for name in batch.schema.names}
            for name, values in found.items():
                columns[name] = pa.array(batch[name].to_numpy(zero_copy_only=False) + _sums(values, lengths), pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return add


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_model_path: str, most_bytes: int = 2_000_000, most_pairs: int = 4_000_000) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``.

    A is the byte-level tokenizer, B the SentencePiece model; both read the text
    behind one space, special tokens being plain text. ``n_links`` counts pairs of
    overlapping tokens. A pair of ids counts as often as it is linked in the whole
    corpus: ``count_sum`` adds this up over a document's links, and ``n_best`` counts
    the links whose pair is the most frequent one of its B id, ties included.
    ``groups_sha256`` hashes the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens: zeros and an empty hash. So have texts that
    a tokenizer changes, which can't be aligned. Null and repeated ids, repeated
    texts and empty tables are fine; ``doc_id`` is an integer, other columns are not read.

    At most ``most_pairs`` counts are sent to the tasks at once; when the corpus has
    more linked pairs, further passes look up the rest.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((Path(byte_level_path).read_text(encoding="utf-8"), Path(piece_model_path).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
        aligner = PartAligner(TokenizerPair(*models.value))
        for batch in batches:
            for chunk in _chunks(batch, most_bytes):
                yield align_texts(aligner, chunk["doc_id"], chunk["text"].to_pylist())
                pa.default_memory_pool().release_unused()  # workers live on and would keep it

    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(align, _ALIGNED), "aligned-tokens")
    counts = written(rows.select("pairs", "times").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "link-counts")
    b_id = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    # One row per id of B, so never more than its vocabulary has.
    best = F.broadcast(counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most")))
    judged = written(counts.join(best, b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "judged-links")
    shares = max(1, -(-judged.count() // most_pairs))
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("n_best", zero).withColumn("count_sum", zero)
    for share in range(shares):
        if share:
            rows = written(rows, "summed-links")
        part = judged.where(F.pmod(F.xxhash64("pair"), F.lit(shares)) == share).toPandas().sort_values("pair")
        shared = spark.sparkContext.broadcast(tuple(part[c].to_numpy(t).tobytes() for c, t in (("pair", np.int64), ("n", np.int64), ("best", bool))))
        rows = rows.mapInArrow(_look_up(shared), rows.schema)
    return rows.select(*[c.split()[0] for c in _RESULT.split(", ")])
