"""Document likelihood over a lattice of subword segmentations.

A word can be cut into the pieces of an existing subword vocabulary in many
ways. A forward recursion in log space adds up all of them, each weighted by
the probabilities of its pieces, and so gives the word's marginal probability.
Words of the training documents are arcs of the lattice too: such an arc spans
its whole word and weighs by the word's count, and the share of new words among
the tokens is left to the pieces:

    P(word) = (count + V * P_pieces(word)) / (N + V)

with N training tokens and V distinct ones. A document's probability is the
product over its words and one end token.

The vocabulary is a SentencePiece model file. Its pieces carry merge ranks
rather than probabilities, so the probabilities of the given pieces are
estimated from the training words; the vocabulary itself never changes.

Texts are read once. Each task turns its documents into blocks: a list of
distinct words, and the documents as places in that list. Per block, each word
meets the corpus-wide word table once, so what is shuffled is a block's
vocabulary rather than its tokens, and no word is hot.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import id_text, with_id_type, written

#: Stands for the end of a document; no word can contain a space.
END = b" "
BOUNDARY = "▁"
#: Lower-cases A-Z and turns the other word separators into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces and the control characters 9 to 13, A-Z in lower case."""
    return [w for w in (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split(b" ") if w]


@dataclass
class PieceLattice:
    """Log probabilities of vocabulary pieces and of single bytes for characters outside it."""

    pieces: dict[str, float]
    byte: list[float]
    longest: int

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the sum over all segmentations of ``word``."""
        text = BOUNDARY + word
        pieces, longest = self.pieces, self.longest
        forward = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            last = text[end - 1]
            total = forward[end - 1] + sum(self.byte[b] for b in last.encode("utf-8", "surrogatepass"))
            for start in range(max(0, end - longest), end):
                weight = pieces.get(text[start:end])
                if weight is not None:
                    path = forward[start] + weight
                    low, high = (path, total) if path < total else (total, path)
                    total = high + math.log1p(math.exp(low - high))
            forward[end] = total
        return forward[-1]


BLOCK_SCHEMA = "block_id string, words array<binary>, counts array<long>, held_out binary, lengths binary, places binary"


def _encode_blocks(block_tokens: int):
    """Blocks of at least ``block_tokens`` tokens, or what a task has left.
    ``counts`` are those of training documents; ids follow in ``doc_ids``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def fresh() -> tuple:
            index: defaultdict[bytes, int] = defaultdict()
            index.default_factory = index.__len__
            return index, [], [], []

        def block() -> pd.DataFrame:
            lengths = np.array([len(p) for p in places], dtype=np.int32)
            flat, out = np.concatenate(places), np.array(held_out, dtype=bool)
            counts = np.bincount(flat[np.repeat(~out, lengths)], minlength=len(index))
            # The id is written once with its block, so it need not be the same when a task is repeated.
            return pd.DataFrame(
                {"block_id": [uuid.uuid4().hex], "words": [list(index)], "counts": [counts], "held_out": [out.tobytes()], "lengths": [lengths.tobytes()], "places": [flat.tobytes()], "doc_ids": [ids]}
            )

        (index, places, held_out, ids), pending = fresh(), 0
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"], strict=True):
                words = words_of(text)
                words.append(END)
                places.append(np.fromiter(map(index.__getitem__, words), dtype=np.int32, count=len(words)))
                held_out.append(out)
                ids.append(doc_id)
                pending += len(words)
                if pending >= block_tokens:
                    yield block()
                    (index, places, held_out, ids), pending = fresh(), 0
        if places:
            yield block()

    return encode


def fit_pieces(words: DataFrame, vocabulary: str, smooth: float = 0.1) -> PieceLattice:
    """Piece probabilities from how the vocabulary cuts the training words
    (``word, n``). One row per piece, at most the vocabulary's size, is collected."""
    model = open(vocabulary, "rb").read()
    shared = words.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        counts = np.zeros(processor.get_piece_size())
        for batch in batches:
            texts = [bytes(w).decode("utf-8", "replace") for w in batch["word"]]
            ids = processor.encode(texts, num_threads=1)
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            flat = np.fromiter((i for row in ids for i in row), dtype=np.int64, count=int(sizes.sum()))
            counts += np.bincount(flat, np.repeat(batch["n"].to_numpy(float), sizes), len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": used, "n": counts[used]})

    found = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word", "n").mapInPandas(cut, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = np.full(processor.get_piece_size(), smooth)
    for row in sorted(found, key=lambda r: r["piece"]):
        counts[row["piece"]] += round(row["n"])
    logs = np.log(counts / counts.sum())
    pieces, bytes_ = {}, [float(logs.min())] * 256
    for i in range(len(counts)):
        if processor.is_byte(i):
            bytes_[int(processor.id_to_piece(i)[3:-1], 16)] = float(logs[i])
        elif not (processor.is_control(i) or processor.is_unknown(i)):
            pieces[processor.id_to_piece(i)] = float(logs[i])
    return PieceLattice(pieces, bytes_, max(map(len, pieces)))


def _score_block(tokens: int, distinct: int):
    def score(blocks: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        block, words = blocks.iloc[0], words.sort_values("place")
        known, log_pieces = words["n"].to_numpy(float), words["log_pieces"].to_numpy(float)
        base = np.log10((known + 1) / (tokens + distinct + 1))
        if tokens:
            inner = np.logaddexp(np.log(np.maximum(known, 1e-300)), math.log(distinct) + log_pieces) / math.log(10) - math.log10(tokens + distinct)
        else:
            inner = log_pieces / math.log(10)
        lengths, places = np.frombuffer(block["lengths"], np.int32), np.frombuffer(block["places"], np.int32)
        first = np.cumsum(lengths) - lengths
        out = pd.DataFrame({"doc_id": list(block["doc_ids"]), "held_out": np.frombuffer(block["held_out"], bool), "n_tokens": lengths.astype("int64")})
        out["n_known"] = np.add.reduceat((known > 0).astype("int64")[places], first)
        out["train_tokens"] = tokens
        out["base_score"], out["score"] = np.add.reduceat(base[places], first), np.add.reduceat(inner[places], first)
        return out

    return score


def score_likelihood(docs: DataFrame, vocabulary: str, block_tokens: int = 4_000_000) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of single words with one added to every count. One document in seven,
    by the checksum of its id, is held out and not learned from. Tokens are the
    words, A-Z in lower case, and one end; ``n_known`` counts those seen in
    training. A null text has no words. An empty table gives an empty result; a row
    that repeats an id is scored like any other. Only ``doc_id`` and ``text`` are read.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    encoded = docs.select(id_text("doc_id"), "text", held_out.alias("held_out"))
    blocks = written(encoded.mapInPandas(_encode_blocks(block_tokens), f"{BLOCK_SCHEMA}, doc_ids array<string>"), "token-blocks")
    words = blocks.select("block_id", F.posexplode("words").alias("place", "word"))
    counted = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("x")).select(F.col("x.words").alias("word"), F.col("x.counts").alias("n"))
    counts = written(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    shared = docs.sparkSession.sparkContext.broadcast(fit_pieces(counts, vocabulary))

    def add_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = shared.value
        end = math.log(0.5 / (tokens + 1))
        for batch in batches:
            batch["log_pieces"] = [end if w == END else lattice.log_probability(w.decode("utf-8", "replace")) for w in map(bytes, batch["word"])]
            yield batch

    weighted = counts.mapInPandas(add_pieces, "word binary, n long, log_pieces double")
    wanted = words.join(weighted, "word").select(F.col("block_id").alias("of_block"), "place", "n", "log_pieces")
    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = blocks.drop("words", "counts").groupBy("block_id").cogroup(wanted.groupBy("of_block")).applyInPandas(_score_block(tokens, distinct), schema)
    return with_id_type(scored, "doc_id", docs)
