"""Token alignment against a plain-Python version that encodes whole texts."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from starload.llm.token_alignment import PartAligner, TokenizerPair, align_parts, align_tokenizers, byte_level_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def brute_force(texts):
    a_tokenizer = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    alphabet = byte_level_alphabet()
    spelled = {i: bytes(alphabet[c] for c in t) for t, i in a_tokenizer.get_vocab().items() if all(c in alphabet for c in t)}
    aligned = []
    for text in texts:
        wanted = (" " + (text or "")).encode()
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokenizer.encode(text or "")
        b_bytes = [bytes([int(b_tokenizer.id_to_piece(i)[3:-1], 16)]) if b_tokenizer.is_byte(i) else b_tokenizer.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelled[i] for i in a) != wanted or b"".join(b_bytes) != wanted:
            aligned.append(([], [], [], []))
            continue
        owner_a = [n for n, i in enumerate(a) for _ in spelled[i]]
        owner_b = [n for n, piece in enumerate(b_bytes) for _ in piece]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b, strict=True)))]
        ends = {n for n in range(1, len(wanted)) if owner_a[n] != owner_a[n - 1] and owner_b[n] != owner_b[n - 1]} | {len(wanted)}
        groups, start = [], 0
        for end in sorted(ends):
            ids = ([tokens[n] for n in sorted(set(owner[start:end]))] for tokens, owner in ((a, owner_a), (b, owner_b)))
            groups.append("|".join(",".join(map(str, side)) for side in ids))
            start = end
        aligned.append((a, b, links, groups))
    counts = Counter(pair for *_, links, _ in aligned for pair in links)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for a, b, links, groups in aligned:
        best = sum(counts[pair] == most[pair[1]] for pair in links)
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(links), best, sum(counts[pair] for pair in links), digest


def test_alignment_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    strange = [chr(c) for c in [*range(1, 0x180), *range(0x2000, 0x2070), 0x3000, 0xFEFF, 0x1F600, 0x4E2D, 0x0301, 0x85, 0x1680]]
    texts = ["the cat's hat", "the cat's hat", None, "", " ", "  a   b ", "x\n y\n  z\t w ", "<|endoftext|> <s> </s> <unk> <0x0A>", "a ▁ b", "café à la carte 12 345", "x" * 3000]
    texts += ["".join(rng.choice([*strange, " ", " ", "a", "th"], 200)) for _ in range(60)]
    texts.append(" ".join("".join(rng.choice(["th", "er", "ing", "qu", "."], 3)) for _ in range(20_000)))
    rows = [(None if i == 1 else 2**53 + i, t, "own column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    want = sorted(((i or 0, *row) for (i, _, _), row in zip(rows, brute_force(texts), strict=True)))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for most_pairs in (4_000_000, 10_000):
        got = align_tokenizers(docs, BYTE_LEVEL, PIECES, most_bytes=20_000, most_pairs=most_pairs).collect()
        assert sorted((r["doc_id"] or 0, *[r[c] for c in columns]) for r in got) == want
    assert align_tokenizers(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_parts_of_earlier_texts_are_not_encoded_again():
    with open(BYTE_LEVEL, encoding="utf-8") as a, open(PIECES, "rb") as b:
        pair = TokenizerPair(a.read(), b.read())
    encoded, encode = [], pair.encode
    pair.encode = lambda parts: encoded.extend(parts) or encode(parts)
    aligner = PartAligner(pair, most_kept=4)
    # The part with a combining accent is changed by one tokenizer, the long one isn't remembered.
    batches = [[" the", " cat", " cafe\u0301", " " + "x" * 50], [" cat", " hat", " cafe\u0301"], [" " + "x" * 50, " the", " hat"], [" sat", " on", " mats", " cat"], [" the"]]
    expected_new = [4, 1, 1, 3, 1]
    for parts, new in zip(batches, expected_new, strict=True):
        encoded.clear()
        got = aligner.align(pa.array(parts))
        assert len(encoded) == new
        assert got.to_pylist() == align_parts(pair, pa.array(parts)).to_pylist()
