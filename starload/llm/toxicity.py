"""Toxic language by a subsequence string kernel with Nystrom landmarks.

The kernel compares two words by the three-letter subsequences they share. A
subsequence may skip letters, up to a span of five, and counts less the more it
skips, so a word with inserted letters or changed endings stays close to the
original. Punctuation and digits inside a word are ignored, and single letters
that stand apart are read as one word.

A support vector machine is trained on the words of labelled documents, which
are represented by their kernel values with a set of landmark words. Its
decision is linear in the subsequences, so it folds into one table of weights.
Scoring slides the six gap patterns over a text and adds up weights word by
word. Cost is linear in the text, however long.

Two such tables are learned. One knows insults that clean texts never hold: the
worst word decides. The other knows words that clean texts hold too, but by far
more seldom: their share of the text's words decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import id_text, with_id_type
from starload.llm.training_rows import held_out, training_documents

#: Offsets of the second and third letter, and the penalty for skipped letters.
GAP_DECAY = 0.5
PATTERNS = tuple((a, b, GAP_DECAY ** (b - 2)) for b in (2, 3, 4) for a in range(1, b))
LETTER_BITS = 6
TABLE_SIZE = 1 << (3 * LETTER_BITS)
DROPPED = 255
#: Letters of a word that are judged together. A longer run, such as encoded
#: data, counts by its worst stretch, less what the worst of so many stretches exceeds others by chance.
STRETCH = 24


def _letter_codes() -> np.ndarray:
    """Code of each UTF-8 byte: 0 white space, 1-26 letters in either case,
    27-58 the last byte of other letters (upper and lower case agree for
    accented Latin letters), DROPPED for the rest."""
    codes = np.full(256, DROPPED, dtype=np.uint8)
    codes[[9, 10, 11, 12, 13, 32]] = 0
    codes[65:91] = codes[97:123] = np.arange(1, 27)
    codes[128:192] = 27 + (np.arange(128, 192) & 31)
    return codes


_CODES = _letter_codes()


def letters_of(text: str | None) -> np.ndarray:
    """The text as letter codes, each word between zeros."""
    raw = _CODES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    codes = np.concatenate([[0], raw[raw != DROPPED], [0]]).astype(np.int32)
    gap = codes == 0
    if len(codes) > 5:
        alone = np.zeros(len(codes), dtype=bool)
        alone[1:-1] = gap[:-2] & gap[2:] & ~gap[1:-1]
        joint = np.zeros(len(codes), dtype=bool)
        joint[1:-1] = gap[1:-1] & alone[:-2] & alone[2:]
        codes = codes[~joint]
    return codes


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first places, table entries and penalty. The zero
    before a word takes part, so beginnings count; no pattern crosses a word's end."""
    word = np.cumsum(codes == 0)
    for a, b, weight in PATTERNS:
        if len(codes) > b:
            inside = np.flatnonzero(word[b:] == word[:-b])
            yield inside, (codes[inside] << (2 * LETTER_BITS)) | (codes[inside + a] << LETTER_BITS) | codes[inside + b], weight


@dataclass
class WordModel:
    """Weights of subsequences; words whose sum and ``bias`` are above 0 are insults."""

    weights: np.ndarray
    bias: float

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """One value per zero in ``codes``: that of the word behind it."""
        sums = np.zeros(len(codes), dtype=np.float32)
        for at, entries, weight in subsequences(codes):
            sums[at] += np.float32(weight) * self.weights[entries]
        start = np.flatnonzero(codes == 0)
        end = np.append(start[1:], len(codes))
        total = np.add.reduceat(sums, start)
        for i in np.flatnonzero(end - start > STRETCH):
            running = np.concatenate([[0.0], np.cumsum(sums[start[i] : end[i]], dtype=float)])
            stretches = running[STRETCH:] - running[:-STRETCH]
            total[i] = stretches.max() - stretches.std() * np.sqrt(2 * np.log(len(running) / STRETCH))
        return total + self.bias


@dataclass
class ToxicityModel:
    """``worst`` judges a text by its worst word, ``often`` by the share of insults
    among its words, which is high from ``share`` on."""

    worst: WordModel
    often: WordModel
    share: float

    def insult_share(self, codes: np.ndarray) -> float:
        words = np.count_nonzero((codes[:-1] == 0) & (codes[1:] != 0))
        return float(np.count_nonzero(self.often.margins(codes) > 0) / (words + 10))

    def score(self, text: str | None) -> float:
        codes = letters_of(text)
        evidence = max(4 * float(self.worst.margins(codes).max()), 4 * (self.insult_share(codes) / self.share - 1))
        return float(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))


_NOT_LETTERS = re.compile(r"[^\w\s]|[\d_]")


#: Finds no insult in any word.
NOTHING = WordModel(np.zeros(TABLE_SIZE, dtype=np.float32), -5.0)


def _words(text: str | None) -> set[str]:
    return set(_NOT_LETTERS.sub("", (text or "").lower()).split())


def _entries(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse feature vector of each word: table entries and their values."""
    out = []
    for word in words:
        values: Counter[int] = Counter()
        for _, entries, weight in subsequences(letters_of(word)):
            for entry in entries.tolist():
                values[entry] += weight
        out.append((np.fromiter(values, dtype=np.int64, count=len(values)), np.fromiter(values.values(), dtype=float, count=len(values))))
    return out


def _kernel(words: list[tuple[np.ndarray, np.ndarray]], landmarks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Kernel values of words with landmarks, the latter of unit length."""
    out = np.zeros((len(words), len(landmarks)))
    table = np.zeros(TABLE_SIZE)
    where = np.concatenate([np.full(len(e), i) for i, (e, _) in enumerate(words)] or [np.zeros(0, int)]).astype(int)
    entries = np.concatenate([e for e, _ in words] or [np.zeros(0, int)]).astype(int)
    values = np.concatenate([v for _, v in words] or [np.zeros(0)])
    for j, (e, v) in enumerate(landmarks):
        table[e] = v / max(1e-9, np.sqrt((v**2).sum()))
        out[:, j] = np.bincount(where, values * table[entries], len(words))
        table[e] = 0
    return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.
    The last column of ``x`` is the constant and is not penalised."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        active = y * (x @ w) < 1
        a, c = x[active], cost[active]
        new = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _parts(words: set[str]) -> set[str]:
    """All groups of five characters in the words, their ends included."""
    return {f" {w} "[i : i + 5] for w in words for i in range(max(1, len(w) - 2))}


def without_copies(bags: list[set[str]]) -> list[set[str]]:
    """Texts that share their three words of smallest checksum are taken for
    copies of each other; one of them stays, so that copies don't pass for evidence."""
    return list({tuple(nsmallest(3, (crc32(w.encode("utf-8", "surrogatepass")) for w in bag))): bag for bag in bags}.values())


def telling_parts(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Word parts that toxic texts hold more often than chance explains.

    A part counts when its log-likelihood ratio exceeds the logarithm of the
    number of parts, so about one is expected to pass by chance."""
    toxic, clean = without_copies(toxic), without_copies(clean)
    here, there = Counter(), Counter()
    for bag in toxic:
        here.update(_parts(bag))
    parts = len(here)
    here = Counter({part: n for part, n in here.items() if n > 3})
    for bag in clean:
        there.update(_parts(bag) & here.keys())
    share = len(toxic) / (len(toxic) + len(clean))
    least = np.log(parts + 1)

    def ratio(n: int, m: int) -> float:
        if n / (n + m) <= share:
            return 0.0
        return n * np.log(n / ((n + m) * share)) + (m * np.log(m / ((n + m) * (1 - share))) if m else 0.0)

    return {part for part, n in here.items() if there[part] * 20 <= n and ratio(n, there[part]) > least}


def frequent_parts(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Word parts that are at least four times as frequent among the words of toxic texts.

    Each text counts a word once. The log-likelihood ratio must reach twice the logarithm
    of the number of parts, as the words of one text don't occur independently."""
    toxic, clean = without_copies(toxic), without_copies(clean)
    here, texts, there = Counter(), Counter(), Counter()
    for bag in toxic:
        parts = Counter(part for word in bag for part in _parts({word}))
        here.update(parts)
        texts.update(parts.keys())
    for bag in clean:
        there.update(part for word in bag for part in _parts({word}) if texts[part] > 3)
    words, others = sum(map(len, toxic)), sum(map(len, clean))
    share = words / max(1, words + others)

    def ratio(n: int, m: int) -> float:
        return n * np.log(n / ((n + m) * share)) + (m * np.log(m / ((n + m) * (1 - share))) if m else 0.0)

    return {p for p, n in here.items() if texts[p] > 3 and n * others >= 4 * (there[p] + 1) * words and ratio(n, there[p]) > 2 * np.log(len(here) + 1)}


def _fit_words(insults: list[str], harmless: list[str], landmarks: int) -> WordModel:
    """Train on the insults and some of the harmless words, in random order.
    Harmless words that come out worst join the training set in further rounds."""
    all_harmless = letters_of(" ".join(harmless))
    plus = _entries(insults[:3000])
    first = range(min(6000, len(harmless)))
    entries = dict(zip(first, _entries([harmless[i] for i in first]), strict=True))
    model = NOTHING
    for _ in range(5):
        negative = list(entries.values())
        marks = plus[: landmarks // 2] + negative[-(landmarks // 2) :]
        inner = _kernel(marks, marks)
        inner /= np.array([max(1e-9, np.sqrt((v**2).sum())) for _, v in marks])[:, None]
        values, vectors = np.linalg.eigh(inner)
        good = values > 1e-6
        whiten = vectors[:, good] / np.sqrt(values[good])
        x = _kernel(plus + negative, marks) @ whiten
        y = np.concatenate([np.ones(len(plus)), -np.ones(len(negative))])
        w = _squared_hinge(np.column_stack([x, np.ones(len(x))]), y, np.where(y > 0, 10.0, 1.0))
        weights = np.zeros(TABLE_SIZE)
        for a, (e, v) in zip(whiten @ w[:-1], marks, strict=True):
            weights[e] += a * v / max(1e-9, np.sqrt((v**2).sum()))
        model = WordModel(weights.astype(np.float32), float(w[-1]))
        margins = model.margins(all_harmless)[: len(harmless)]
        fresh = [int(i) for i in np.argsort(-margins)[:2000] if margins[i] > -0.9 and int(i) not in entries]
        if not fresh:
            break
        entries.update(zip(fresh, _entries([harmless[i] for i in fresh]), strict=True))
    return model


def fit_toxicity_model(texts: list[str | None], labels: np.ndarray, landmarks: int = 600, seed: int = 3) -> ToxicityModel:
    """Train on labelled texts. Without toxic and clean examples every text scores low.

    The label belongs to a text, the insult to a word: the toxic texts' words that hold a
    telling or frequent part stand for insults, the words of clean texts stand against.
    """
    bags = [_words(t) for t in texts]
    toxic = [bag for bag, label in zip(bags, labels, strict=True) if label]
    clean = [bag for bag, label in zip(bags, labels, strict=True) if not label]
    model = ToxicityModel(NOTHING, NOTHING, 1.0)
    if not toxic or not clean:
        return model
    harmless = set().union(*clean)
    others = sorted(harmless)
    np.random.default_rng(seed).shuffle(others)
    others = [w for w in others if len(w) > 1]

    def insults(parts: set[str], known: set[str]) -> list[str]:
        found = Counter(w for bag in toxic for w in bag - known if not parts.isdisjoint(_parts({w})))
        return sorted(found, key=lambda w: (-found[w], w))

    never_clean = insults(telling_parts(toxic, clean), harmless)
    codes = [letters_of(t) for t in texts]
    if never_clean:
        model.worst = _fit_words(never_clean, others, landmarks)
        # The cut lies in the widest gap that leaves few training texts on the wrong side, close to the
        # toxic texts: their margins are alike, while unseen clean words may come out worse than these.
        worst_words = np.array([model.worst.margins(c).max() for c in codes])
        order = np.argsort(worst_words)
        wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1, -1))])
        best = np.flatnonzero(wrong <= wrong.min() + len(texts) / 200)
        ranked = np.concatenate([[worst_words.min() - 1], worst_words[order], [worst_words.max() + 1]])
        cut = max(best, key=lambda i: ranked[i + 1] - ranked[i])
        model.worst.bias -= float(0.15 * ranked[cut] + 0.85 * ranked[cut + 1])
    parts = frequent_parts(toxic, clean)
    rarely_clean = insults(parts, set())
    if rarely_clean:
        model.often = _fit_words(rarely_clean, [w for w in others if parts.isdisjoint(_parts({w}))], landmarks)
        shares = np.array([model.insult_share(c) for c in codes])
        # At most one clean training text in 400 lies above the cut.
        model.share = max(0.005, 1.05 * float(np.quantile(shares[labels == 0], 1 - 1 / 400, method="higher")))
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 2_000) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents of each class. One task
    gathers these and trains; only the finished weights return."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}, dtype=object), *batches]).sort_values("doc_id")
        model = fit_toxicity_model(list(rows["text"]), rows["label"].to_numpy(float))
        tables = [model.worst, model.often]
        yield pd.DataFrame({"weights": [t.weights.tobytes() for t in tables], "bias": [t.bias for t in tables], "share": model.share, "table": [0, 1]})

    sample = training_documents(docs, labels, "toxic", most_rows).select("doc_id", "text", "label")
    found = sample.repartition(1).mapInPandas(fit, "weights binary, bias double, share double, table int").collect()
    if not found:
        return fit_toxicity_model([], np.zeros(0))
    worst, often = (WordModel(np.frombuffer(bytes(r["weights"]), dtype=np.float32), r["bias"]) for r in sorted(found, key=lambda r: r["table"]))
    return ToxicityModel(worst, often, found[0]["share"])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_rows: int = 2_000) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` runs from 0 to 1 and comes from the whole text alone; ``predicted``
    is 1 from ``threshold`` on. Labels of held-out documents are not learned
    from. Null texts count as empty and score low. With no toxic or no clean
    label every document scores low. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_toxicity_model(docs, labels, most_rows))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            value = np.array([model.score(t) for t in batch["text"]], dtype=float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": value, "predicted": (value >= threshold).astype("int32")})

    scored = docs.select(id_text("doc_id"), "text", held_out().alias("held_out")).mapInPandas(score, "doc_id string, held_out boolean, score double, predicted int")
    return with_id_type(scored, "doc_id", docs)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more.

    Only the text is sent to Python. Null texts count as empty and stay; each row is judged
    by its own text, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(train_toxicity_model(docs, labels))

    def harmless(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in texts:
            yield pd.Series([model.score(t) < threshold for t in batch], dtype=bool)

    return docs.where(F.pandas_udf(harmless, "boolean")(F.col("text")))
