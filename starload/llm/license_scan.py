"""Licence notices found through a positional index of rare template words.

A template is a word sequence that names a licence. Its anchors are its rarest
words, by inverse document frequency over the whole corpus. The index maps each
anchor to postings: template and word offset. Scanning a document looks up only
the places of anchor words; every posting proposes a start, anchors that agree
on a start support each other, and a proposal counts once the template's
mandatory key phrase stands there word for word and enough of the rest agrees.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import id_text, with_id_type


@dataclass(frozen=True)
class Template:
    label: str
    words: str
    key_phrase: str
    #: The words after the template name the licence's version, which the label then ends with.
    versioned: bool = False


#: Phrases that must stand word for word; every place is counted.
PHRASES = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)

#: Public notices that are recognised even if some of their words differ.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-2", "under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license as published by", versioned=True),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license as published by", versioned=True),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "under the gnu affero general public license version 3", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    Template("public-domain", "free and unencumbered software released into the public domain", "released into the public domain"),
)

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def notice_label(template: Template, words: list[bytes], start: int) -> str:
    """The label of a notice that starts at a word, with the version if one is named
    right after it, as in "either version 2 of the License"."""
    if template.versioned:
        end = start + len(template.words.split())
        after = words[end : end + 8]
        version = next((b for a, b in zip(after, after[1:], strict=False) if a == b"version" and b.isdigit()), None)
        if version:
            return f"{template.label}-{version.decode()}"
    return template.label


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and of those that hold each word of a small vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        seen = 0
        for batch in batches:
            seen += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in found)], "n": [seen, *found.values()]})

    totals = {r["word"].encode(): r["n"] for r in docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return totals.pop(b"", 0), totals


class RareWordIndex:
    """Postings of the rarest words of each template."""

    def __init__(self, templates: Sequence[Template], documents: int, frequency: dict[bytes, int], anchors: int):
        self.templates = [(t.label, words_of(t.words), words_of(t.key_phrase)) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for no, (_, words, key) in enumerate(self.templates):
            idf = {w: np.log((documents + 1) / (frequency.get(w, 0) + 1)) for w in key}
            rare = sorted(idf, key=lambda w: (-idf[w], w))[:anchors]
            for offset, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((no, offset))

    def matches(self, words: list[bytes], agreement: float) -> Iterator[tuple[int, int, float]]:
        """Template number, start and share of agreeing words of every match."""
        postings = self.postings
        starts = {(no, at - offset) for at, word in enumerate(words) if word in postings for no, offset in postings[word]}
        for no, start in starts:
            _, wanted, key = self.templates[no]
            here = words[max(0, start) : max(0, start + len(wanted))]
            if start < 0:
                here = [b""] * -start + here
            share = sum(a == b for a, b in zip(here, wanted, strict=False)) / len(wanted)
            if share >= agreement and any(here[i : i + len(key)] == key for i in range(len(here) - len(key) + 1)):
                yield no, start, share


def scan_licences(docs: DataFrame, agreement: float = 0.6, anchors: int = 2) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.

    Words are runs of letters and digits, A-Z in lower case. ``n_base`` counts
    all places of PHRASES, ``first_word`` and ``last_word`` are the smallest and
    largest start (null without any). ``labels`` adds the licences of NOTICES of
    whose words at least ``agreement`` stand in place. ``score`` is the best
    agreement found, 0 without any. Null and empty texts have no words. Only
    ``doc_id`` and ``text`` are read, each text whole.
    """
    vocabulary = frozenset(w for t in (*PHRASES, *NOTICES) for w in words_of(t.words))
    documents, frequency = document_frequencies(docs, vocabulary)
    phrases = RareWordIndex(PHRASES, documents, frequency, anchors=1)
    notices = RareWordIndex(NOTICES, documents, frequency, anchors)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                exact = {(no, start) for no, start, _ in phrases.matches(words, 1.0)}
                near = list(notices.matches(words, agreement))
                base = {PHRASES[no].label for no, _ in exact}
                places = [start for _, start in exact]
                score = 1.0 if exact else max((share for _, _, share in near), default=0.0)
                labels = base | {notice_label(NOTICES[no], words, start) for no, start, _ in near}
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            out["first_word"] = out["first_word"].astype("Int64")
            out["last_word"] = out["last_word"].astype("Int64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return with_id_type(docs.select(id_text("doc_id"), "text").mapInPandas(scan, schema), "doc_id", docs)
