"""Fingerprints that tell what changed: a Merkle tree over each text.

A text consists of paragraphs (lines), and these of sentences. Paragraphs are grouped
into sections; a section ends at a blank line or at a paragraph whose own digest says
so, about every eighth, so an inserted paragraph changes its section and no other. The
digest of a node is the hash of its children's digests. Two texts are equal if their roots
are; otherwise the branches whose digests differ lead to the edit.

Everything is built from Spark's own functions and takes time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A paragraph whose digest starts with one of these hexadecimal digits ends its section.
SECTION_ENDS = ("0", "1")
LEVELS = ("sections", "paragraphs", "sentences")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, 32)


def _node(children: Column, name: str) -> Column:
    """A node over ``children``: digest, code points and the children themselves."""
    return F.struct(
        _digest(F.array_join(F.transform(children, lambda c: c["digest"]), "")).alias("digest"),
        F.aggregate(children, F.lit(0).cast("long"), lambda total, c: total + c["chars"]).alias("chars"),
        children.alias(name),
    )


def _sentence(text: Column) -> Column:
    return F.struct(_digest(text).alias("digest"), F.length(text).cast("long").alias("chars"))


def _grouped(paragraphs: Column) -> Column:
    """Neighbouring paragraphs as sections."""

    def ends_section(at: Column) -> Column:
        paragraph = F.get(paragraphs, at - 1)
        return (at == F.size(paragraphs)) | F.substring(paragraph["digest"], 1, 1).isin(*SECTION_ENDS) | (paragraph["chars"] == 1)

    def cut(ends: Column) -> Column:
        def section(end: Column, place: Column) -> Column:
            start = F.coalesce(F.get(ends, place - 1), F.lit(0))
            return _let(F.slice(paragraphs, start + 1, end - start), lambda p: _node(p, "paragraphs"))

        return F.transform(ends, section)

    return _let(F.filter(F.sequence(F.lit(1), F.size(paragraphs)), ends_section), cut)


def text_tree(text: Column) -> Column:
    """The tree of a text: ``digest, chars, sections``; a null text counts as empty."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), r"(?<=\n)")
    sentences = lambda line: F.transform(F.split(line, r"(?<=[.!?] )"), _sentence)
    paragraphs = F.transform(lines, lambda line: _let(sentences(line), lambda s: _node(s, "sentences")))
    return _let(_let(paragraphs, _grouped), lambda sections: _node(sections, "sections"))


def _sentences(tree: Column) -> Column:
    """The distinct sentence digests of a tree."""
    per_paragraph = lambda p: F.transform(p["sentences"], lambda s: s["digest"])
    per_section = lambda s: F.flatten(F.transform(s["paragraphs"], per_paragraph))
    return F.array_distinct(F.flatten(F.transform(tree["sections"], per_section)))


def likeness(left: Column, right: Column) -> Column:
    """1 for equal texts, 0 for texts without a common sentence, else twice the common
    sentences by the sentences of both, each counted once."""
    both = F.struct(_sentences(left).alias("l"), _sentences(right).alias("r"))
    share = _let(both, lambda b: 2.0 * F.size(F.array_intersect(b["l"], b["r"])) / (F.size(b["l"]) + F.size(b["r"])))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(share)


def _same_chars(left: Column, right: Column, order: Callable[[Column], Column], levels: tuple[str, ...] = LEVELS) -> Column:
    """Code points before the first differing sentence, found by following the first
    differing branch; with ``order`` reversing every level, those after the last one."""
    name, deeper = levels[0], levels[1:]

    def compare(sides: Column) -> Column:
        differs = F.zip_with(sides["l"], sides["r"], lambda l, r: ~l["digest"].eqNullSafe(r["digest"]))

        def descend(at: Column) -> Column:
            before = F.aggregate(F.slice(sides["l"], 1, at - 1), F.lit(0).cast("long"), lambda total, c: total + c["chars"])
            if not deeper:
                return before
            branches = F.get(sides["l"], at - 1), F.get(sides["r"], at - 1)
            inside = F.when(branches[0].isNotNull() & branches[1].isNotNull(), _same_chars(*branches, order, deeper))
            return before + F.coalesce(inside, F.lit(0).cast("long"))

        return _let(F.array_position(differs, True).cast("int"), descend)

    return _let(F.struct(order(left[name]).alias("l"), order(right[name]).alias("r")), compare)


def changed_span(old: Column, new: Column) -> Column:
    """``start, end``: the code points of the new text that hold all changed sentences;
    null for equal texts. Where sentences were only removed, the span is empty."""
    before = F.least(_same_chars(old, new, lambda nodes: nodes), old["chars"], new["chars"])
    after = _same_chars(old, new, F.reverse)
    span = _let(before, lambda b: F.struct(b.alias("start"), (new["chars"] - F.least(after, old["chars"] - b, new["chars"] - b)).alias("end")))
    return F.when(old["digest"] != new["digest"], span)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_chars, fingerprint, tree``.

    Equal texts have equal fingerprints; null counts as empty. ``tree`` is for
    ``likeness`` and ``changed_span``. Rows are treated one by one, so null and repeated
    ids stay as they are, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", text_tree(F.col("text")).alias("tree"))
    return rows.select("doc_id", F.col("tree.chars").alias("n_chars"), F.col("tree.digest").alias("fingerprint"), "tree")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited_text`` and with the ``next_text`` beside it.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, edit_start, edit_end``. The likeness runs from 0 to 1; the edit
    lies between the two code points of the edited text, which are null if nothing changed.
    Null texts count as empty; other columns are not read.
    """
    trees = versions.select(
        "doc_id",
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *[text_tree(F.col(name)).alias(tree) for name, tree in (("text", "old"), ("edited_text", "new"), ("next_text", "next"))],
    )
    old, new = F.col("old"), F.col("new")
    compared = trees.select(
        "doc_id",
        old["chars"].alias("n_chars"),
        "edited_sha256",
        old["digest"].alias("fingerprint"),
        new["digest"].alias("edited_fingerprint"),
        likeness(old, new).alias("near_edited"),
        likeness(old, F.col("next")).alias("near_next"),
        changed_span(old, new).alias("edit"),
    )
    return compared.select(*compared.columns[:-1], F.col("edit.start").alias("edit_start"), F.col("edit.end").alias("edit_end"))
