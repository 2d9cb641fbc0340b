"""Labelled rows for the text classifiers.

One document in ``HELD_OUT_OF`` is never learned from, chosen by the checksum
of its id, so that accuracy can be measured on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out() -> Column:
    """Whether a document's label may not be learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_OF)) == 0, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most_rows`` labelled documents per
    class, picked by a hash of the id. Null labels are skipped; of repeated
    labels of an id the largest counts."""
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    order = F.xxhash64(F.lit(7), "doc_id")
    picked = [known.where(F.col("label") == side).orderBy(order, "doc_id").limit(most_rows) for side in (0, 1)]
    # At most 2 * most_rows narrow rows, whatever the size of the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
