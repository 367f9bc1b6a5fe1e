"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: dict | int) -> DataFrame:
    """``text, label`` of up to ``per_label`` learnable documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the column ``label``. Ids are chosen before
    any text is read; the chosen ones are bounded by ``per_label``, so they
    are sent to every executor. A frequent label is first thinned out in many
    tasks. Of documents that share an id, the one whose text sorts first is
    taken; null ids and null texts are left out.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    part = F.pmod(F.hash("doc_id", F.lit("part")), F.lit(64))
    most = F.lit(per_label) if isinstance(per_label, int) else F.create_map(
        *[F.lit(x) for pair in per_label.items() for x in pair]
    )[F.col(label)]
    top = per_label if isinstance(per_label, int) else max(per_label.values())
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out())
        .select("doc_id", label)
        .distinct()
        .withColumn("_n", F.row_number().over(Window.partitionBy(label, part).orderBy(*order)))
        .where(F.col("_n") <= top)
        .withColumn("_n", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
        .where(F.col("_n") <= most)
        .select("doc_id", F.col(label).alias("label"))
    )
    found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
