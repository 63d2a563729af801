"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int) -> F.Column:
    """Whether a document is kept apart from training: one fold of the ids' checksums."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    rows: int, folds: int = 3) -> DataFrame:
    """Texts and 0/1 labels of at most `rows` labelled documents, half per class, outside the held-out fold.

    The choice follows a hash of the id, so it is repeatable and spread over
    the table. Null labels are skipped, as are ids labelled both ways. The
    chosen ids are few enough to broadcast, and the sample to fit in one task.
    """
    usable = (labels.where(~held_out(id_col, folds) & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("labelled_id"))
              .agg(F.min(label_col).cast("double").alias("label"), F.max(label_col).alias("other"))
              .where("label = other").select("labelled_id", "label"))
    one, other = (usable.where(F.col("label") == k).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows // 2)
                  for k in (0, 1))
    chosen = one.unionByName(other)
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), "labelled_id").repartition(1)
            .sortWithinPartitions("labelled_id", "text").select("text", "label"))
