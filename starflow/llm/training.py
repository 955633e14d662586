"""Rows to learn from: hash folds and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds`` (null counts as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of ``key``; all rows of a smaller
    class. The column ``_weight`` says how many rows each chosen one stands for.

    One count per label reaches the driver. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("_weight", F.lit(1.0))
    share = {value: min(1.0, per_class / n) for value, n in counts.items()}
    of_row = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col(label)]
    chosen = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(_SLOTS)) < of_row * _SLOTS
    return rows.where(chosen).withColumn("_weight", 1.0 / of_row)


def labelled_texts(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, per_class: int) -> DataFrame:
    """Texts, labels and ``_weight`` of about ``per_class`` documents of each label, 0 or 1.

    The sample is drawn from the labels alone. It is small at any size of the corpus, so it goes to
    the documents and no text is shuffled.
    """
    sample = sample_per_class(labels.select(key, label).where(F.col(label).isin(0, 1)), label, key, per_class)
    return docs.select(key, text).join(F.broadcast(sample), key)
