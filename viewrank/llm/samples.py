"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_PARTS = 64


def _first_of_each(rows: DataFrame, label: str, each: int) -> DataFrame:
    """At most `each` rows of every label, in the order of a hash of their id.

    The first ones of each part of a label are drawn before those of the whole label, so
    no task ranks all rows of a frequent label.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    for group in ([label, F.pmod(F.hash("doc_id"), F.lit(_PARTS))], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        rows = rows.withColumn("place", place).where(F.col("place") <= each).drop("place")
    return rows


def labelled_sample(texts: DataFrame, marks: DataFrame, label: str, each: int, chars: int | None = None) -> list[tuple[bytes, object]]:
    """Texts and labels of at most `each` documents of every label, so that rare labels are in the sample too.

    `texts` has doc_id and text, `marks` doc_id and label of the documents to draw from.
    They are drawn in the order of a hash of their id, so the choice is random but
    stable. Up to 1,000 a label, Spark cuts the draw in each task, before the shuffle.
    With `chars`, the draw of a label ends before its texts have more characters than that.
    """
    drawn = _first_of_each(marks.select("doc_id", label), label, each).distinct()
    chosen = _first_of_each(texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), label, each)
    if chars is not None:
        up_to = F.sum(F.length("text")).over(Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
        chosen = chosen.withColumn("up_to", up_to).where(F.col("up_to") <= chars)
    return [(row["text"].encode(), row[label]) for row in chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "text", label).collect()]
