"""Intermediate tables in the shared folder, and connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.session import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them from there, so that lost executors cost no recomputation."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b): `node` and `component`, the smallest node that it is connected with.

    In turns, each node links its larger neighbours, then its smaller ones, to its
    smallest neighbour, until only stars are left. That takes a number of rounds in the
    order of the squared logarithm of the nodes at most. Neighbours are never gathered in
    one place: only their minimum is, and joins split nodes with very many of them.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct()
