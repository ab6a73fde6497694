"""Connected components of a graph given by its edges, and tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources import workspace


class Scratch:
    """Intermediate tables of one job, written to the session's shared work folder.

    Written tables survive lost executors and are computed once. ``drop`` removes tables that are no
    longer needed; those that the job's result still reads stay until the folder is cleaned.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = workspace.new_folder(self.spark, self.name)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.paths.pop(id(table), None)
            if path:
                workspace.remove_own_folder(self.spark, path)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``edges`` has two columns of node ids; self-links and NULLs are ignored. Rounds of the large-star
    and small-star steps shorten all paths at once, so their number grows with the logarithm of the
    longest path. The result is a table of ``scratch``.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(F.col(a) != F.col(b))
    stars, mark = scratch.keep(pairs.distinct()), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        linked = small.select("e.a", F.col("e.m").alias("b")).filter("a != b").distinct()
        new = scratch.keep(linked)
        scratch.drop(stars)
        found = new.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        stars = new
        if found == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        mark = found
