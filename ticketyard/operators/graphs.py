"""Connected components of a link list, and clusters of texts that differ in one character."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.llm.components import star_components
from ticketyard.session import shared_dir

# Plates that one task compares at a time, on average.
GROUP_PLATES = 50_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """`vertices(id)`, `edges(src, dst)` (undirected) -> `(id, component)`, the component being its least id."""
    found = star_components(edges).withColumnRenamed("id", "_id")
    return vertices.join(found, F.col("id") == F.col("_id"), "left").select("id", F.coalesce("component", "id").alias("component"))


def _linked(first_half: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Joins the labels of plates that differ in one character of the named half: `label` and the least `joined` to it."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        above = {label: label for label in rows["label"]}

        def top(label: str) -> str:
            while above[label] != label:
                above[label] = label = above[above[label]]
            return label

        plates = list(zip(rows["plate"], rows["label"], strict=True))
        for place in range(rows["plate"].str.len().max()):
            met: dict[tuple[str, str], str] = {}
            for plate, label in plates:
                if place < len(plate) and (place < len(plate) // 2) == first_half:
                    a, b = top(label), top(met.setdefault((plate[:place], plate[place + 1 :]), label))
                    above[max(a, b)] = min(a, b)
        return pd.DataFrame({"plate": rows["plate"], "label": rows["label"], "joined": [top(label) for label in rows["label"]]})

    return run


def one_substitution_clusters(plates: DataFrame) -> DataFrame:
    """Clusters of distinct `plate` texts linked when of equal length and different in exactly one position.

    Plates that differ in one half agree in the other. So they are grouped twice, by length and each half, and linked inside
    their groups: a plate is shuffled twice, not once for each of its characters. What is left to connect are the clusters
    of the first grouping that the second one joins. Plates of one length that share a half are compared by one task.
    Returns `(plate, cluster_id, cluster_size)` for clusters of two or more; `cluster_id` is the least plate.
    """
    shared_dir(plates.sparkSession)
    plates = plates.select("plate", F.col("plate").alias("label")).checkpoint()
    groups = F.lit(plates.count() // GROUP_PLATES + 1)
    half = F.floor(F.length("plate") / 2).cast("int")

    def linked(rows: DataFrame, shared: Column, first_half: bool) -> DataFrame:
        group = F.pmod(F.xxhash64(F.length("plate"), shared), groups)
        return rows.groupBy(group).applyInPandas(_linked(first_half), "plate string, label string, joined string")

    second = linked(plates, F.substring(F.col("plate"), F.lit(1), half), False)
    second = second.select("plate", F.col("joined").alias("label")).checkpoint()
    both = linked(second, F.substring(F.col("plate"), half + 1, F.length("plate")), True)
    edges = both.where("label != joined").select(F.col("label").alias("src"), F.col("joined").alias("dst"))
    sizes = second.groupBy(F.col("label").alias("id")).agg(F.count(F.lit(1)).alias("_plates"))
    parts = connected_components(sizes, edges).join(sizes, "id").checkpoint()
    clusters = parts.groupBy("component").agg(F.sum("_plates").alias("cluster_size")).where("cluster_size > 1")
    named = parts.join(clusters, "component").select(F.col("id").alias("label"), "component", "cluster_size")
    return second.join(named, "label").select("plate", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long"))
