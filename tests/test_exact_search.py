"""Similar proteins that share few words, proteins without residues, and long chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from genehood.operators import graph

PROTEINS = [("a1", "A" * 60), ("a2", "A" * 58 + "*"), ("m1", "MKTAY"), ("m2", "MKTAF"), ("s", "*"), ("e", ""),
            ("x", "WWWWWWWWWWPPPPPPPPPPGGGGGGGGGGHHHHHHHHHH")]


def proteins(spark):
    return spark.createDataFrame(PROTEINS, "id string, sequence string")


def test_component_of_a_long_chain(spark):
    edges = spark.range(1, 500).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    got = graph.connected_components(edges.union(spark.createDataFrame([(900, 901), (7, 7)], "u long, v long")))
    by = {r.node: r.component for r in got.collect()}
    assert by == {i: 1 for i in range(1, 501)} | {900: 900, 901: 900}
