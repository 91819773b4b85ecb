from pyspark.sql import functions as F

from spanwood.operators.checks import approx_vertices


def test_estimate_depends_on_the_set_of_ids_only(spark):
    large = spark.range(20_000).select(F.lit("large").alias("graph"), F.col("id").alias("src"), F.col("id").alias("dst"))
    small = spark.range(1_000).select(F.lit("small").alias("graph"), F.col("id").alias("src"), (F.col("id") % 7).alias("dst"))
    edges = large.unionByName(small)
    orders = [edges, edges.unionByName(edges).orderBy(F.desc("src")), edges.repartition(7, F.xxhash64("src"))]
    found = [{r.graph: r.approx_vertices for r in approx_vertices(rows).collect()} for rows in orders]
    assert found[0] == found[1] == found[2]
    assert found[0]["small"] == 1000 and abs(found[0]["large"] / 20_000 - 1) < 0.05
