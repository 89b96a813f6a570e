"""Product embeddings for similarity search."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.plans.analytics.journeys import adjacent_products
from shoptrail.sources import dataset
from shoptrail.sources.workspace import ScratchSpace, stage


def embed_products(
    events: DataFrame, dimensions: int = 48, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length embedding per product from session sequences of all event types.

    Products that are adjacent or share neighbours get similar embeddings, and the dot product of
    two embeddings is their cosine similarity. ``moves`` is the number of transitions supporting an
    embedding; if it is zero, the embedding is unrelated to all others.

    Each vector is initialised from a hash of the product id, then aggregated over its neighbours
    ``iterations`` times. This is a random projection of the random walks of that length (Chen et
    al., "FastRP", 2019). It needs no convergence and no tuning for data or cluster size. Events are
    aggregated to counts once, so the cost of an iteration depends only on the catalogue size.
    """
    axes = [f"axis_{axis}" for axis in range(dimensions)]
    with ScratchSpace() as scratch:
        # Add self-loops so that adjacent products always share a neighbour.
        self_loops = events.selectExpr(
            "product_id", "product_id AS neighbour", "1 AS moves"
        ).dropna()
        transitions = scratch.stage(
            adjacent_products(events).union(self_loops.distinct())
        )
        products = scratch.stage(
            transitions.groupBy("product_id").agg(F.sum("moves").alias("total"))
        )
        totals = lookup_join(
            transitions, products.toDF("neighbour", "its_total"), ["neighbour"]
        )
        weight = F.col("moves") / F.sqrt("total") / F.sqrt("its_total")
        edges = scratch.stage(
            lookup_join(totals, products, ["product_id"]).withColumn("weight", weight)
        )

        hash_exprs = (
            f"xxhash64(product_id, '{axis}', {seed:d}) / 1e19 AS {axis}"
            for axis in axes
        )
        vectors = products.selectExpr("product_id", *hash_exprs)
        for _ in range(iterations):
            vectors = (
                lookup_join(
                    edges,
                    vectors.withColumnRenamed("product_id", "neighbour"),
                    ["neighbour"],
                )
                .groupBy("product_id")
                .agg(*(F.expr(f"sum(weight * {axis}) AS {axis}") for axis in axes))
            )
        unit_vector = F.transform(
            "raw", lambda value: (value / F.col("length")).cast("float")
        )
        return stage(
            products.join(
                vectors.select("product_id", F.array(*axes).alias("raw")), "product_id"
            )
            .withColumn("length", F.sqrt(_dot_product("raw", "raw")))
            .select(
                "product_id",
                (F.col("total") - 1).alias("moves"),
                unit_vector.alias("vector"),
            )
        )


def find_similar_products(
    embeddings: DataFrame, product_id: str, top_n: int = 10
) -> DataFrame:
    """Return the most similar products, best first, in one scan; empty if there is no embedding."""
    is_query_product = F.col("product_id") == product_id
    query_vector = embeddings.filter(is_query_product).select("vector").scalar()
    return (
        embeddings.filter(~is_query_product)
        .withColumn("wanted", query_vector)
        .select("product_id", _dot_product("vector", "wanted").alias("similarity"))
        .dropna()
        .orderBy(F.desc("similarity"), "product_id")
        .limit(top_n)
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, operator.mul), F.lit(0.0), operator.add
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product embeddings from the product sequences in bronze sessions."""
    return embed_products(dataset.bronze(spark, data_dir))
