"""Kinds of fuel mix, for finding comparable grids and the days on which a mix shifted."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from gridcarbon.functions.measures import round_for_comparison, safe_divide
from gridcarbon.functions.time import day_of
from gridcarbon.operators.joins import join_lookup
from gridcarbon.operators.numbering import with_row_index
from gridcarbon.schemas import build_schema
from gridcarbon.scratch import materialize


def cluster_fuel_mixes(
    readings: DataFrame, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Give each operator's UTC day its leading fuel, and a k-means cluster of its fuel shares.

    Only positive readings count, so storage that is charging is no part of a mix. Every exact
    fuel code is a dimension of its own, and a mix is a sparse vector of the fuels that it has.
    """
    generating = readings.filter(col("value") > 0)
    fuels = generating.groupBy("respondent", day_of("period").alias("day"), "fueltype")
    fuels = materialize(fuels.agg(F.sum("value").alias("generation")))
    codes = materialize(
        with_row_index(fuels.select("fueltype").distinct(), col("fueltype"))
    )

    listed = sort_array(collect_list(struct("position", "generation")))
    days = (join_lookup(fuels, codes, ["fueltype"]).groupBy("respondent", "day")).agg(
        F.min(struct(-col("generation"), "fueltype"))["fueltype"].alias("leading_fuel"),
        listed.alias("fuels"),
        F.sum("generation").alias("total"),
    )
    shares = transform(
        "fuels.generation", lambda own: round_for_comparison(safe_divide(own, "total"))
    )
    mix = _sparse_vector_json(codes.count(), col("fuels.position"), shares)
    mixes = materialize(
        days.select("respondent", "day", "leading_fuel", mix.alias("mix"))
    )
    return _assign_clusters(mixes, clusters, seed).select(
        "respondent", "day", "leading_fuel", "cluster"
    )


def _sparse_vector_json(size: int, indices: Column, values: Column) -> Column:
    """No built-in function makes a sparse vector, but `from_json` reads one in its stored form."""
    kind = lit(0).alias("type"), lit(size).alias("size")
    return to_json(struct(*kind, indices.alias("indices"), values.alias("values")))


def _assign_clusters(mixes: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add `cluster`, learned from the distinct mixes weighted by their number of days."""
    distinct = materialize(mixes.groupBy("mix").count())
    # KMeans fails unless its seeding finds k different points. Each step finds at least one.
    k = len(distinct.take(clusters))
    if k < 2:
        return mixes.withColumn("cluster", lit(0))
    learner = KMeans(
        k=k, initSteps=k - 1, seed=seed, maxIter=50, tol=1e-3, weightCol="count"
    )
    features = from_json(
        format_string('{"mix": %s}', "mix"), build_schema(mix=VectorUDT())
    )["mix"]
    model = learner.fit(distinct.withColumn("features", features)).setPredictionCol(
        "cluster"
    )
    return model.transform(mixes.withColumn("features", features))
