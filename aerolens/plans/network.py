"""The airport network formed by current confirmed legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens import config
from aerolens.operators.graph import bounded_bfs, connected_components, weighted_pagerank
from aerolens.operators.joins import sized_broadcast


def network_legs(current: DataFrame, status: str = config.DEFAULT_STATUS) -> DataFrame:
    """Edges (src, dst, weight): identities with the status and both airports known, counted per route."""
    legs = current.where((F.col("booking_status") == F.lit(status))
                         & F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    return (legs.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def airport_network_components(current: DataFrame) -> DataFrame:
    """Each airport code of the network with its component id (smallest code) and component size."""
    comps = connected_components(network_legs(current))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("airport_code"), F.col("component").alias("component_id"), "component_size")


def airport_flow_rank(current: DataFrame) -> DataFrame:
    """Weighted PageRank of airport codes in the passenger-flow network."""
    return weighted_pagerank(network_legs(current)).select(F.col("node").alias("airport_code"), "rank")


def reachable_countries_from_home(current: DataFrame, airports: DataFrame,
                                  home_country: str = config.DEFAULT_HOME_COUNTRY, max_legs: int = 3) -> DataFrame:
    """Countries reachable from the home country's airports within ``max_legs`` directed legs."""
    starts = (airports.where((F.col("country") == F.lit(home_country)) & F.col("IATA").isNotNull())
              .select(F.col("IATA").alias("node")))
    dist = bounded_bfs(network_legs(current), starts, max_legs)
    countries = (airports.where(F.col("IATA").isNotNull() & F.col("country").isNotNull())
                 .select(F.col("IATA").alias("node"), "country").distinct())
    return (dist.join(sized_broadcast(countries), "node")
            .groupBy("country").agg(F.min("hops").cast("int").alias("min_legs")))
