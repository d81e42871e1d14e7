"""Graph algorithms on the route network. Flights are aggregated once into distinct edges that every iteration reuses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.flight_fields import ROUTE_KEYS, with_flight_minutes
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.random_walks import solve_random_walk
from dutyfree.operators.reuse import prepare_join_lookup, materialize


def airport_hub_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank and departure count, treating every flight as one edge.

    Teleportation and dangling nodes both distribute rank uniformly across airports, so the scores
    are the solution of score = 1 + damping * inflow, normalized to sum to 1.
    """
    routes = materialize(
        filter_not_null(flights, *ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("flights"))
    )
    airports = (
        routes.selectExpr(
            "stack(2, source_airport, flights, destination_airport, 0L) AS (node, flights)"
        )
        .groupBy("node")
        .agg(F.sum("flights").alias("departures"), F.lit(1.0).alias("base"))
    )
    incoming_edges = routes.join(airports, F.expr("source_airport = node")).selectExpr(
        "destination_airport AS node",
        "source_airport AS other",
        f"flights / departures * {damping} AS weight",
    )
    scores = solve_random_walk(airports, incoming_edges)
    total = scores.agg(F.sum("value")).scalar()
    return scores.select(
        F.col("node").alias("airport"),
        (F.col("value") / total).alias("hub_score"),
        "departures",
    )


def airport_fewest_legs(flights: DataFrame) -> DataFrame:
    """Find the fewest legs per airline and airport pair, and the shortest distance with that many legs.

    Runs a breadth-first search from all airports at once. Each iteration expands only the frontier
    from the previous iteration, and the search ends when the frontier is empty.
    """
    path_keys = ["airline_code", "origin", "destination"]
    direct = materialize(
        flights.filter(
            "airline_code IS NOT NULL AND source_airport != destination_airport AND distance >= 0"
        )
        .withColumnsRenamed(dict(zip(ROUTE_KEYS, ["origin", "destination"])))
        .groupBy(*path_keys)
        .agg(F.lit(1).alias("legs"), F.min("distance").alias("distance"))
    )
    edges = prepare_join_lookup(
        direct.selectExpr(
            "airline_code", "origin AS via", "destination", "distance AS leg_distance"
        )
    )
    levels = [direct]
    while not levels[-1].isEmpty():
        extended_paths = (
            levels[-1]
            .withColumnRenamed("destination", "via")
            .join(edges, ["airline_code", "via"])
            .filter("origin != destination")
            .selectExpr(
                *path_keys, "legs + 1 AS legs", "distance + leg_distance AS distance"
            )
        )
        shortest_paths = reduce(DataFrame.union, levels, extended_paths).groupBy(
            *path_keys
        )
        shortest_paths = shortest_paths.agg(
            F.min("legs").alias("legs"), F.min("distance").alias("distance")
        )
        levels.append(materialize(shortest_paths.filter(f"legs > {len(levels)}")))
    return reduce(DataFrame.union, levels)


def airport_earliest_arrival(
    flights: DataFrame, transfer_minutes: int = 45
) -> DataFrame:
    """Find the earliest arrival minute per day at each airport reachable from the one with the most departures.

    Each iteration relaxes the outgoing edges of airports whose arrival time just improved, until convergence.
    """
    departures = materialize(
        filter_not_null(with_flight_minutes(flights), *ROUTE_KEYS, "arrival_minute")
        .groupBy("flight_date", *ROUTE_KEYS, "departure_minute")
        .agg(F.min("arrival_minute").alias("offered"), F.count("*").alias("flights"))
    )
    departure_counts = departures.groupBy("source_airport").agg(
        F.sum("flights").alias("flights")
    )
    busiest_airport = departure_counts.orderBy(
        F.desc("flights"), "source_airport"
    ).first()
    origin = F.lit(busiest_airport and busiest_airport.source_airport).cast("string")

    arrival_keys = ["flight_date", "airport"]
    legs = departures.withColumnRenamed("destination_airport", "airport").filter(
        F.col("airport") != origin
    )
    earliest_arrivals = materialize(
        legs.filter(F.col("source_airport") == origin)
        .groupBy(*arrival_keys)
        .agg(F.min("offered").alias("arrival_minute"), F.lit(True).alias("improved"))
    )
    while not earliest_arrivals.filter("improved").isEmpty():
        frontier = earliest_arrivals.filter("improved").selectExpr(
            "flight_date",
            "airport AS source_airport",
            f"arrival_minute + {transfer_minutes} AS ready",
        )
        candidates = legs.join(frontier, ["flight_date", "source_airport"]).filter(
            "departure_minute >= ready"
        )
        earliest_arrivals = materialize(
            earliest_arrivals.unionByName(
                candidates.select(*arrival_keys, "offered"), allowMissingColumns=True
            )
            .groupBy(*arrival_keys)
            .agg(
                F.min("arrival_minute").alias("known"),
                F.min("offered").alias("offered"),
            )
            .selectExpr(
                *arrival_keys,
                "least(known, offered) AS arrival_minute",
                "known IS NULL OR offered < known AS improved",
            )
        )
    return earliest_arrivals.select(
        "flight_date", origin.alias("origin"), "airport", "arrival_minute"
    )
