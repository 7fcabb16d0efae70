"""Graph analytics on the network of flown routes: airport PageRank and shortest path lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from skymart.analytics.star import with_airport
from skymart.functions.reshape import stack_rows
from skymart.operators.relational import broadcast_if_small, summarise
from skymart.sources.scratch import checkpoint, spill

ITERATIONS_PER_CHECKPOINT = 5
_IS_ROUTE = "cancelled = 0 AND origen_sk <> destino_sk"


def pagerank(
    facts: DataFrame, airports: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each airport's PageRank score, with routes weighted by flight count.

    Dangling nodes (airports without departures) distribute their score uniformly. A virtual ``pool`` node holds their
    combined score, which avoids a separate aggregation, so each iteration needs only one join and one sum.
    """
    routes = checkpoint(
        summarise(
            facts.filter(_IS_ROUTE), ["origen_sk", "destino_sk"], "count(*) AS flights"
        )
    )
    endpoints = routes.selectExpr(
        "stack(2, origen_sk, flights, destino_sk, 0L) AS (airport, flights)"
    )
    nodes = checkpoint(summarise(endpoints, ["airport"], "sum(flights) AS departures"))
    num_nodes, num_dangling = summarise(
        nodes, [], "greatest(count(*), 1)", "count_if(departures = 0)"
    ).first()
    edges = broadcast_if_small(spill(_build_transition_edges(routes, nodes, num_nodes)))

    scores = nodes.selectExpr("string(airport) AS node", f"1 / {num_nodes} AS score")
    scores = scores.union(
        facts.sparkSession.range(0, 1, 1, 1).selectExpr(
            "'pool'", f"{num_dangling} / {num_nodes}"
        )
    )
    # The teleport term (1 - damping) is also distributed uniformly, so it reuses the pool node's edges.
    score_expr = f"sum(share * ({damping}D * score + IF(node = 'pool', 1 - {damping}D, 0))) AS score"
    for iteration in range(1, iterations + 1):
        scores = summarise(
            scores.join(edges, "node"), ["target"], score_expr
        ).withColumnRenamed("target", "node")
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)

    airport_scores = scores.filter("node <> 'pool'").selectExpr(
        "try_cast(node AS bigint) AS aeropuerto_sk", "score"
    )
    enriched = with_airport(
        airport_scores, airports, "aeropuerto_sk", "iata_code", how="left"
    )
    return enriched.selectExpr("aeropuerto_sk", "iata_code", "score")


def _build_transition_edges(
    routes: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Build weighted edges giving the ``share`` of each ``node``'s score that goes to each ``target``.

    The pool node has an edge to every airport. Each edge into a dangling node is also copied to the pool node, which
    keeps its score equal to the sum of the dangling nodes' scores.
    """
    route_edges = routes.join(
        nodes.withColumnRenamed("airport", "origen_sk"), "origen_sk"
    ).selectExpr(
        "string(origen_sk) AS node",
        "destino_sk AS airport",
        "flights / departures AS share",
    )
    edges = route_edges.union(
        nodes.selectExpr("'pool'", "airport", f"1 / {num_nodes}")
    ).join(nodes, "airport")
    targets_expr = stack_rows(
        ["target", "share"],
        [("string(airport)", "share"), ("'pool'", "IF(departures = 0, share, 0D)")],
    )
    # Keep the pool node's self-loops even at zero weight, so that it never drops out of the scores.
    return edges.selectExpr("node", targets_expr).filter("share > 0 OR node = 'pool'")


def compute_shortest_path_lengths(facts: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between each reachable pair of distinct airports, per airline.

    Runs a multi-source breadth-first search until the frontier is empty. Origins are batched in blocks of 64 keys, and
    each row holds two bitmasks for a block and airport: ``reached`` (origins that have visited it) and ``fresh`` (those
    that first did so in the last iteration). This makes each join up to 64 times smaller than a join on airport pairs.
    """
    operated_flights = facts.filter(_IS_ROUTE)
    routes = spill(
        operated_flights.selectExpr(
            "aerolinea_sk", "origen_sk AS airport", "destino_sk"
        ).distinct()
    )
    state_keys = ["aerolinea_sk", "block", "airport"]
    origin_mask = "shiftleft(1L, int(airport & 63))"
    state = routes.selectExpr(
        "aerolinea_sk",
        "shiftright(airport, 6) AS block",
        "airport",
        f"{origin_mask} AS reached",
        f"{origin_mask} AS fresh",
    ).distinct()

    frontiers = []
    while not frontiers or not frontiers[-1].isEmpty():
        frontier_edges = state.filter("fresh <> 0").join(
            broadcast_if_small(routes), ["aerolinea_sk", "airport"]
        )
        neighbours = frontier_edges.selectExpr(
            "aerolinea_sk", "block", "destino_sk", "0L", "fresh"
        )
        state = checkpoint(
            summarise(
                state.selectExpr(*state_keys, "reached", "0L AS arriving").union(
                    neighbours
                ),
                state_keys,
                "bit_or(reached) | bit_or(arriving) AS reached",
                "bit_or(arriving) & ~bit_or(reached) AS fresh",
            )
        )
        frontiers.append(
            state.filter("fresh <> 0").selectExpr(
                *state_keys, "fresh", f"{len(frontiers) + 1} AS legs"
            )
        )
    return (
        reduce(DataFrame.union, frontiers)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(fresh, bit) = 1")
        .selectExpr(
            "aerolinea_sk",
            "shiftleft(block, 6) + bit AS origen_sk",
            "airport AS destino_sk",
            "legs",
        )
    )
