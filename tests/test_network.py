"""Test route network analytics and delay attribution against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from skymart import model
from skymart.analytics.network import compute_shortest_path_lengths, pagerank
from skymart.analytics.propagation import (
    _repartition_by_aircraft_day,
    attribute_delay,
    find_delay_chains,
)
from skymart.operators import relational
from skymart.operators.cleaning import filter_valid_dates
from skymart.queries import airports
from tests.builders import (
    DIMENSIONS,
    make_fact_row,
    make_dataframe,
    make_raw_row,
    read_rows,
)
from tests.compare import assert_same_rows


def filter_flown_flights(facts):
    return [
        row
        for row in facts
        if row["cancelled"] == 0 and row["origen_sk"] != row["destino_sk"]
    ]


def expected_pagerank(facts, airport_rows, iterations=20):
    route_counts = Counter(
        (row["origen_sk"], row["destino_sk"]) for row in filter_flown_flights(facts)
    )
    departures = Counter(row["origen_sk"] for row in filter_flown_flights(facts))
    nodes = {node for route in route_counts for node in route}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not departures[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (origin, destination), flight_count in route_counts.items():
            contributions[destination] += (
                scores[origin] * flight_count / departures[origin]
            )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    iata_codes = {row["aeropuerto_sk"]: row["iata_code"] for row in airport_rows}
    return [(node, iata_codes.get(node), score) for node, score in scores.items()]


def expected_min_legs(facts):
    adjacency = defaultdict(set)
    for row in filter_flown_flights(facts):
        adjacency[row["aerolinea_sk"], row["origen_sk"]].add(row["destino_sk"])
    for airline, origin in list(adjacency):
        visited, frontier, leg_count = {origin}, {origin}, 0
        while (
            frontier := {
                neighbour
                for airport in frontier
                for neighbour in adjacency[airline, airport]
            }
            - visited
        ):
            leg_count += 1
            visited |= frontier
            yield from (
                (airline, origin, destination, leg_count) for destination in frontier
            )


def test_pagerank(spark, data_dir):
    expected = expected_pagerank(
        read_rows(data_dir, model.FACTS), read_rows(data_dir, model.AIRPORTS)
    )
    assert_same_rows(airports.airport_pagerank(spark, data_dir).collect(), expected)


def test_pagerank_without_dangling_nodes_or_broadcasts(spark, nothing_is_small):
    routes = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1)]
    facts = [
        make_fact_row(key, origen_sk=origin, destino_sk=dest)
        for key, (origin, dest) in enumerate(routes)
    ]
    airport_rows = DIMENSIONS[model.AIRPORTS]
    scores_df = pagerank(
        make_dataframe(spark, model.FACTS, facts),
        make_dataframe(spark, model.AIRPORTS, airport_rows),
        3,
        0.85,
    )
    assert_same_rows(scores_df.collect(), expected_pagerank(facts, airport_rows, 3))


def test_shortest_paths_match_breadth_first_search(spark, data_dir):
    expected = expected_min_legs(read_rows(data_dir, model.FACTS))
    assert_same_rows(
        airports.fewest_legs_between_airports(spark, data_dir).collect(), expected
    )


def test_shortest_paths_fully_traverse_long_cycle(spark):
    cycle = [-65, -64, -1, 0, 63, 64, 127, 128, 2**62, *range(1000, 1005)]
    facts = [
        make_fact_row(key, origen_sk=origin, destino_sk=cycle[key - 1])
        for key, origin in enumerate(cycle)
    ]
    assert_same_rows(
        compute_shortest_path_lengths(
            make_dataframe(spark, model.FACTS, facts)
        ).collect(),
        expected_min_legs(facts),
    )


def group_legs_by_aircraft_day(raw_rows):
    """Group flown legs by aircraft and day, ordered by scheduled departure.

    A flight with no tail number or no valid departure time forms its own group.
    """
    aircraft_days = defaultdict(dict)
    for row in sorted(raw_rows, key=lambda row: row["row_seq"]):
        try:
            has_valid_date = (
                str(date.fromisoformat(row["flightdate"] or "")) == row["flightdate"]
            )
        except ValueError:
            has_valid_date = False
        if (
            has_valid_date
            and row["cancelled"] == 0
            and None not in (row["origin"], row["dest"])
        ):
            causes = {
                name: row[name] or 0
                for name in map(model.raw_name, model.DELAY_CAUSE_COLUMNS)
            }
            leg = row | {
                name: value if 0 < value < math.inf else 0
                for name, value in causes.items()
            }
            can_sequence = row["tail_number"] is not None and row[
                "crsdeptime"
            ] in range(2401)
            aircraft_days[
                (
                    (row["tail_number"], row["flightdate"])
                    if can_sequence
                    else row["row_seq"]
                )
            ][row["crsdeptime"]] = leg
    return [
        [legs[departure_time] for departure_time in sorted(legs)]
        for legs in aircraft_days.values()
    ]


def expected_attribution(raw_rows):
    """Compute the expected attribution by propagating each aircraft's delay breakdown from leg to leg."""
    aircraft_days = group_legs_by_aircraft_day(raw_rows)
    movements = Counter()
    nas_delay = Counter()
    weather_delay = Counter()
    for leg in (leg for legs in aircraft_days for leg in legs):
        weather_delay[leg["origin"], leg["flightdate"]] += leg["weatherdelay"]
        for endpoint in ("origin", "dest"):
            movements[leg[endpoint], leg["flightdate"]] += 1
            nas_delay[leg[endpoint], leg["flightdate"]] += leg["nasdelay"]

    attributed_minutes = Counter()
    for legs in aircraft_days:
        previous_breakdown = Counter()
        previous_dest = None
        for leg in legs:
            breakdown = Counter(
                {
                    (leg["origin"], cause): leg[f"{cause}delay"]
                    for cause in ("carrier", "weather", "security")
                }
            )
            airport_days = [
                (leg[endpoint], leg["flightdate"]) for endpoint in ("origin", "dest")
            ]
            congestion = [
                nas_delay[endpoint] / movements[endpoint] for endpoint in airport_days
            ]
            for endpoint, weight in (
                zip(airport_days, congestion) if leg["nasdelay"] else ()
            ):
                minutes = leg["nasdelay"] * weight / sum(congestion)
                breakdown[endpoint[0], "weather"] += (
                    minutes
                    * weather_delay[endpoint]
                    / (weather_delay[endpoint] + nas_delay[endpoint])
                )
                breakdown[endpoint[0], "congestion"] += (
                    minutes
                    * nas_delay[endpoint]
                    / (weather_delay[endpoint] + nas_delay[endpoint])
                )
            if previous_dest == leg["origin"] and previous_breakdown.total() > 0:
                for source, minutes in previous_breakdown.items():
                    breakdown[source] += (
                        leg["lateaircraftdelay"] * minutes / previous_breakdown.total()
                    )
            else:
                breakdown[leg["origin"], "untraced"] += leg["lateaircraftdelay"]
            attributed_minutes.update(breakdown)
            previous_breakdown = breakdown
            previous_dest = leg["dest"]
    return [
        (*source, float(minutes))
        for source, minutes in attributed_minutes.items()
        if minutes > 0
    ]


def test_attribution_matches_reference_and_preserves_total_minutes(spark, data_dir):
    raw_rows = read_rows(data_dir, model.RAW)
    attributions = airports.network_delay_attribution(spark, data_dir).collect()
    assert_same_rows(
        [(row.airport, row.first_cause, row.total_minutes) for row in attributions],
        expected_attribution(raw_rows),
    )
    for column, cause in [
        ("air_traffic_minutes", "nasdelay"),
        ("knock_on_minutes", "lateaircraftdelay"),
    ]:
        reported_minutes = sum(
            leg[cause] for legs in group_legs_by_aircraft_day(raw_rows) for leg in legs
        )
        assert sum(row[column] for row in attributions) == pytest.approx(
            reported_minutes
        )


def test_knock_on_delay_is_attributed_to_root_cause(spark):
    legs = [
        make_raw_row(
            1, tail_number="T", crsdeptime=600, origin="A", dest="B", weatherdelay=60.0
        ),
        make_raw_row(
            2,
            tail_number="T",
            crsdeptime=900,
            origin="B",
            dest="C",
            lateaircraftdelay=30.0,
            carrierdelay=10.0,
        ),
        make_raw_row(
            3,
            tail_number="T",
            crsdeptime=1200,
            origin="C",
            dest="A",
            lateaircraftdelay=20.0,
        ),
        make_raw_row(
            4,
            tail_number="T",
            crsdeptime=1500,
            origin="D",
            dest="A",
            lateaircraftdelay=7.0,
        ),
    ]
    assert_same_rows(
        attribute_delay(make_dataframe(spark, model.RAW, legs)).collect(),
        [
            ("A", "weather", 60.0, 0.0, 45.0, 105.0),
            ("B", "carrier", 10.0, 0.0, 5.0, 15.0),
            ("D", "untraced", 0.0, 0.0, 7.0, 7.0),
        ],
    )


def make_aircraft_leg(
    row_seq, crsdeptime, origin, dest, late_aircraft_delay=None, **overrides
):
    leg = {
        "tail_number": "T",
        "crsdeptime": crsdeptime,
        "origin": origin,
        "dest": dest,
        "lateaircraftdelay": late_aircraft_delay,
    }
    return make_raw_row(row_seq, **leg | overrides)


def test_delay_chains_use_single_shuffle(spark, sample_dir):
    plan = (
        airports.delay_propagation_chains(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize("redeliveries", [1, 500], ids=["even", "crowded"])
def test_delay_chains_skip_invalid_legs_and_keep_latest_record(
    spark, monkeypatch, redeliveries
):
    monkeypatch.setattr(relational, "TINY_BYTES", 0)
    # Synthetic legs, some of them deliberately incomplete.
    raw_rows = [
        *[make_aircraft_leg(1, 600, "A", "B")] * 2,
        *(
            make_aircraft_leg(100 + index, 900, "B", "X", 99.0)
            for index in range(redeliveries)
        ),
        make_aircraft_leg(1000, 900, "B", "C", 30.0),
        make_aircraft_leg(1001, 900, "B", None, 5.0),
        make_aircraft_leg(2, 1000, "C", "D", 5.0, cancelled=1.0),
        make_aircraft_leg(3, None, "C", "D", 5.0),
        *(
            make_aircraft_leg(4, 1100, "C", "D", 5.0, **{column: None})
            for column in ("tail_number", "flightdate")
        ),
        *(make_aircraft_leg(5, 1200, "C", "A", minutes) for minutes in (20.0, 10.0)),
        make_aircraft_leg(6, 1500, "A", "B", math.nan),
        make_aircraft_leg(7, 600, "A", "B", tail_number=""),
        make_aircraft_leg(8, 700, "B", "A", 4.0, tail_number=""),
    ]
    flight_date = date(2023, 1, 5)
    expected = [
        (1, "T", flight_date, "A", "A", 2, 50.0),
        (7, "", flight_date, "A", "A", 1, 4.0),
    ]
    assert_same_rows(
        find_delay_chains(make_dataframe(spark, model.RAW, raw_rows)).collect(),
        expected,
    )


def test_skewed_aircraft_day_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(relational, "TINY_BYTES", 0)
    rows = [make_aircraft_leg(key, 600 + key % 2, "A", "B") for key in range(500)]
    raw_df = make_dataframe(
        spark,
        model.RAW,
        [*rows, make_aircraft_leg(500, 600, "A", "B", tail_number="U")],
    )
    repartitioned_df = _repartition_by_aircraft_day(
        filter_valid_dates(raw_df),
        relational.find_skewed_keys(raw_df, ["tail_number", "flightdate"]),
        "arrdelay",
    )
    assert sorted(row.row_seq for row in repartitioned_df.collect()) == [498, 499, 500]
