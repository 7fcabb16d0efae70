"""Test the core reports on small datasets against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from skymart.queries import airports, delays
from tests.builders import DIMENSIONS, make_fact_row, write_tables
from tests.compare import assert_same_rows

DRILL_DOWN_DAY = date(2024, 1, 15)
FACTS = [
    make_fact_row(1, date(2023, 12, 31), arr_delay=90),
    make_fact_row(2, date(2024, 1, 1), arr_delay=20),
    make_fact_row(3, DRILL_DOWN_DAY, arr_delay=0, cancelled=1, origen_sk=2),
    make_fact_row(4, DRILL_DOWN_DAY, arr_delay=None, cancelled=1, origen_sk=1),
    make_fact_row(
        5, date(2024, 3, 31), aerolinea_sk=2, arr_delay=10, cancelled=1, origen_sk=77
    ),
    make_fact_row(
        6, date(2024, 4, 1), aerolinea_sk=2, arr_delay=-30, cancelled=1, origen_sk=77
    ),
    make_fact_row(7, DRILL_DOWN_DAY, aerolinea_sk=3, arr_delay=1, cancelled=2),
    make_fact_row(8, DRILL_DOWN_DAY, aerolinea_sk=7, arr_delay=None),
    make_fact_row(9, DRILL_DOWN_DAY, aerolinea_sk=99, arr_delay=50),
]
# Null averages rank first; ties are broken by key or name. Airlines 1 and 3 share a name; 99 and 77 are unknown keys.
EXPECTED = {
    delays.avg_delay_by_airline_key: [
        (7, None, 1),
        (99, 50.0, 2),
        (1, 110 / 3, 3),
        (3, 1.0, 4),
        (2, -10.0, 5),
    ],
    delays.avg_delay_by_airline_key_in_quarter: [
        (7, None, 1),
        (99, 50.0, 2),
        (1, 10.0, 3),
        (2, 10.0, 4),
        (3, 1.0, 5),
    ],
    delays.avg_delay_by_airline_in_quarter: [
        ("zephyr", None, 1),
        ("Árbol Aéreo", 10.0, 2),
        ("Quill Air", 7.0, 3),
    ],
    delays.drilldown_day_airline: [(2, 0.0)],
    airports.top_cancellation_origin_keys: [(77, 2, 1), (1, 1, 2), (2, 1, 3)],
    airports.top_cancellation_origins: [
        (1, "ZAA", "Zant", 1, 1),
        (2, "ZBB", "Zant", 1, 2),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, query):
    assert_same_rows(
        query(spark, write_tables(tmp_path, fact_vuelo=FACTS, **DIMENSIONS)).collect(),
        EXPECTED[query],
    )


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on flights specified as overrides of the default fact row."""

    def run_report(query, flights: list[dict]) -> list:
        facts = [
            make_fact_row(key, **overrides) for key, overrides in enumerate(flights)
        ]
        return query(
            spark, write_tables(tmp_path, fact_vuelo=facts, **DIMENSIONS)
        ).collect()

    return run_report


def test_averages_are_rounded_half_away_from_zero_before_ranking(report):
    values = [(1, 0.01), (3, 0), (2, -0.01), (2, 0), (7, 0.01)]
    rows = report(
        delays.top_airlines_by_delay,
        [{"aerolinea_sk": key, "arr_delay": delay} for key, delay in values],
    )
    rounded_delay = Decimal("0.01")
    assert_same_rows(
        rows,
        [
            ("Quill Air", rounded_delay, 1),
            ("zephyr", rounded_delay, 2),
            ("Árbol Aéreo", -rounded_delay, 3),
        ],
    )


def test_histogram_bins_include_lower_bound_and_exclude_upper_bound(report):
    values = [-15.01, -15, -0.5, 0, 14.99, 15, 15, 600, None]
    rows = report(
        delays.arrival_delay_histogram, [{"arr_delay": delay} for delay in values]
    )
    early_bins = [(-30, 1, 12.5, 12.5), (-15, 2, 25.0, 37.5)]
    assert_same_rows(
        rows,
        [*early_bins, (0, 2, 25.0, 62.5), (15, 2, 25.0, 87.5), (600, 1, 12.5, 100.0)],
    )


def test_percentiles_are_discrete_and_use_only_completed_flights(report):
    flights = [{"arr_delay": delay} for delay in [*range(1, 11), None]] + [
        {"aerolinea_sk": 99, "arr_delay": -5}
    ]
    flights += [{"arr_delay": 999, "cancelled": 1}, {"arr_delay": 999, "diverted": 1}]
    expected = [(1, 10, 1, 5, 9, 10, 10), (99, 1, -5, -5, -5, -5, -5)]
    assert_same_rows(report(delays.arrival_delay_percentiles, flights), expected)


def test_rolling_average_spans_seven_calendar_days_and_is_flight_weighted(report):
    values = [(1, 10), (1, 20), (7, 60), (8, None), (15, None)]
    flights = [
        {"flight_date": date(2024, 1, day), "arr_delay": delay} for day, delay in values
    ]
    metrics_by_day = {
        1: (2, 2, 15.0),
        7: (1, 3, 30.0),
        8: (1, 2, 60.0),
        15: (1, 1, None),
    }
    expected = [
        (1, date(2024, 1, day), *metrics) for day, metrics in metrics_by_day.items()
    ]
    assert_same_rows(report(delays.rolling_airline_delay, flights), expected)


def test_scorecard_ranks_ties_equally_and_compares_year_over_year(report):
    prior_january = date(2023, 1, 1)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    values = [
        (1, prior_january, 4),
        (1, january, 9),
        (2, january, 9),
        (3, january, 5),
        (7, january, None),
        (1, february, 7),
    ]
    flights = [
        {"aerolinea_sk": key, "flight_date": day, "arr_delay": delay}
        for key, day, delay in values
    ]
    flights.append(
        {"flight_date": date(2024, 1, 31), "arr_delay": None, "cancelled": 1}
    )
    expected = [
        ("Q1", prior_january, 1, 4.0, 0.0, 1, None),
        ("Q1", january, 2, 9.0, 50.0, 1, 4.0),
        ("Q2", january, 1, 9.0, 0.0, 1, None),
        ("Q3", january, 1, 5.0, 0.0, 3, None),
        ("Q7", january, 1, None, 0.0, None, None),
        ("Q1", february, 1, 7.0, 0.0, 1, None),
    ]
    assert_same_rows(report(delays.airline_monthly_scorecard, flights), expected)


def test_routes_are_directed_and_require_five_completed_flights(report):
    routes = [(2, 1, 10)] * 5 + [(1, 2, 10)] * 5 + [(1, 3, 99)] * 4 + [(1, 77, 99)] * 5
    flights = [
        {"origen_sk": origin, "destino_sk": dest, "arr_delay": delay}
        for origin, dest, delay in routes
    ]
    rows = report(
        delays.worst_routes_per_airline, [*flights, {"destino_sk": 3, "cancelled": 1}]
    )
    assert_same_rows(
        rows, [("Q1", "ZAA", "ZBB", 5, 10.0, 1), ("Q1", "ZBB", "ZAA", 5, 10.0, 2)]
    )


def test_causes_must_sum_exactly_to_delays_of_at_least_fifteen_minutes(report):
    values = [(15, 15), (14.99, 14.99), (20, 20.01), (15, None), (None, None)]
    flights = [
        {"arr_delay": delay, "nas_delay": nas_delay} for delay, nas_delay in values
    ] + [{"arr_delay": 20, "diverted": 1}]
    issues = {
        row.flight_sk: row.issue
        for row in report(delays.delay_cause_mismatches, flights)
    }
    assert issues == {1: "unexpected", 2: "over", 3: "under"}


def test_disruption_period_requires_ten_percent_cancelled_and_ends_at_date_gap(report):
    leap_day, march_1, march_2, march_3, march_5 = date(2024, 2, 29), *(
        date(2024, 3, day) for day in (1, 2, 3, 5)
    )
    flight_counts = {leap_day: 10, march_1: 1, march_2: 11, march_3: 1, march_5: 1}
    flights = [
        {"flight_date": day, "cancelled": int(index == 0)}
        for day, count in flight_counts.items()
        for index in range(count)
    ]
    expected = [
        (1, leap_day, march_1, 2, 11, 2),
        (1, march_3, march_3, 1, 1, 1),
        (1, march_5, march_5, 1, 1, 1),
    ]
    assert_same_rows(report(airports.airport_disruption_spells, flights), expected)
