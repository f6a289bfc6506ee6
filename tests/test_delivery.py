"""Delivery trips: every rule of a trip, and the cost against serving stops by direction."""

import datetime as dt
import itertools
import math
import random

import pytest

from opsanalytics.plans import delivery

TERMS = delivery.Terms((50.0, 50.0), 100, 0.2, 1.0)
COLUMNS = "plant string, day date, stop long, qty long, x double, y double, opens double, closes double"


def stops_of(rng, plant, day, count):
    out = []
    for stop in range(count):
        opens = 30.0 * rng.randrange(5)
        out.append((plant, day, stop, rng.choice([1, 8, 20, 35, 60, 100, 100, 230]), rng.uniform(0, 100), rng.uniform(0, 100), opens, opens + 120))
    return out


def cost_by_direction(stops):
    """Fill one trip after the other, counter-clockwise from east, without waiting."""
    total, free, at, clock = 0.0, 0, None, 0.0
    home = TERMS.depot
    for _, _, _, qty, x, y, opens, closes in sorted(stops, key=lambda s: math.atan2(s[5] - 50, s[4] - 50) % (2 * math.pi)):
        while qty:
            if not free:
                total += math.dist(at, home) if at else 0.0
                free, at, clock = TERMS.capacity, home, 0.0
            drive = math.dist(at, (x, y))
            clock += drive
            total += drive + 0.2 * max(0, opens - clock) + max(0, clock - closes)
            given = min(free, qty)
            qty, free, at = qty - given, free - given, (x, y)
    return total + math.dist(at, home)


@pytest.fixture(scope="module")
def stops():
    rng = random.Random(2)
    days = [dt.date(2023, 1, d) for d in range(1, 9)]
    return [s for plant, day in itertools.product(["A", None], days) for s in stops_of(rng, plant, day, rng.randint(1, 40))]


def test_trips_keep_every_rule_and_cost_less(spark, stops):
    odd = [("A", dt.date(2023, 1, 1), 900, 0, 1.0, 1.0, 0.0, 9.0), ("A", dt.date(2023, 1, 1), 901, 5, None, 1.0, 0.0, 9.0)]
    table = spark.createDataFrame(stops + odd, COLUMNS)
    rows = delivery.plan_trips(table, ["plant", "day"], TERMS).collect()
    by_stop = {(s[0], s[1], s[2]): s for s in stops}
    delivered = dict.fromkeys(by_stop, 0)
    trips = {}
    for r in rows:
        assert r.qty > 0
        delivered[r.plant, r.day, r.stop] += r.qty
        trips.setdefault((r.plant, r.day, r.trip), []).append(r)
    assert delivered == {k: s[3] for k, s in by_stop.items()}
    cost = 0.0
    for (plant, day, _), trip in trips.items():
        trip.sort(key=lambda r: r.stop_no)
        assert [r.stop_no for r in trip] == list(range(1, len(trip) + 1))
        assert sum(r.qty for r in trip) <= TERMS.capacity and len({r.stop for r in trip}) == len(trip)
        at, clock = TERMS.depot, 0.0
        for r in trip:
            _, _, _, _, x, y, opens, closes = by_stop[plant, day, r.stop]
            assert r.arrival >= clock + math.dist(at, (x, y)) - 1e-6
            cost += math.dist(at, (x, y)) + 0.2 * max(0, opens - r.arrival) + max(0, r.arrival - closes)
            at, clock = (x, y), r.arrival
        cost += math.dist(at, TERMS.depot)
    days = {k[:2] for k in by_stop}
    assert cost <= 0.95 * sum(cost_by_direction([s for s in stops if s[:2] == d]) for d in days)


def test_costs_of_a_plan(spark):
    day = dt.date(2023, 1, 1)
    stops = spark.createDataFrame([("A", day, 1, 5, 53.0, 54.0, 10.0, 20.0), ("A", day, 2, 5, 53.0, 50.0, 0.0, 3.0)], COLUMNS)
    trips = spark.createDataFrame([("A", day, 1, 1, 1, 5, 5.0), ("A", day, 1, 2, 2, 5, 9.0)],
                                  "plant string, day date, trip long, stop_no int, stop long, qty long, arrival double")
    row = delivery.trip_costs(trips, stops, ["plant", "day"], TERMS).first()
    assert (row.distance, row.penalty) == (5 + 4 + 3, 0.2 * 5 + 6)


def test_arrivals_have_the_least_penalty():
    rng = random.Random(4)
    for _ in range(40):
        count = rng.randint(1, 4)
        opens = [float(rng.randrange(0, 12)) for _ in range(count)]
        day = delivery.Round([[50.0 + rng.randrange(1, 4), 50.0] for _ in range(count)], opens, [o + 2 for o in opens], [1] * count, TERMS)
        trip = list(range(1, count + 1))
        penalty, arrivals = day.best_times(trip)
        best = math.inf
        for delays in itertools.combinations_with_replacement(range(16), count):
            at, clock, total = 0, 0.0, 0.0
            for s, delay in zip(trip, delays):
                clock += day.far[at][s]
                total += 0.2 * max(0, day.opens[s] - clock - delay) + max(0, clock + delay - day.closes[s])
                at = s
            best = min(best, total)
        assert penalty == pytest.approx(best)
        assert all(b - a >= day.far[i][i + 1] - 1e-9 for i, (a, b) in enumerate(zip([0.0, *arrivals], arrivals)))


def test_a_day_with_many_stops_is_divided(spark, monkeypatch):
    monkeypatch.setattr(delivery, "TERRITORY_STOPS", 20)
    stops = stops_of(random.Random(7), "A", dt.date(2023, 1, 1), 150)
    stops += [("A", dt.date(2023, 1, 1), 1000 + i, 10, 80.0, 50.0, 0.0, 120.0) for i in range(90)]  # all in one direction
    table = spark.createDataFrame(stops, COLUMNS)
    divided = delivery._territories(table, ["plant", "day"], TERMS.depot)
    sizes = [r["count"] for r in divided.groupBy("territory").count().collect()]
    assert sum(sizes) == len(stops) and max(sizes) <= 80
    trips = delivery.plan_trips(table, ["plant", "day"], TERMS)
    assert trips.groupBy("trip").agg({"qty": "sum"}).where("`sum(qty)` > 100").count() == 0
    assert trips.agg({"qty": "sum"}).first()[0] == sum(s[3] for s in stops)


def test_no_stops(spark):
    assert delivery.plan_trips(spark.createDataFrame([], COLUMNS), ["plant", "day"], TERMS).collect() == []


def test_planning_costs_each_change_once():
    rng = random.Random(5)
    opens = [30.0 * rng.randrange(5) for _ in range(150)]
    places = [[rng.uniform(0, 100), rng.uniform(0, 100)] for _ in opens]
    day = delivery.Round(places, opens, [o + 120 for o in opens], [rng.randint(1, 40) for _ in opens], TERMS)
    costed, cost = [], day.cost
    day.cost = lambda trip: costed.append(trip) or cost(trip)
    trips = day.improve(day.join_trips())
    assert sorted(s for t in trips for s in t) == list(range(1, 151))
    assert len(costed) < 10 * len(opens)


def test_penalty_without_arrivals():
    rng = random.Random(6)
    for _ in range(200):
        opens = [float(rng.randrange(0, 60)) for _ in range(rng.randint(1, 9))]
        terms = delivery.Terms((50.0, 50.0), 100, rng.choice([0.2, 1.5]), rng.choice([0.3, 1.0]))
        places = [[rng.uniform(40, 60), rng.uniform(40, 60)] for _ in opens]
        day = delivery.Round(places, opens, [o + rng.randrange(20) for o in opens], [1] * len(opens), terms)
        trip = rng.sample(range(1, len(opens) + 1), len(opens))
        assert day.penalty(trip) == pytest.approx(day.best_times(trip)[0], abs=1e-9)
