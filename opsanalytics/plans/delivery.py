"""Planning delivery trips: which stops one load serves, in which order and when.

Each day of a plant is a problem of its own.  Trips start as one per stop and are joined where
that saves most; then single stops move to better places and parts of trips turn round until
nothing gets cheaper.  A vehicle may wait on its way, so arrivals are set for the least
penalty: early or late minutes outside a stop's delivery window both cost.

Spark deals the days out to its tasks.  A day with very many stops is first divided into
territories, which are neighbouring directions as seen from the depot, so no task gets more
than a few hundred stops.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

TERRITORY_STOPS = 200
DIRECTIONS = 1024   # in which stops are counted to draw territories
NEAREST = 8         # stops beside which another one may be placed
PASSES = 10


class Terms(NamedTuple):
    """Where vehicles start, what they carry and what a minute outside a delivery window costs."""
    depot: tuple[float, float]
    capacity: int
    early_rate: float
    late_rate: float


class Round:
    """The stops of one territory and day, numbered from 1; 0 is the depot."""

    def __init__(self, places: np.ndarray, opens: Sequence[float], closes: Sequence[float], loads: Sequence[int], terms: Terms):
        points = np.concatenate([[terms.depot], places])
        self.apart = np.hypot(*(points[:, None] - points[None]).transpose(2, 0, 1))
        self.far = self.apart.tolist()  # read one by one, lists are faster
        self.opens, self.closes, self.loads, self.terms = [0.0, *opens], [0.0, *closes], [0, *loads], terms

    def best_times(self, trip: Sequence[int]) -> tuple[float, list[float]]:
        """The least penalty of a trip and the arrivals that cause it.

        Seen from a vehicle that never waits, delays only grow along a trip, and the best ones
        lie where some window opens or closes.
        """
        driven, at = [], 0
        for s in trip:
            driven.append((driven[-1] if driven else 0.0) + self.far[at][s])
            at = s
        delay, arrivals = 0.0, []
        for s, d in zip(trip, driven):
            delay = max(delay, self.opens[s] - d)
            if d + delay > self.closes[s]:
                break
            arrivals.append(d + delay)
        else:
            return 0.0, arrivals  # waiting for every window makes no stop late
        delays = sorted({0.0, *(max(0.0, w[s] - d) for s, d in zip(trip, driven) for w in (self.opens, self.closes))})
        cost, choices = [0.0] * len(delays), []
        for s, d in zip(trip, driven):
            best, chosen = 0, []
            for i, delay in enumerate(delays):
                best = i if cost[i] < cost[best] else best
                chosen.append(best)
            cost = [cost[b] + self.terms.early_rate * max(0.0, self.opens[s] - d - delay) + self.terms.late_rate * max(0.0, d + delay - self.closes[s])
                    for b, delay in zip(chosen, delays)]
            choices.append(chosen)
        least = min(range(len(delays)), key=cost.__getitem__)
        penalty, arrivals = cost[least], []
        for d, chosen in zip(reversed(driven), reversed(choices)):
            arrivals.append(d + delays[least])
            least = chosen[least]
        return penalty, arrivals[::-1]

    def penalty(self, trip: Sequence[int]) -> float:
        """The least penalty of a trip, as ``best_times`` finds it, without the arrivals.

        ``waits`` holds the delays up to which each further minute of waiting saves an early one.
        Where that makes a later stop late, the dearer of the two is avoided.
        """
        total, clock, at, waits = 0.0, 0.0, 0, []
        for s in trip:
            clock += self.far[at][s]
            at = s
            if clock < self.opens[s]:
                heappush(waits, (clock - self.opens[s], self.terms.early_rate))
            spare, rate, cut = self.closes[s] - clock, self.terms.late_rate, 0.0
            if spare < 0:
                total -= rate * spare
                spare = 0.0
            while waits and -waits[0][0] > spare and rate > 1e-12:
                delay, saved = heappop(waits)
                part = min(saved, rate)
                total += part * (-delay - spare)
                rate, cut = rate - part, cut + part
                if saved > part:
                    heappush(waits, (delay, saved - part))
            if cut and spare:
                heappush(waits, (-spare, cut))
        return total

    def cost(self, trip: Sequence[int]) -> float:
        """Distance there, around and back, and the least penalty."""
        at, clock, distance, late = 0, 0.0, 0.0, False
        for s in trip:
            drive = self.far[at][s]
            distance += drive
            clock = max(clock + drive, self.opens[s])  # waiting for every window costs nothing, unless it makes later stops late
            late = late or clock > self.closes[s]
            at = s
        return distance + self.far[at][0] + (self.penalty(trip) if late else 0.0)

    def join_trips(self) -> list[list[int]]:
        """One trip per stop, joined end to end in order of the distance saved."""
        trips = {s: [s] for s in range(1, len(self.loads))}
        of, cost, load = {s: s for s in trips}, {s: self.cost([s]) for s in trips}, dict(enumerate(self.loads))
        far, loads = self.apart, np.array(self.loads)
        saved = far[:1] + far[:, :1] - far
        pairs = np.flatnonzero(np.triu((saved > 0) & (loads + loads[:, None] <= self.terms.capacity), 1))
        inside = [False] * len(far)  # stops that are no longer first or last of their trip
        places = pairs[np.argsort(-saved.ravel()[pairs], kind="stable")]
        for i, j in zip(*(ends.tolist() for ends in np.divmod(places, len(far)))):
            if inside[i] or inside[j]:
                continue
            a, b = of[i], of[j]
            if a == b or load[a] + load[b] > self.terms.capacity:
                continue
            one, two = trips[a], trips[b]
            joined = (one if one[-1] == i else one[::-1]) + (two if two[0] == j else two[::-1])
            new, joined = min((self.cost(t), t) for t in (joined, joined[::-1]))
            if new < cost[a] + cost[b]:
                trips[a], cost[a], load[a] = joined, new, load[a] + load[b]
                of.update(dict.fromkeys(two, a))
                for s in joined[1:-1]:
                    inside[s] = True
                del trips[b]
        return list(trips.values())

    def distance(self, trip: Sequence[int]) -> float:
        return sum(self.far[i][j] for i, j in zip([0, *trip], [*trip, 0]))

    def improve(self, trips: list[list[int]]) -> list[list[int]]:
        """Move stops beside near ones and turn parts of trips round while that makes them cheaper.

        A trip costs its distance at least, so changes that are too long aren't costed.  Neither
        are those that were tried before, if the trips they touch are still the same.
        """
        far, slack = self.far, 1e-9  # distances may differ by rounding
        cost, load = [self.cost(t) for t in trips], [sum(self.loads[s] for s in t) for t in trips]
        length = [self.distance(t) for t in trips]
        of = {s: i for i, t in enumerate(trips) for s in t}
        near = (np.argsort(self.apart[:, 1:], axis=1, kind="stable")[:, :NEAREST + 1] + 1).tolist()
        now, changed, tried, turned = 0, [0] * len(trips), [-1] * len(far), [-1] * len(trips)  # when, counted in changes

        def put_trip(i: int, trip: list[int], new: float) -> None:
            trips[i], cost[i], length[i], changed[i] = trip, new, self.distance(trip), now

        for _ in range(PASSES):
            before = now
            for s in of:
                a = of[s]
                if changed[a] <= tried[s] and all(changed[of[beside]] <= tried[s] for beside in near[s]):
                    continue
                tried[s] = now
                rest = [x for x in trips[a] if x != s]
                left, rest_length = (self.cost(rest), self.distance(rest)) if rest else (0.0, 0.0)
                gain, best = 1e-6, None
                for beside in near[s]:
                    b = of[beside]
                    if beside == s or (b != a and load[b] + self.loads[s] > self.terms.capacity):
                        continue
                    base, driven, old = (rest, rest_length, cost[a]) if b == a else (trips[b], length[b], cost[a] + cost[b] - left)
                    at = base.index(beside)
                    for place in (at, at + 1):
                        i, j = base[place - 1] if place else 0, base[place] if place < len(base) else 0
                        if old - (driven + far[i][s] + far[s][j] - far[i][j]) <= gain - slack:
                            continue
                        put = base[:place] + [s] + base[place:]
                        new = self.cost(put)
                        better = cost[a] - new if b == a else cost[a] + cost[b] - left - new
                        if better > gain:
                            gain, best = better, (b, put, new)
                if best:
                    b, put, new = best
                    now += 1
                    put_trip(a, rest, left)
                    load[a] -= self.loads[s]
                    put_trip(b, put, new)
                    load[b], of[s] = load[b] + self.loads[s], b
            for i in range(len(trips)):
                if changed[i] <= turned[i]:
                    continue
                turned[i], count = now, len(trips[i])
                for first in range(count - 1):
                    for last in range(first + 2, count + 1):
                        trip = trips[i]
                        start, end = trip[first - 1] if first else 0, trip[last] if last < count else 0
                        longer = far[start][trip[last - 1]] + far[trip[first]][end] - far[start][trip[first]] - far[trip[last - 1]][end]
                        if length[i] + longer >= cost[i] - 1e-6 + slack:
                            continue
                        other_way = trip[:first] + trip[first:last][::-1] + trip[last:]
                        if (new := self.cost(other_way)) < cost[i] - 1e-6:
                            now += 1
                            put_trip(i, other_way, new)
            if now == before:
                break
        return [t for t in trips if t]


def _territories(stops: DataFrame, group: Sequence[str], depot: tuple[float, float]) -> DataFrame:
    """``stops`` with ``territory``: 0, or a part of a day that has more than ``TERRITORY_STOPS`` stops."""
    turn = F.atan2(F.col("y") - depot[1], F.col("x") - depot[0]) / (2 * math.pi) + 0.5
    stops = stops.withColumn("direction", F.least(F.floor(turn * DIRECTIONS), F.lit(DIRECTIONS - 1)))
    counted = stops.groupBy(*group, "direction").agg(F.count(F.lit(1)).alias("here"))
    before = F.sum("here").over(Window.partitionBy(*group).orderBy("direction")) - F.col("here")
    drawn = counted.select(*[F.col(c).alias(f"__{c}") for c in (*group, "direction")], "here", F.floor(before / TERRITORY_STOPS).alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*group, "direction")]
    part = F.pmod(F.xxhash64("stop"), F.ceil(F.col("here") / TERRITORY_STOPS))
    return stops.join(drawn, same).withColumn("territory", F.col("first") + part).select(*stops.columns, "territory").drop("direction")


def plan_trips(stops: DataFrame, group: Sequence[str], terms: Terms) -> DataFrame:
    """Trips for the ``stops`` of each ``group`` (such as a plant's day): ``trip, stop_no, stop, qty, arrival``.

    ``stops`` has one row per group and stop: ``stop`` (a whole number), ``qty`` to deliver, its
    place ``x`` and ``y``, and the minutes ``opens`` and ``closes``.  Stops that want nothing, and
    those with a NULL in any of these, aren't served.  Demand beyond a vehicle's capacity goes
    out in full loads first.  A unit of distance takes a minute.  Trips are numbered from 1
    within a territory; numbers of further territories start at multiples of 2**32.
    """
    columns = ["stop", "qty", "x", "y", "opens", "closes"]
    numbers = stops.select(*group, *[F.col(c).cast("long" if c in ("stop", "qty") else "double").alias(c) for c in columns])
    wanted = _territories(numbers.dropna(subset=columns).where("qty > 0"), group, terms.depot)

    def plan(day: pa.Table) -> pa.Table:
        day = day.sort_by("stop")
        stop, qty, x, y, opens, closes = (day[c].to_numpy() for c in columns)
        full, rest = qty // terms.capacity, np.flatnonzero(qty % terms.capacity)
        rounds = Round(np.stack([x, y], axis=1)[rest], opens[rest].tolist(), closes[rest].tolist(), (qty % terms.capacity)[rest].tolist(), terms)
        out = []  # trip, stop_no, row of the stop, quantity, arrival, how often
        trips = rounds.improve(rounds.join_trips())
        for number, trip in enumerate(trips, 1):
            for place, (s, arrival) in enumerate(zip(trip, rounds.best_times(trip)[1]), 1):
                out.append((number, place, rest[s - 1], rounds.loads[s], arrival, 1))
        number = len(trips) + 1
        for row in np.flatnonzero(full).tolist():
            drive = math.hypot(x[row] - terms.depot[0], y[row] - terms.depot[1])
            out.append((number, 1, row, terms.capacity, max(drive, opens[row]), full[row]))
            number += int(full[row])
        trip, place, row, load, arrival, times = map(np.array, zip(*out))
        kept = [day[c].take(pa.array(row)) for c in (*group, "territory")]
        return pa.table([*kept, trip, place.astype(np.int32), stop[row], load, arrival, times], names=[*group, "territory", "trip", "stop_no", "stop", "qty", "arrival", "times"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.select(*group, "territory").schema)
    # Planning takes long for its few bytes, so adaptive execution must not put all days into a few tasks.
    tasks = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    planned = wanted.repartition(tasks, *group, "territory").groupBy(*group, "territory").applyInArrow(plan, f"{kinds}, trip long, stop_no int, stop long, qty long, arrival double, times long")
    again = F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1))
    return (planned.select("*", again.alias("again"))
            .select(*group, (F.col("territory") * (1 << 32) + F.col("trip") + F.col("again")).alias("trip"), "stop_no", "stop", "qty", "arrival"))


def trip_costs(trips: DataFrame, stops: DataFrame, group: Sequence[str], terms: Terms) -> DataFrame:
    """Distance and penalty of every trip of a plan: ``(group, trip, distance, penalty)``."""
    placed = trips.join(stops.select(*group, "stop", "x", "y", "opens", "closes"), [*group, "stop"])
    order = Window.partitionBy(*group, "trip").orderBy("stop_no")
    distance = lambda x, y: F.hypot(F.col("x") - x, F.col("y") - y)
    from_last = distance(F.coalesce(F.lag("x").over(order), F.lit(terms.depot[0])), F.coalesce(F.lag("y").over(order), F.lit(terms.depot[1])))
    home: Column = F.when(F.lead("stop_no").over(order).isNull(), distance(*map(F.lit, terms.depot))).otherwise(0.0)
    late = (terms.early_rate * F.greatest(F.lit(0.0), F.col("opens") - F.col("arrival")) + terms.late_rate * F.greatest(F.lit(0.0), F.col("arrival") - F.col("closes")))
    return (placed.select(*group, "trip", (from_last + home).alias("distance"), late.alias("penalty"))
            .groupBy(*group, "trip").agg(F.sum("distance").alias("distance"), F.sum("penalty").alias("penalty")))
