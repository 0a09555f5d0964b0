"""Test generic operators against brute force on random rows with ties, duplicates and nulls."""

from datetime import date, timedelta
from itertools import groupby, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators import skew
from martwright.operators import krylov
from martwright.operators.components import connected_components
from martwright.operators.frames import missing_values
from martwright.operators.markov import absorption_probabilities
from martwright.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningSum,
    compute_window_measures,
)
from martwright.operators.periods import ValidityPeriods
from martwright.operators.ranks import with_rank_bands
from martwright.operators.sessions import Sessionizer
from martwright.operators.typos import find_single_edit_pairs
from tests.shop import sort_nulls_last, rows

PERIODS = ValidityPeriods("key", "first", "last")
SKEWED_KEYS = ["hot"] * 25 + [None] * 5 + [f"k{i}" for i in range(40)]


def day(epoch_day: int | None) -> date | None:
    return None if epoch_day is None else date(1970, 1, 1) + timedelta(epoch_day)


def test_hot_key_detection_selects_most_frequent_keys_up_to_limit(
    spark, set_option, monkeypatch
):
    keys = ["a"] * 9 + [None] * 7 + ["b"] * 5 + ["c"] * 4
    df = spark.createDataFrame([(key,) for key in keys], "key string")

    def get_hot_keys() -> list[tuple]:
        return rows(df.filter(skew.HotKeys.of(df, "key").include("key")).distinct())

    assert get_hot_keys() == []
    set_option(skew.HOT_KEY_ROWS_OPTION, "5")
    assert get_hot_keys() == [("a",), ("b",), (None,)]
    monkeypatch.setattr(skew, "FEWEST_TASKS", 3)
    assert get_hot_keys() == [("a",)]


def test_lookup_skips_hot_key_detection_for_known_unique_keys(spark, set_option):
    set_option(skew.BROADCAST_BYTES_OPTION, "0")
    unreadable_df = spark.range(100).select(
        F.raise_error("was read").cast("bigint").alias("id")
    )
    assert skew.look_up(unreadable_df, spark.range(5), "id").columns == ["id"]


def test_window_measures_match_brute_force(spark, any_plan):
    rng, values = Random(1), (None, None, -2, 5)
    records = [
        (rng.choice(SKEWED_KEYS), rng.randrange(-30, 30), record_id, rng.choice(values))
        for record_id in range(300)
    ]
    expected = []
    for _, history in groupby(sort_nulls_last(records), lambda record: record[0]):
        history = list(history)
        for index, record in enumerate(history):
            preceding = [other[3] for other in history[:index] if other[3]]
            following = [other[3] for other in history[index + 1 :] if other[3]]
            total = sum(preceding) + (record[3] or 0)
            expected.append(
                (*record, total, (preceding or [None])[-1], (following or [None])[0])
            )

    result_df = compute_window_measures(
        spark.createDataFrame(
            records + records[::3], "key string, time int, id int, value int"
        ),
        key="key",
        order=["time", "id"],
        slice_by=F.floor(F.col("time") / 4),
        measures={
            "sum": RunningSum("value"),
            "lag": PreviousNonNull("value"),
            "lead": NextNonNull("value"),
        },
        drop_copies=True,
    )
    assert rows(result_df) == sort_nulls_last(expected)


def test_sessionization_matches_brute_force(spark, any_plan):
    rng, gap_seconds = Random(2), 10
    records = [
        (rng.choice(SKEWED_KEYS), rng.choice([*range(-400, 400, 5), None]), event_id)
        for event_id in range(300)
    ]
    expected = []
    valid_records = sort_nulls_last(
        [record for record in records if None not in record]
    )
    for _, history in groupby(valid_records, lambda record: record[0]):
        prev_ts, session_no = None, 0
        for key, event_ts, event_id in history:
            if prev_ts is None or event_ts - prev_ts > gap_seconds:
                session_start = event_ts
                session_no = session_no + 1
                event_no = 0
            prev_ts, event_no = event_ts, event_no + 1
            expected.append((key, session_start, session_no, event_no, event_id))

    events_df = spark.createDataFrame(
        records + records[::3], "key string, second int, id int"
    )
    events_df = events_df.selectExpr(
        "key", "timestamp_seconds(second) AS time", "id", "1 AS one"
    )
    sessionizer = Sessionizer("key", "time", "id", timedelta(seconds=gap_seconds))
    session_columns = ("key", F.unix_seconds("session_start"), "session_no")

    sessionized_df = sessionizer.assign(events_df, event_no=RunningSum("one"))
    assert rows(sessionized_df, *session_columns, "event_no", "id") == sort_nulls_last(
        expected
    )
    cell_sessions_df = sessionizer.cells(events_df).select(*session_columns).distinct()
    assert rows(cell_sessions_df) == sorted({row[:3] for row in expected})


def random_histories(rng: Random, keys: list[str]) -> list[tuple]:
    """Return contiguous periods, some years long, for each listed key; the last is open-ended."""
    versions = []
    for key in keys:
        starts = sorted(
            rng.sample([-1500, *range(-5, 20), 1030, 2100], rng.randint(1, 5))
        )
        ends = [start - 1 for start in starts[1:]] + [None]
        versions += [(key, *period, rng.random()) for period in zip(starts, ends)]
    return versions


def versions_frame(spark, versions: list[tuple]):
    records = [
        (key, day(start), day(end), value) for key, start, end, value in versions
    ]
    return spark.createDataFrame(
        records, "key string, first date, last date, value double"
    )


def values_on(
    versions: list[tuple], key: str | None, epoch_day: int | None
) -> list[float]:
    return [
        value
        for version_key, start, end, value in versions
        if version_key == key and epoch_day is not None
        if start <= epoch_day and (end is None or epoch_day <= end)
    ]


def test_point_in_time_lookup_returns_all_valid_versions(spark, any_plan):
    rng = Random(3)
    versions = random_histories(rng, ["hot", "hot", *SKEWED_KEYS[-30:]])
    days = [None, -1501, -1500, -1024, *range(-7, 22), 1024, 1029, 1030, 2100, 9000]
    facts = [
        (fact_id, rng.choice(SKEWED_KEYS), rng.choice(days)) for fact_id in range(400)
    ]
    facts_df = spark.createDataFrame(
        [(fact_id, key, day(as_of)) for fact_id, key, as_of in facts],
        "id int, owner string, day date",
    )
    result_df = PERIODS.look_up(
        facts_df, versions_frame(spark, versions), "owner", "day"
    )
    assert rows(result_df, "id", "value") == sort_nulls_last(
        (fact_id, value)
        for fact_id, key, as_of in facts
        for value in values_on(versions, key, as_of) or [None]
    )


def test_overlapping_periods_resolve_to_lowest_value_per_day(spark):
    versions = random_histories(
        Random(4), ["crowded"] * 40 + ["shared"] * 3 + ["single"]
    )
    facts = list(
        product(["crowded", "shared", "single"], [-2000, *range(-7, 22), 1030, 3000])
    )
    facts_df = spark.createDataFrame(
        [(key, day(as_of)) for key, as_of in facts], "owner string, day date"
    )
    timeline_df = PERIODS.lowest_per_day(versions_frame(spark, versions), "value")
    result_df = PERIODS.look_up(facts_df, timeline_df, "owner", "day")
    assert rows(result_df, "owner", "day", "value") == sorted(
        (key, day(as_of), min(values_on(versions, key, as_of), default=None))
        for key, as_of in facts
    )


def test_missing_values_ignores_nulls_and_duplicates_on_both_sides(spark):
    required_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "value int")
    existing_df = spark.createDataFrame([(2,), (2,), (3,), (None,)], "value int")
    assert rows(missing_values("value", required_df, existing_df)) == [(1,)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.integers(-3, 3) | st.integers(-(10**9), 10**9), min_size=1, max_size=40
    )
)
def test_rank_bands_match_fraction_of_smaller_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert rows(with_rank_bands(df, 5, band=F.col("value"))) == sorted(
        (value, 1 + 5 * sum(other < value for other in values) // len(values))
        for value in values
    )


def test_connected_components_separates_long_chain_hub_and_pair(spark):
    chain_edges = [(node, node + 1) for node in range(200)]
    hub_edges = [(spoke, 1000) for spoke in range(1001, 1100)]
    pair_and_self_loop = [(2000, 2001), (2001, 2000), (7, 7)]
    edges_df = spark.createDataFrame(
        chain_edges + hub_edges + pair_and_self_loop, "a int, b int"
    )
    groups = connected_components(edges_df).groupBy("component")
    assert rows(
        groups.agg(F.min("node"), F.max("node"), F.count("*")).drop("component")
    ) == [
        (0, 200, 201),
        (1000, 1099, 100),
        (2000, 2001, 2),
    ]


def test_absorption_probabilities_solve_the_linear_system(spark, any_plan):
    rng, states = Random(5), list("abcde")
    weights = {pair: rng.randint(0, 2) for pair in product(states, states)}
    weights |= {
        (state, end): rng.randint(20, 60) for state in states for end in ("goal", None)
    }
    totals = {
        state: sum(n for (s, _), n in weights.items() if s == state) for state in states
    }
    transition_matrix = np.array(
        [[weights[s, t] / totals[s] for t in [*states, "goal"]] for s in states]
    )
    expected = np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )

    transitions = [(*pair, n) for pair, n in weights.items() if n] + [
        ("z", "z", 3),
        ("z", None, 1),
    ]
    df = spark.createDataFrame(
        transitions, "state string, target string, weight bigint"
    )
    actual = dict(rows(absorption_probabilities(df, "goal")))
    assert actual.pop("z") == 0
    assert actual == pytest.approx(dict(zip(states, expected)), abs=1e-10)


def test_solver_converges_quickly_on_cycle_with_low_exit_probability(
    spark, monkeypatch
):
    calls, original = [], krylov._inner_products
    monkeypatch.setattr(
        krylov, "_inner_products", lambda vectors: calls.append(1) or original(vectors)
    )
    transitions = [
        ("a", "b", 40_000),
        ("b", "a", 40_000),
        ("a", "goal", 1),
        ("b", None, 1),
    ]
    df = spark.createDataFrame(
        transitions, "state string, target string, weight bigint"
    )
    actual = dict(rows(absorption_probabilities(df, "goal")))
    assert actual == pytest.approx(
        {"a": 40_001 / 80_001, "b": 40_000 / 80_001}, abs=1e-9
    )
    assert len(calls) <= 4


def test_single_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé😀", repeat=size)
    ]

    def is_single_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    df = spark.createDataFrame([(text,) for text in texts], "a string")
    expected = sorted(pair for pair in product(texts, texts) if is_single_edit(*pair))
    assert rows(find_single_edit_pairs(df, df.toDF("b"))) == expected
