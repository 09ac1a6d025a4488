"""Test point-in-time operators against plain Python reference implementations, with many events per day."""

import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabulark.operators.history import Timeline
from tests.helpers import rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = np.random.default_rng(3)
EVENTS = [
    (
        key,
        int(_RNG.random() < 0.2),
        date(2024, 1, 1) + timedelta(int(_RNG.integers(14))),
        _RNG.random() < 0.3,
    )
    for key in range(70)
]
FACTS = [
    (
        int(_RNG.integers(75)),
        int(_RNG.choice(4, p=[0.8, 0.15, 0.04, 0.01])),
        float(_RNG.integers(40)),
    )
    for _ in range(600)
]


@pytest.fixture(scope="module")
def timeline(table):
    events_df = table("key long, league int, day date, is_anchor boolean", *EVENTS)
    return Timeline(events_df, "key", "day", ["league"], col("is_anchor"))


@pytest.fixture(scope="module")
def facts(table):
    return table("key long, player int, amount double", *FACTS)


def expected_prior_events(same_day: bool) -> dict[int, list[int]]:
    past_events = sorted(
        (day, key, league) for key, league, day, is_anchor in EVENTS if not is_anchor
    )
    return {
        anchor: [
            key
            for day, key, event_league in past_events
            if event_league == league
            and (day < anchor_day or same_day and day == anchor_day)
        ]
        for anchor, league, anchor_day, is_anchor in EVENTS
        if is_anchor
    }


def expected_histories(same_day: bool) -> list[tuple[int, int, list[float]]]:
    histories = [
        (
            anchor,
            player,
            [
                amount
                for key, fact_player, amount in FACTS
                if fact_player == player and key in keys
            ],
        )
        for anchor, keys in expected_prior_events(same_day).items()
        for player in range(4)
    ]
    return [history for history in histories if history[2]]


@pytest.mark.parametrize("n", [1, 3, 50])
def test_last_events(timeline, n):
    expected = sorted(
        (anchor, key)
        for anchor, keys in expected_prior_events(False).items()
        for key in keys[-n:]
    )
    assert (
        rows(timeline.last_events(~col("is_anchor"), n), "key", "past_key") == expected
    )


@pytest.mark.parametrize("same_day", [True, False])
def test_running_sums(timeline, facts, same_day):
    timeline_facts = timeline.place(facts, ~col("is_anchor"), same_day)
    expected = [
        (anchor, player, sum(amounts))
        for anchor, player, amounts in expected_histories(same_day)
    ]
    assert (
        rows(timeline.running_sums(timeline_facts, "player", {"total": col("amount")}))
        == expected
    )


@pytest.mark.parametrize("chunk_values", [7, 10_000])
def test_running_median_is_exact_for_any_chunk_size(timeline, facts, chunk_values):
    timeline_facts = timeline.place(facts, ~col("is_anchor"), same_day=True)
    expected = [
        (anchor, player, len(amounts), statistics.median(amounts))
        for anchor, player, amounts in expected_histories(True)
    ]
    assert (
        rows(timeline.running_median(timeline_facts, "player", "amount", chunk_values))
        == expected
    )


def test_running_median_sketch_rank_error_is_within_one_percent(spark, timeline):
    large_facts_df = spark.range(200_000).selectExpr(
        "id % 70 as key", "0 as player", "double(id * 7919 % 100003) as amount"
    )
    timeline_facts = timeline.place(large_facts_df, ~col("is_anchor"), same_day=True)
    actual = rows(timeline.running_median_sketch(timeline_facts, "player", "amount"))
    ids = np.arange(200_000)
    prior_events = expected_prior_events(True)
    assert [anchor for anchor, *_ in actual] == [
        anchor for anchor, keys in prior_events.items() if keys
    ]
    for anchor, _, count, median in actual:
        amounts = (ids * 7919 % 100003)[np.isin(ids % 70, prior_events[anchor])]
        assert count == len(amounts)
        assert abs((amounts <= median).mean() - 0.5) < 0.01
