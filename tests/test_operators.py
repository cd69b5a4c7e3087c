"""Test the generic operators against brute-force implementations on skewed data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tests.builders import at, make_df
from tests.compare import sorted_rows
from tillwatch.functions.clock import floor_div
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import max_measure, total
from tillwatch.operators.ordered import (
    as_of_join,
    fixed_slices,
    sampled_slices,
    with_previous_row,
    with_running_aggregates,
)
from tillwatch.operators.ranking import keep_latest
from tillwatch.operators.trailing import (
    aggregate_trailing_at_events,
    aggregate_trailing_runs,
)
from tillwatch.schemas import LONG, STRING, TIMESTAMP, record

EVENT_SCHEMA = record(
    id=LONG, key=STRING, step=LONG, time=TIMESTAMP, value=LONG, colour=STRING
)


def build_events(seed: int) -> list[dict]:
    rng = Random(seed)
    steps = [rng.choice([7, rng.randint(-300, 300)]) for _ in range(600)]
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot"] * 6 + ["warm", "", f"cold{event_id % 9}"]),
            "step": step,
            "time": at(seconds=step),
            "value": rng.randint(-50, 50),
            "colour": rng.choice([None, "", "red", f"shade{rng.randrange(30)}"]),
        }
        for event_id, step in enumerate(steps)
    ]


EVENTS = build_events(seed=1)


@pytest.fixture
def events(spark):
    return make_df(spark, EVENTS, EVENT_SCHEMA)


@pytest.fixture
def measures(spark):
    return {"sum": total(col("value")), "peak": max_measure(col("value"))}


def every_span(span: int) -> dict[tuple[str, int], tuple]:
    events_by_window = {}
    for event in EVENTS:
        for window_end in range(event["step"], event["step"] + span):
            events_by_window.setdefault((event["key"], window_end), []).append(event)
    return {
        window: (
            sum(event["value"] for event in window_events),
            max(event["value"] for event in window_events),
            len({event["colour"] for event in window_events} - {None}),
        )
        for window, window_events in events_by_window.items()
    }


@pytest.mark.parametrize("span", [1, 3, 10])
def test_trailing_runs_cover_every_window_once(events, measures, span):
    runs_df = aggregate_trailing_runs(
        events, ["key"], col("step"), span, measures, "colour"
    )
    expanded_windows = [
        ((key, step), tuple(aggregates))
        for key, first, last, *aggregates in sorted_rows(runs_df)
        for step in range(first, last + 1)
    ]
    assert expanded_windows == sorted(every_span(span).items())


@pytest.mark.parametrize("span", [1, 4, 200])
def test_trailing_at_events(events, measures, span):
    result_df = aggregate_trailing_at_events(
        events, ["key"], col("step"), span, measures, "colour"
    )
    aggregates = every_span(span)
    windows = {(event["key"], event["step"]) for event in EVENTS}
    assert sorted_rows(result_df) == sorted(
        (*window, *aggregates[window]) for window in windows
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sampled", [True, False])
def test_running_aggregates_and_previous_rows_cross_slice_boundaries(
    events, measures, keys, sampled
):
    order_by = ["step", "id"]
    fixed_slicing = fixed_slices(floor_div(col("step"), 25))
    slicing = sampled_slices(events, keys, order_by) if sampled else fixed_slicing
    values_by_key = {}
    expected_running = []
    expected_previous = []
    for event in sorted(EVENTS, key=lambda event: (event["step"], event["id"])):
        values = values_by_key.setdefault(tuple(event[key] for key in keys), [])
        expected_previous.append((event["id"], values[-1] if values else None))
        values.append(event["value"])
        expected_running.append((event["id"], sum(values), max(values)))

    totals_df = with_running_aggregates(events, keys, order_by, slicing, measures)
    assert sorted_rows(totals_df, "id", "sum", "peak") == sorted(expected_running)
    projected_df = events.select("key", *order_by, "value")
    projected_totals_df = with_running_aggregates(
        events, keys, order_by, slicing, measures, projected_df
    )
    assert sorted_rows(projected_totals_df) == sorted_rows(totals_df)
    lagged_df = with_previous_row(events, keys, order_by, slicing, ["value"])
    assert sorted_rows(lagged_df.select("id", "previous.value")) == sorted(
        expected_previous
    )


def test_sampled_slices_split_only_hot_keys_into_balanced_slices(spark):
    id_col = col("id")
    df = spark.range(60_000).withColumn(
        "key", when(id_col % 3 == 0, -1).otherwise(id_col)
    )
    slicing = sampled_slices(df, ["key"], ["id"])
    slice_sizes = sorted_rows(
        df.filter(slicing.is_split).groupBy("key", slicing.number).count()
    )
    assert {key for key, _, _ in slice_sizes} == {-1}
    assert max(size for _, _, size in slice_sizes) < 10_000


def test_sampled_slices_scale_to_high_shuffle_partition_counts(spark):
    session = spark.newSession()
    df = session.range(100_000).withColumn("key", col("id") % 3)
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    slicing = sampled_slices(df, ["key"], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", "3")

    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], slicing, {"place": total(lit(1))}
    )
    assert numbered_df.filter("place != id div 3 + 1").count() == 0
    assert df.select(slicing.number).distinct().count() > 4000


def test_as_of_join_includes_facts_with_equal_timestamps(spark, events):
    facts = build_events(seed=2)[:60]
    fact_col = struct("step", "value").alias("fact")
    input_dfs = events, make_df(spark, facts, EVENT_SCHEMA).select(
        "key", "time", fact_col
    )
    joined_df = as_of_join(*input_dfs, ["key"], "time", "id", "fact")

    def get_expected_row(event: dict) -> tuple:
        candidates = [
            f for f in facts if f["key"] == event["key"] and f["step"] <= event["step"]
        ]
        return event["id"], *max(
            ((f["step"], f["value"]) for f in candidates), default=(None, None)
        )

    assert sorted_rows(joined_df.select("id", "fact.*")) == list(
        map(get_expected_row, EVENTS)
    )


def test_keep_latest_partially_deduplicates_before_shuffle(events, capsys):
    latest_df = keep_latest(events, ["key"], ["id"])
    assert dict(sorted_rows(latest_df, "key", "id")) == {
        event["key"]: event["id"] for event in EVENTS
    }
    latest_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    id_col = col("id")
    df = session.range(50_000).withColumn(
        "key", when(id_col < 500, id_col).otherwise(0)
    )
    first_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))

    joined_df = lookup_join(df, first_ids_df, ["key"])
    counts_df = joined_df.groupBy("key").agg(count_if(id_col > col("first")))
    assert Counter(count for _, count in counts_df.collect()) == {0: 499, 49_500: 1}
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out
