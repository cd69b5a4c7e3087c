"""Tests for alert suppression edge cases and per-user processing. All alerts are synthetic."""

import math
from types import SimpleNamespace

import pandas as pd

from tests.builders import add_file, alert, at
from tests.compare import sorted_rows
from tillwatch.sources.snapshot import stream_table
from tillwatch.streaming import suppression
from tillwatch.streaming.running import Run, await_queries


def test_user_chunks_are_aggregated_without_pandas_groupby(monkeypatch):
    cooldown = suppression.SUPPRESSION_MICROS
    state_updates = []
    chunks = [
        pd.DataFrame(
            {"user_id": "ann", "window_start": [cooldown, 1, 0], "risk_score": scores}
        )
        for scores in ([math.nan, 5.0, 70.0], [20.0, 5.0, math.nan], [30.0, 5.0, 60.0])
    ]
    state = SimpleNamespace(getOption=None, update=state_updates.append)
    monkeypatch.delattr(pd.DataFrame, "groupby")

    (result_pdf,) = suppression._suppress_user_alerts(("ann",), chunks, state)
    assert result_pdf.to_numpy().tolist() == [
        ["ann", 0, 70, 1, 0],
        ["ann", cooldown, 30, 2, 1],
    ]
    assert state_updates == [(cooldown, cooldown, 2, 0)]


def test_handles_nulls_and_duplicates_across_restarts(spark, tmp_path):
    first_batch = [
        *(alert("ann", at(0), risk_score=score) for score in (None, 40.0, 40.0, 10.0)),
        alert("ann", at(9)),
        alert("bob", at(0), risk_score=None),
        alert("cy", at(0)),
        alert("cy", window_start=None, risk_score=99.0),
        alert("", at(0)),
        alert(None, at(0)),
        alert(None, at(1)),
    ]
    second_batch = [alert("ann", at(9)), alert("ann", at(10), 0), alert(None, at(10))]
    path = str(tmp_path / "notices")
    run_config = Run(str(tmp_path / "checkpoint"), until_caught_up=True)
    for batch in (first_batch, [], second_batch):
        add_file(tmp_path, "stored_alerts", batch)
        alerts_df = stream_table(spark, tmp_path, "stored_alerts")
        await_queries(suppression.start_alert_suppression(alerts_df, path, run_config))

    assert sorted_rows(spark.read.parquet(path)) == [
        ("", at(0), 50, 1, 0),
        ("ann", at(0), 40, 1, 0),
        ("ann", at(10), 0, 2, 1),
        ("bob", at(0), None, 1, 0),
        ("cy", at(0), 50, 1, 0),
        (None, at(0), 50, 1, 0),
        (None, at(10), 50, 2, 1),
    ]
