"""The run over all phases, with made-up gates in place of the real ones."""

import pytest

from dealclock.plans import phases


def test_a_failed_blocking_gate_ends_the_run(spark, tmp_path, monkeypatch):
    ran = []

    def gate(name, rows):
        def job(spark, data_dir, start, seed):
            ran.append(name)
            return spark.createDataFrame(rows, "criterion string, threshold string, value double, result string")
        return job

    monkeypatch.setattr(phases, "_write_outputs", lambda *_: None)
    monkeypatch.setattr(phases, "PHASES", [
        (1, "first", gate("first", [("rows", ">= 1", 5.0, "pass"), ("share", ">= 9", 1.0, "fail")]), [], ["rows"]),
        (3, "second", gate("second", [("rows", ">= 9", 5.0, "fail")]), [], ["rows"]),
        (5, "third", gate("third", [("gain", ">= 1", 5.0, "pass")]), [], [])])
    rows = sorted(tuple(r)[:6] for r in phases.gate_report(spark, str(tmp_path)).collect())
    assert rows == [(1, "first", "rows", ">= 1", 5.0, "pass"), (1, "first", "share", ">= 9", 1.0, "fail"),
                    (3, "second", "rows", ">= 9", 5.0, "fail")]
    with pytest.raises(phases.BlockingGateFailed, match="phase 3.*rows"):
        phases.run_all(spark, str(tmp_path))
    assert ran == ["first", "second"]  # what is written is not judged again
