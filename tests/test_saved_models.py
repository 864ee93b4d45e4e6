"""Fitted duration models are saved and can be applied again."""

import math
import os
from dataclasses import replace

import pytest

from dealclock.operators import models
from dealclock.plans import model_jobs
from dealclock.plans.context import context


@pytest.mark.parametrize("name", ["linear", "boosted", "control"])
def test_a_reloaded_model_gives_the_same_minutes(spark, data_root, monkeypatch, name):
    few_rounds = {"maxIter": 3}  # enough to see whether the saved model is the fitted one
    monkeypatch.setattr(models, "BOOSTED", replace(models.BOOSTED, params={**models.BOOSTED.params, **few_rounds}))
    monkeypatch.setattr(models, "CONTROL", replace(models.CONTROL, params={**models.CONTROL.params, **few_rounds}))
    folder, seed = os.path.join(data_root, "sf0.001"), 4712
    job = {"linear": model_jobs.linear_duration_model, "boosted": model_jobs.boosted_duration_model,
           "control": model_jobs.control_model}[name]
    got = {r.deal_id: r.prediction_min for r in job(spark, folder, seed=seed).collect()}
    ctx = context(spark, folder, seed=seed)
    assert got.keys() == {r.deal_id for r in ctx.test().select("deal_id").collect()} and got
    assert all(math.isfinite(v) for v in got.values())
    again = models.predict_minutes(ctx.load_model(name), ctx.test(), ["deal_id"]).collect()
    assert {r.deal_id: r.prediction_min for r in again} == pytest.approx(got)
