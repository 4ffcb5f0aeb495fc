"""The mix model recovers elasticities planted on a carried-over channel and three base variables."""

import datetime

import numpy as np
import pytest

from mixcraft.plans.mix import ADSTOCK_HALF_LIVES, MEDIA, MODEL_FEATURES, fit_mix_model

ELASTICITY = dict(zip(MODEL_FEATURES, [0.5, 0, 0, 0, 0, 0.5, -0.8, 0.2]))


def carried_over(x: np.ndarray, half_life: int) -> np.ndarray:
    decay, out = 0.5 ** (1 / half_life), x.copy()
    for t in range(1, len(x)):
        out[t] += decay * out[t - 1]
    return out


def test_recovers_planted_elasticities(spark):
    rng, rows = np.random.default_rng(5), []
    for g in range(6):
        table = {c: rng.lognormal(4, 1 if c in MEDIA else 0.2, 120) for c in MODEL_FEATURES}
        seen = {c: carried_over(x, ADSTOCK_HALF_LIVES[1]) if c in MEDIA else x for c, x in table.items()}
        units = np.expm1(3 + sum(ELASTICITY[c] * np.log1p(x) for c, x in seen.items()))
        for t in range(120):
            week = datetime.date(2020, 1, 5) + datetime.timedelta(weeks=t)
            rows.append((f"g{g}", week, float(units[t]), *[float(table[c][t]) for c in MODEL_FEATURES]))
    schema = "ppg_item string, week_start date, units_sold double, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    predicted, coefficients = fit_mix_model(spark.createDataFrame(rows, schema))
    found = {r["term"]: r["elasticity"] for r in coefficients.collect()}
    for c, want in ELASTICITY.items():
        assert found[c] == pytest.approx(want, abs=0.03)
    assert predicted.count() == 720
