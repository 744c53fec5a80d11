"""Pair-based analytics recomputed in pandas from the (separately verified) pairs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from forecheck.operators import verification as V
from forecheck.plans import verification_jobs as J


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = str(data_root / "sf0.01")
    i = J.Inputs(spark, folder)
    means = i.means()
    from forecheck.operators import align as A
    pairs = A.pair_forecasts(A.hourly_forecasts_in_zones(i.fc, i.index), means)
    return i, pairs, pairs.toPandas(), means.toPandas()


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_contingency_and_reliability(inputs):
    _, sp, pdf, _ = inputs
    got = {(r.service, r.forecast_before_hr): r for r in V.rain_contingency(sp).collect()}
    p = pdf.dropna(subset=["f_precipitation_mm", "o_precipitation_mm"])
    for (s, lead), g in p.groupby(["service", "forecast_before_hr"]):
        fw, ow = g.f_precipitation_mm >= 0.1, g.o_precipitation_mm >= 0.1
        h, m, f, c = int((fw & ow).sum()), int((~fw & ow).sum()), int((fw & ~ow).sum()), int((~fw & ~ow).sum())
        r = got[(s, lead)]
        assert (r.hits, r.misses, r.false_alarms, r.correct_negatives) == (h, m, f, c)
        assert _close(r.pod, h / (h + m) if h + m else None) and _close(r.csi, h / (h + m + f) if h + m + f else None)
    rel = {(r.service, r.bin): r for r in V.pop_reliability(sp).collect()}
    q = pdf.dropna(subset=["f_precipitation_prob", "o_precipitation_mm"]).copy()
    q["bin"] = np.minimum(np.floor(q.f_precipitation_prob * 10), 9).astype(int)
    for (s, b), g in q.groupby(["service", "bin"]):
        r = rel[(s, b)]
        assert r.n_pairs == len(g) and _close(r.mean_prob, g.f_precipitation_prob.mean())
        assert _close(r.observed_freq, (g.o_precipitation_mm >= 0.1).mean())


def test_persistence_rank_growth_quantiles(inputs):
    _, sp, pdf, mdf = inputs
    means = mdf.set_index(["zone_id", "window_start"])["temp_c"].to_dict()
    p = pdf.dropna(subset=["f_temp_c", "o_temp_c"]).copy()
    p["persist"] = [means.get((z, t - pd.Timedelta(hours=lead + 1))) for z, t, lead in
                    zip(p.zone_id, p.target_start, p.forecast_before_hr)]
    p = p.dropna(subset=["persist"])
    got = {(r.service, r.forecast_before_hr): r for r in V.persistence_skill(sp, inputs[0].means()).collect()}
    for (s, lead), g in p.groupby(["service", "forecast_before_hr"]):
        r = got[(s, lead)]
        mf, mp = (g.f_temp_c - g.o_temp_c).abs().mean(), (g.persist - g.o_temp_c).abs().mean()
        assert r.n_pairs == len(g) and _close(r.mae_forecast, mf) and _close(r.mae_persistence, mp)
    both = pdf.dropna(subset=["f_temp_c", "o_temp_c"]).copy()
    both["e"] = (both.f_temp_c - both.o_temp_c).abs()
    both["day"] = both.target_start.dt.floor("D")
    day = both.groupby(["day", "service"]).e.agg(["mean", "size"]).reset_index()
    ranks = {(r.period_start, r.service): r.rank for r in V.service_rank(sp).collect()}
    for _, r in day.iterrows():
        smaller = ((day.day == r.day) & (day["mean"] < r["mean"])).sum()
        assert ranks[(r.day.to_pydatetime(), r.service)] == 1 + smaller
    lead = both.groupby(["service", "forecast_before_hr"]).e.mean().reset_index()
    growth = {r.service: r for r in V.lead_error_growth(sp).collect()}
    for s, g in lead.groupby("service"):
        slope, intercept = np.polyfit(g.forecast_before_hr.astype(float), g.e, 1)
        assert growth[s].n_leads == len(g) and _close(growth[s].slope, slope, 1e-6)
        assert _close(growth[s].intercept, intercept, 1e-6)
    for r in V.error_quantiles(sp).collect():
        e = np.sort(both[(both.service == r.service) & (both.forecast_before_hr == r.forecast_before_hr)].e.values)
        n = len(e)
        assert r.n_pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks_ok = [i + 1 for i, x in enumerate(e) if x == v]
            assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks_ok)


def test_bias_correction(inputs):
    _, sp, pdf, _ = inputs
    split = pd.Timestamp("2026-01-07")
    p = pdf.dropna(subset=["f_temp_c", "o_temp_c"])
    train, test = p[p.target_start < split], p[p.target_start >= split]
    fits = {}
    for k, g in train.groupby(["service", "forecast_before_hr", "zone_id"]):
        if g.f_temp_c.nunique() >= 2:
            b, a = np.polyfit(g.f_temp_c, g.o_temp_c, 1)
        else:
            b, a = 1.0, (g.o_temp_c - g.f_temp_c).mean()
        fits[k] = (a, b)
    got = {(r.service, r.forecast_before_hr): r for r in V.bias_correction(sp, "2026-01-07 00:00:00").collect()}
    for (s, lead), g in test.groupby(["service", "forecast_before_hr"]):
        corr = [fits.get((s, lead, z), (0.0, 1.0)) for z in g.zone_id]
        c = np.array([a + b * f for (a, b), f in zip(corr, g.f_temp_c)])
        r = got[(s, lead)]
        assert r.n_test == len(g) and r.n_train == len(train[(train.service == s) & (train.forecast_before_hr == lead)])
        assert _close(r.mae_raw, (g.f_temp_c - g.o_temp_c).abs().mean())
        assert _close(r.mae_corrected, np.abs(c - g.o_temp_c.values).mean(), 1e-6)
