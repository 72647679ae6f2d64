"""Standardization and principal components against NumPy."""

import os

import numpy as np
import pytest
from clicklens.plans import jobs
from clicklens.schemas import PROFILE_FEATURES
from tests.conftest import data_root

FEATS = list(PROFILE_FEATURES)


def numpy_map(x):
    n = len(x)
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1) if n > 1 else np.zeros(x.shape[1])
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, ddof=1))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        lead = int(np.argmax(np.round(np.abs(vectors[:, k]), 9)))
        if vectors[lead, k] < 0:
            vectors[:, k] *= -1
    return mean, std, z, values, vectors


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def profiles(spark, folder):
    rows = jobs.session_profiles(spark, folder).collect()
    keys = [r.session_id for r in rows]
    x = np.array([[float(r[f]) for f in FEATS] for r in rows])
    return keys, x


def test_session_map_matches_numpy(spark, folder, profiles):
    keys, x = profiles
    _, _, z, values, vectors = numpy_map(x)
    got = {r.session_id: (r.pc1, r.pc2) for r in jobs.session_map(spark, folder).collect()}
    pcs = z @ vectors[:, :2]
    for key, (a, b) in zip(keys, pcs):
        assert got[key] == pytest.approx((a, b), abs=1e-9)
    loadings = {r.feature: (r.pc1, r.pc2) for r in jobs.profile_loadings(spark, folder).collect()}
    assert [loadings[f] for f in FEATS] == [pytest.approx(tuple(v), abs=1e-9) for v in vectors[:, :2]]
    explained = sorted(jobs.pca_explained_variance(spark, folder).collect())
    assert [r.eigenvalue for r in explained] == pytest.approx(list(values), abs=1e-9)
    assert sum(r.share for r in explained) == pytest.approx(1.0)
    assert abs(explained[-1].eigenvalue) < 1e-9
    assert pcs.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert pcs.var(axis=0, ddof=1) == pytest.approx(values[:2], rel=1e-9)


def test_standardized_profiles_and_summary(spark, folder, profiles):
    keys, x = profiles
    _, _, z, _, _ = numpy_map(x)
    got = {r.session_id: [r[f] for f in FEATS] for r in jobs.standardized_profiles(spark, folder).collect()}
    for key, row in zip(keys, z):
        assert got[key] == pytest.approx(list(row), abs=1e-9)
    summary = {r.feature: r for r in jobs.scaled_feature_summary(spark, folder).collect()}
    for i, f in enumerate(FEATS):
        assert summary[f].mean == pytest.approx(0.0, abs=1e-9)
        assert summary[f].variance == pytest.approx(1.0)
        assert summary[f].min == pytest.approx(z[:, i].min())
        assert summary[f].max == pytest.approx(z[:, i].max())


def test_correlations_match_numpy(spark, folder, profiles):
    _, x = profiles
    corr = np.corrcoef(x, rowvar=False)
    got = {(r.feature_a, r.feature_b): r.correlation for r in jobs.feature_correlations(spark, folder).collect()}
    assert len(got) == 25
    for i, a in enumerate(FEATS):
        for j, b in enumerate(FEATS):
            assert got[(a, b)] == pytest.approx(corr[i, j], abs=1e-9)


def test_session_map_apply(spark, folder):
    enriched = jobs._weighted(spark, folder).where("clicked_at is not null")
    from clicklens.operators.reports import session_profiles
    fit = session_profiles(enriched.where("clicked_at < 1704067200")).collect()
    later = session_profiles(enriched.where("clicked_at >= 1704067200")).collect()
    xf = np.array([[float(r[f]) for f in FEATS] for r in fit])
    mean, std, _, _, vectors = numpy_map(xf)
    got = {r.session_id: (r.pc1, r.pc2) for r in jobs.session_map_apply(spark, folder).collect()}
    assert len(got) == len(later)
    for r in later:
        x = np.array([float(r[f]) for f in FEATS])
        z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
        assert got[r.session_id] == pytest.approx(tuple(z @ vectors[:, :2]), abs=1e-9)


def test_exported_rows_segmentation(spark, folder):
    rows = jobs.ingest_profile_rows(spark, folder).collect()
    x = np.array([[r[f] for f in FEATS] for r in rows])
    _, _, z, _, vectors = numpy_map(x)
    pcs = z @ vectors[:, :2]
    got = {(r.file_name, r.line_no): (r.pc1, r.pc2) for r in jobs.segment_exported_profiles(spark, folder).collect()}
    assert len(got) == len(rows)
    for r, (a, b) in zip(rows, pcs):
        assert got[(r.file_name, r.line_no)] == pytest.approx((a, b), abs=1e-9)
