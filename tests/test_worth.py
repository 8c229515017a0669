"""What more rows and more columns add to a model, against Newton steps."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tabclf.jobs import prepared
from tabclf.sources.schemas import FEATURE_COLUMNS
from tests.test_campaign import newton


@pytest.fixture(scope="module")
def rows(sf001):
    df = pd.read_parquet(f"{sf001}/campaign_features.parquet")
    draw = lambda salt: df["row_key"].map(lambda k: int(hashlib.md5(f"{salt}{k}".encode()).hexdigest()[:8], 16) / 2**32)
    return df.assign(split=draw("split:42:"), size=draw("size:42:"))


def quality(train, holdout, columns):
    columns = list(columns)
    b, beta = newton(train[columns].to_numpy(), train["y"].to_numpy())
    p, y = 1 / (1 + np.exp(-(holdout[columns].to_numpy() @ beta + b))), holdout["y"].to_numpy()
    ranks = pd.Series(p.round(14)).rank().to_numpy()
    pos, neg = (y == 1).sum(), (y == 0).sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg), ((p > 0.5) == (y == 1)).mean(), -np.log(np.where(y == 1, p, 1 - p)).mean()


def test_samples_contain_each_other_and_equal_newton_steps(spark, sf001, rows):
    train, holdout = rows[rows["split"] < 0.7], rows[rows["split"] >= 0.7]
    got = {r["share"]: tuple(r)[1:] for r in prepared.data_size_curve(spark, sf001).collect()}
    assert set(got) == {0.01, 0.1, 1.0}
    for share, (n, auc, correct) in got.items():
        some = train[train["size"] < share]
        assert n == len(some)
        if some["y"].nunique() < 2:
            assert auc is None and correct is None
        else:
            want = quality(some, holdout, FEATURE_COLUMNS)
            assert auc == pytest.approx(want[0], abs=1e-5) and correct == pytest.approx(want[1], abs=1e-9)


def test_leaving_out_a_column_equals_newton_steps(spark, sf001, rows):
    train, holdout = rows[rows["split"] < 0.7], rows[rows["split"] >= 0.7]
    got = {r["left_out"]: (r["auc"], r["log_loss"]) for r in prepared.column_worth_report(spark, sf001).collect()}
    assert set(got) == {"none", *FEATURE_COLUMNS}
    for name in ("none", "duration", "age"):
        auc, _, loss = quality(train, holdout, [c for c in FEATURE_COLUMNS if c != name])
        assert got[name] == (pytest.approx(auc, abs=1e-5), pytest.approx(loss, rel=1e-6))
