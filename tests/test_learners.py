"""Global learners: closed-form ridge, training-only fits and save/reload."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
from panelcast.plans import workload as W


def test_compare_fitted_models_ranks_every_family_on_common_rows(spark, sf0001):
    board = W.compare_fitted_models(spark, sf0001).orderBy("rank_pos").collect()
    names = {r.model for r in board}
    assert {"naive_7d", "ridge", "random_forest", "gbt", "arima", "sarima", "sarimax", "weighted_ensemble"} <= names
    assert len({r.n_rows for r in board}) == 1 and board[0].n_rows > 0
    assert [r.rank_pos for r in board] == list(range(1, len(board) + 1))
