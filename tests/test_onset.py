"""Drift from the usual level, against a plain fold over each sensor's values."""

import datetime as dt
import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest
from faultlens.operators.onset import first_drift


def plain_fold(series, slack=2.0, limit=20.0):
    """series: (time, z) in order -> (direction, onset, detected)."""
    sums, starts = {"up": 0.0, "down": 0.0}, {}
    for t, z in series:
        for name, sign in (("up", 1), ("down", -1)):
            if sums[name] == 0:
                starts[name] = t
            sums[name] = max(0.0, sums[name] + sign * z - slack)
            if sums[name] > limit:
                return name, starts[name], t
    return None, None, None


def test_sums_start_again_and_skip_missing_values():
    nan = math.nan
    up = [30.0, nan, 0.0, 0.0]
    later = [5.0, -9.0, nan, 25.0]
    down = [-10.0, nan, -10.0, -10.0]
    steady = [1.0, -1.0, 2.0, nan]
    found = first_drift(np.array([up, later, down, steady]).T, 2.0, 20.0)
    assert found == [("up", 0, 0), ("up", 3, 3), ("down", 0, 3), None]
