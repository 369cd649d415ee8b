"""Patient panels, late encounters and trial arms, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ferrule.functions import student


def test_t_distribution_has_the_published_values():
    table = {1: 12.706, 2: 4.303, 5: 2.571, 10: 2.228, 30: 2.042, 120: 1.980, 10_000_000: 1.960}
    assert {df: round(student.reach(df), 3) for df in table} == table
    assert student.two_sided(0, 7) == 1 and abs(student.two_sided(3.169, 10) - 0.01) < 1e-5
