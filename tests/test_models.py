"""Free-versus-paid classifiers, metrics and the weight learner."""

import math
import os

import pytest
from ludometrics.jobs import reports as report_jobs


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_weights_known_answer(spark, sf001):
    got = [(r["feature"], r["weight"]) for r in report_jobs.learn_success_weights(spark, sf001).collect()]
    assert got == [("positive_ratings", 0.5), ("average_playtime", 0.3), ("owners_numeric", 0.2)]
