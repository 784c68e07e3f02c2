"""Win-back campaigns, discount response and overlapping loads into a stored history."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.operators import response
from basketflow.plans import customers, evaluation
from basketflow.sources import tables


def test_forecast_response_matches_later_purchases(spark, data_root, tmp_path):
    got = evaluation.predict_discount_response(spark, f"{data_root}/sf0.1", str(tmp_path)).toPandas()
    assert got.feedback_id.is_unique and len(got) > 3000
    for tier in (0, 5, 10):
        given = got[got.given_discount == tier]
        assert got[f"probability_{tier}"].between(0, 1).all()
        assert abs(given[f"probability_{tier}"].mean() - given.purchased.mean()) < 0.05
    assert (got.probability_10 > got.probability_0).all()


def test_response_ignores_what_was_given_and_bought(spark):
    """Made-up outcomes in which a discount of ten percent doubles the chance of a purchase."""
    rng = random.Random(3)
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        tier = rng.choice([0, 5, 10])
        rows.append((i, f" {i % 50} ", 1.0, 2.0, 0.0, 3.0, 0.5, tier, int(rng.random() < (0.6 if tier == 10 else 0.3)), at))
    outcomes = response.offered_outcomes(spark.createDataFrame([*rows, rows[0], (9001, "1", 1.0, 2.0, 0.0, 3.0, 0.5, 7, 1, at)], tables.DISCOUNT_FEEDBACK_SCHEMA))
    assert outcomes.count() == 3000 and outcomes.where("CustomerID != trim(CustomerID)").isEmpty()
    model = response.fit_response(outcomes)
    other = outcomes.withColumns({"given_discount": F.lit(0), "purchased": F.lit(1)})
    chances = [response.predict_response(model, df).select("probability_0", "probability_5", "probability_10").distinct().collect() for df in (outcomes, other)]
    assert chances[0] == chances[1] and len(chances[0]) == 1
    assert abs(chances[0][0].probability_10 - 0.6) < 0.05 and abs(chances[0][0].probability_0 - 0.3) < 0.05
    assert response.predict_response(None, outcomes).where("probability_0 is not null").isEmpty()
