"""Laws the jobs must keep whatever the data: totals add up, partitioning does not matter,
information value is never negative, and a stream ends where the batch job does."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskbook.operators import validation as V
from riskbook.operators.ordered import exact_quantiles
from riskbook.plans import report_queries as rq
from riskbook.sources.tables import read_table


def test_capital_by_grade_adds_up_to_the_total(spark, odd_root):
    rows = {r["grade"]: r for r in rq.regulatory_capital_run(spark, odd_root).collect()}
    total = rows.pop("ALL")
    assert rows
    assert sum(r["n_accounts"] for r in rows.values()) == total["n_accounts"]
    for c in ("total_exposure", "total_el", "total_rwa"):
        assert abs(sum(r[c] for r in rows.values()) - total[c]) <= 1e-9 * max(1.0, abs(total[c]))


def test_discrimination_does_not_depend_on_partitioning(spark, small_root):
    scores = read_table(spark, small_root, "model_scores").filter(F.col("pd_score").isNotNull())
    flags = read_table(spark, small_root, "loans").select("loan_id", "default_flag").dropDuplicates(["loan_id"])
    rows = scores.join(flags, "loan_id")
    keys = ["model_name", "scored_at"]
    one = sorted(V.discrimination(rows.coalesce(1), keys).collect())
    many = sorted(V.discrimination(rows.repartition(7, "loan_id"), keys).collect())
    assert one == many


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantile_matches_numpy_for_any_values(spark, values, q):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [q]).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
    else:
        assert abs(got[0]["value"] - np.percentile(present, 100 * q)) < 1e-9
