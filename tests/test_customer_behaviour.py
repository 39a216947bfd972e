"""Purchase sequences against full enumeration, and the repurchase forecast against plain invoice counts.

All purchases written out below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import cleaning, repurchase, seasonality, sequences
from tillwise.plans import retail
from tillwise.sources.tables import read_invoice_lines

SALES = "customer_id long, stock_code string, sale_ts timestamp_ntz"


def patterns_of(purchases):
    """Every list of sets that is part of different purchases in this order."""
    found = {()}
    for bought in purchases:
        parts = [c for n in range(1, len(bought) + 1) for c in itertools.combinations(sorted(bought), n)]
        found |= {(*pattern, part) for pattern in found for part in parts}
    return found


def test_sequences_equal_full_enumeration(spark):
    draw = np.random.default_rng(4)
    customers = {c: [set(draw.choice(list("abBé"), draw.integers(1, 4))) for _ in range(draw.integers(1, 5))] for c in range(15)}
    rows = [(c, code, dt.datetime(2024, 1, 1 + day)) for c, purchases in customers.items()
            for day, bought in enumerate(purchases) for code in bought]
    # Two customers without a readable time count among all 17, so a fifth is 3.4 of them.
    sales = spark.createDataFrame(rows + rows[:9] + [(90, "a", None), (91, "b", None)], SALES)
    shown = [patterns_of(purchases) for purchases in customers.values()]
    count = lambda pattern: sum(pattern in one for one in shown)
    want = {p: (count(p), count(p) / 17, count(p) / count(p[:-1])) for p in set().union(*shown) if len(p) > 1 and count(p) >= 4}
    got = sequences.purchase_sequences(sales).collect()
    found = {tuple(map(tuple, r.pattern)): (r.n_customers, r.support, r.confidence) for r in got}
    assert len(got) == len(want) and max(map(len, want)) > 2 and found.keys() == want.keys()
    assert all(found[p] == pytest.approx(want[p]) for p in want)


def test_a_share_exactly_at_the_limit_counts(spark):
    rows = [(c, code, dt.datetime(2024, 1, day)) for c in range(7) for code, day in (("a", 1), ("b", 2))]
    sales = spark.createDataFrame(rows + [(c, f"x{c}", dt.datetime(2024, 1, 1)) for c in range(7, 35)], SALES)
    assert [(r.pattern, r.n_customers) for r in sequences.purchase_sequences(sales).collect()] == [([["a"], ["b"]], 7)]


def pairs_in_order(score, bought_again):
    """Share of pairs of a returning and a lost customer in which the first scores higher; ties count half."""
    again, lost = score[bought_again].to_numpy(), score[~bought_again].to_numpy()
    return (np.sign(again[:, None] - lost) + 1).mean() / 2


def test_repurchase_forecast_is_as_good_as_invoice_counts(spark, sf_medium):
    sales = cleaning.valid_customer_sales(read_invoice_lines(spark, sf_medium), ["invoice_no"])
    start = seasonality.month_after(sales.agg(F.trunc(F.to_date(F.max("sale_ts")), "month")).first()[0], -3)
    counts = sales.where(F.to_date("sale_ts") < F.lit(start)).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("invoices")).toPandas()
    found = retail.customer_repurchase_forecast(spark, sf_medium).toPandas()
    both = found.merge(counts, on="customer_id")
    assert len(both) == len(found) == len(counts) and found.probability.between(0, 1).all()
    assert pairs_in_order(both.probability, both.bought_again) >= pairs_in_order(both.invoices, both.bought_again) - 0.02
    assert abs(both.probability.mean() - both.bought_again.mean()) < 0.2


def test_repurchase_scores_ignore_later_sales(spark, sf_small):
    monthly = repurchase.monthly_invoices(cleaning.valid_customer_sales(read_invoice_lines(spark, sf_small), ["invoice_no"]))
    start = seasonality.month_after(monthly.agg(F.max("month")).first()[0], -3)
    scores = lambda rows: {r.customer_id: r.probability for r in repurchase.repurchase_forecast(rows, start).collect()}
    assert scores(monthly) == pytest.approx(scores(monthly.where(F.col("month") < F.lit(start))))


def test_repurchase_without_or_with_one_outcome(spark):
    rows = lambda months: spark.createDataFrame(
        [(c, dt.date(2024, m, 1), 1) for c in range(3) for m in months], "customer_id long, month date, invoices long")
    score = lambda months, at: {(r.probability, r.bought_again) for r in repurchase.repurchase_forecast(rows(months), dt.date(2024, at, 1)).collect()}
    assert score([5, 7], 6) == {(0.5, True)}  # nothing is known yet
    assert score([1], 9) == {(0.0, False)}  # nobody ever came back
    assert all(p > 0.99 and again for p, again in score(range(1, 10), 9))


def test_empty_tables(spark, tmp_path, sf_small):
    read_invoice_lines(spark, sf_small).limit(0).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for job in (retail.purchase_sequences, retail.customer_repurchase_forecast):
        assert job(spark, str(tmp_path)).count() == 0
