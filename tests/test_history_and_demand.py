"""Stored history, prices in force, sessions, active customers, demand and density clusters.

Results are compared with reference SQL over whole tables. Invoice lines written out
below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.operators import density, seasonality
from tillwise.plans import mining, mining_sql, retail, retail_sql, warehouse, warehouse_sql
from tillwise.sources.tables import INVOICE_SCHEMA, read_invoice_lines
from tillwise.streaming import invoice_streams


@pytest.mark.parametrize("job, sql", [
    (retail.price_in_force, retail_sql.PRICE_IN_FORCE_SQL),
    (retail.sales_anomalies, retail_sql.SALES_ANOMALIES_SQL),
    (warehouse.stream_customer_sessions, warehouse_sql.CUSTOMER_SESSIONS_SQL),
    (mining.density_clusters, mining_sql.DENSITY_CLUSTERS_SQL),
])
def test_job_equals_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def lines(spark, rows):
    """Lines of ``number, day, country, arrival`` for customer 1, one product sold each day."""
    start = dt.datetime(2024, 1, 1, 12)
    return spark.createDataFrame([
        (n, f"{n}", f"p{n % 3}", None, 1, f"1/{day}/2024 9:00", 2, 1, country, start + dt.timedelta(days=arrival))
        for n, day, country, arrival in rows],
        INVOICE_SCHEMA.replace("DECIMAL(18,4)", "INT")).withColumn("unit_price", F.col("unit_price").cast("decimal(18,4)"))


@pytest.mark.parametrize("n_runs", [1, 3])
def test_star_doesnt_depend_on_runs(spark, odd_dir, n_runs):
    found = warehouse.incremental_star_load(spark, odd_dir, n_runs)
    assert_same_rows(rows_of_spark(found.drop("product_id")), rows_of_duck(duck(odd_dir), warehouse_sql.INCREMENTAL_STAR_SQL))
    ids = found.where("stock_code is not null").select("stock_code", "product_id").distinct()
    assert ids.count() == ids.select("stock_code").distinct().count() == ids.select("product_id").distinct().count()


def test_sessions_survive_a_restart_and_late_lines(spark, tmp_path):
    # Day 1 and day 3 are two sessions until the line of day 2 arrives.
    files = [lines(spark, [(1, 1, "A", 0), (2, 3, "A", 0)]), lines(spark, [(3, 2, "A", 1), (2, 3, "A", 0)])]
    found = []
    for i, part in enumerate(files):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / f"part{i}").glob("*.parquet")), tmp_path / "in" / f"{i}.parquet")
        invoice_streams.start_customer_sessions(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        found.append(sorted((r.session_start.day, r.session_end.day, r.n_invoices, r.n_lines)
                            for r in invoice_streams.read_latest_totals(spark, str(tmp_path / "out")).collect()))
    assert found == [[(1, 1, 1, 1), (3, 3, 1, 1)], [(1, 3, 3, 3)]]


def test_active_customers_are_close_to_exact(spark, sf_medium):
    found = {tuple(r)[:2]: r.active_customers for r in warehouse.rolling_active_customers(spark, sf_medium).collect()}
    exact = {row[:2]: row[2] for row in duck(sf_medium).execute(warehouse_sql.ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    off = [abs(found[k] - n) for k, n in exact.items()]
    assert all(d <= max(2, 0.15 * n) for d, n in zip(off, exact.values()))
    assert sum(d <= max(1, 0.05 * n) for d, n in zip(off, exact.values())) >= 0.95 * len(off)


def test_forecast_beats_last_year_and_ignores_later_sales(spark, sf_medium):
    rows = retail.product_demand_forecast(spark, sf_medium).toPandas()
    units = seasonality.monthly_units(retail.product_sales(spark, sf_medium), ["stock_code"])
    known = {(r.stock_code, r.month): r.units for r in units.collect()}
    naive = [known.get((code, seasonality.month_after(month, -12)), 0) for code, month in zip(rows.stock_code, rows.month)]
    assert abs(rows.forecast_units - rows.actual_units).sum() <= abs(rows.actual_units - naive).sum()
    assert rows.forecast_units.min() >= 0 and 0.4 <= rows.forecast_units.sum() / rows.actual_units.sum() <= 2
    start = min(rows.month)
    assert set(rows.stock_code) == {code for code, month in known if month < start}
    totals = {r.month: r.units for r in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    doubled = {month: n if month < start else 2 * n for month, n in totals.items()}
    later = units.withColumn("units", F.when(F.col("month") < F.lit(start), F.col("units")).otherwise(F.col("units") * 2))
    assert_same_rows(rows_of_spark(seasonality.forecast_units(later, doubled, start)),
                     rows_of_spark(seasonality.forecast_units(units, totals, start)))


def test_jobs_over_lines_survive_an_empty_table(spark, tmp_path, odd_dir):
    read_invoice_lines(spark, odd_dir).limit(0).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for job in (retail.price_in_force, retail.sales_anomalies, retail.product_demand_forecast, warehouse.rolling_active_customers):
        assert job(spark, str(tmp_path)).count() == 0


def test_density_of_a_line_of_points(spark):
    points = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 1, 2, 3, 4, 9, 9, 20, 5])], "sample_id long, x double")
    found = {r.sample_id: (r.cluster, r.is_core) for r in density.density_clusters(points, ["x"], 1.0, 3).collect()}
    assert found == {0: (1, False), 1: (1, True), 2: (1, True), 3: (1, True), 4: (1, True), 8: (1, False),
                     5: (None, False), 6: (None, False), 7: (None, False)}
    assert density.density_clusters(points.limit(0), ["x"], 1.0, 3).count() == 0
