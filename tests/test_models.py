"""Evaluate models on held-out years and check for look-ahead bias."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.plans import models
from ledgerpanel.queries import inputs
from ledgerpanel.queries import models as model_queries
from ledgerpanel.queries.common_sql import (
    QUARTER_END,
    STORED_PANEL_CTE,
    VALID_LIQUIDITY,
)
from ledgerpanel.schemas import CORE_PANEL_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import EDGE_PANEL, make_dataframe, quarter_end

QUARTERS = f"""WITH {STORED_PANEL_CTE},
dated AS (
    SELECT *, year(date) * 4 + quarter(date) - 1 AS quarter FROM panel WHERE rssdid IS NOT NULL AND date IS NOT NULL
)"""

LIQUIDITY_EXAMPLES = f"""{QUARTERS},
points AS (SELECT rssdid, quarter, max(cash / assets) AS y FROM dated WHERE {VALID_LIQUIDITY} GROUP BY ALL)
SELECT rssdid AS unique_id, {QUARTER_END} AS ds, y, previous_y
FROM points JOIN (SELECT rssdid, quarter + 1 AS quarter, y AS previous_y FROM points) USING (rssdid, quarter)
WHERE quarter >= 2011 * 4"""

CAPITAL_EXAMPLES = f"""{QUARTERS},
points AS (
    SELECT rssdid, quarter, min(equity / assets) AS capital FROM dated
    WHERE isfinite(equity) AND isfinite(assets) AND assets > 1e-10 GROUP BY ALL
)
SELECT rssdid, {QUARTER_END} AS quarter_end, capital, bool_or(later_capital < 0.02) AS shortfall
FROM points JOIN (SELECT rssdid, quarter AS later, capital AS later_capital FROM points) USING (rssdid)
WHERE later - quarter BETWEEN 1 AND 4 AND capital >= 0.02 AND quarter >= 2011 * 4 GROUP BY ALL"""

BANK_FEATURES = f"""WITH {STORED_PANEL_CTE}
SELECT rssdid, avg(ln(assets)) AS log_assets, avg(equity / assets) AS capital, avg(cash / assets) AS liquidity
FROM panel
WHERE rssdid IS NOT NULL AND isfinite(assets) AND equity > 1e-10 AND equity <= assets AND cash BETWEEN 0 AND assets
GROUP BY rssdid"""


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "examples", "estimate", "highest"),
    [
        (model_queries.pooled_liquidity_forecast, LIQUIDITY_EXAMPLES, "forecast", 10),
        (model_queries.capital_shortfall_classifier, CAPITAL_EXAMPLES, "score", 1),
        (model_queries.bank_peer_clusters, BANK_FEATURES, "cluster", 3),
    ],
    ids=["liquidity", "shortfall", "peers"],
)
def test_every_example_has_prediction_in_range(
    spark, request, tables, query, examples, estimate, highest
):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(
        result.where(F.col(estimate).between(0, highest)).drop(estimate),
        examples,
        data_dir,
    )


def test_liquidity_forecast_beats_naive_baseline_and_reports_both_maes(
    spark, sample_dir, tmp_path
):
    result = model_queries.pooled_liquidity_forecast(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    mae = (result.y - result.forecast).abs().mean()
    naive_mae = (result.y - result.previous_y).abs().mean()
    assert mae < 0.9 * naive_mae
    report = spark.read.parquet(str(tmp_path / "reports" / "liquidity_forecast"))
    assert_same_rows(report, [(len(result), mae, naive_mae)])


def test_shortfall_classifier_reports_auc_and_mse_within_thresholds(
    spark, sample_dir, tmp_path
):
    result = model_queries.capital_shortfall_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    margins = (
        result.score[result.shortfall].to_numpy()[:, None]
        - result.score[~result.shortfall].to_numpy()
    )
    report = spark.read.parquet(str(tmp_path / "reports" / "capital_shortfall")).first()
    assert (
        report.auc == pytest.approx((np.sign(margins).mean() + 1) / 2)
        and report.auc > 0.8
    )
    assert report.mse == pytest.approx(((result.score - result.shortfall) ** 2).mean())
    assert report.mse < 0.8 * report.base_rate_mse


@pytest.mark.parametrize(
    ("model", "day", "estimate", "last_unaffected"),
    [
        (models.pooled_liquidity_forecast, "ds", "forecast", date(2013, 3, 31)),
        (
            models.capital_shortfall_classifier,
            "quarter_end",
            "score",
            date(2012, 12, 31),
        ),
    ],
    ids=["liquidity", "shortfall"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, model, day, estimate, last_unaffected
):
    panel = inputs.panel(spark, sample_dir)
    factor = F.when(F.year("date") >= 2013, 0.25).otherwise(1.0)
    perturbed = panel.withColumns(
        {name: F.col(name) * factor for name in ("cash", "equity")}
    )
    is_unaffected = F.col(day) <= last_unaffected
    before, after = (
        model(df).predictions.where(is_unaffected).select(day, estimate)
        for df in (panel, perturbed)
    )
    assert_same_rows(before, after, tolerance=1e-6)


def test_liquidity_forecast_falls_back_to_naive_without_training_data(spark):
    result = models.pooled_liquidity_forecast(
        make_dataframe(spark, EDGE_PANEL, CORE_PANEL_SCHEMA)
    ).predictions.toPandas()
    assert len(result) > 0 and (result.forecast == result.previous_y).all()


def test_liquidity_forecast_trains_on_all_zero_cash(spark):
    panel = make_dataframe(
        spark,
        [("1", None, quarter_end(quarter), 10, 1, 0) for quarter in range(20)],
        CORE_PANEL_SCHEMA,
    )
    assert {
        row.forecast
        for row in models.pooled_liquidity_forecast(panel).predictions.collect()
    } == {0.0}


def test_peer_clusters_are_compact_and_converged(spark, sample_dir):
    result = model_queries.bank_peer_clusters(spark, sample_dir).toPandas()
    features = result[["log_assets", "capital", "liquidity"]]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(result.cluster).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() > 0.99
    assert (
        squared_distances[result.index, result.cluster].sum()
        < 0.4 * (standardized.to_numpy() ** 2).sum()
    )


def test_fewer_banks_than_clusters_yields_singleton_clusters(spark):
    panel = make_dataframe(
        spark,
        [("1", None, None, 10, 1, 1), ("2", None, None, 90, 1, 1)],
        CORE_PANEL_SCHEMA,
    )
    assert sorted(
        row.cluster for row in models.bank_peer_clusters(panel).collect()
    ) == [0, 1]


@pytest.mark.parametrize("n_banks", [1, 5])
def test_identical_banks_share_one_cluster(spark, n_banks):
    panel = make_dataframe(
        spark,
        [(str(bank), None, None, 10, 1, 1) for bank in range(n_banks)],
        CORE_PANEL_SCHEMA,
    )
    assert [row.cluster for row in models.bank_peer_clusters(panel).collect()] == [
        0
    ] * n_banks


@pytest.mark.parametrize("crowded_date", [date(2011, 6, 30), date(2015, 12, 31)])
def test_shortfall_classifier_beats_base_rate_with_duplicates_and_date_skew(
    spark, sample_dir, crowded_date
):
    panel = inputs.panel(spark, sample_dir.replace("sf0.01", "sf0.1"))
    is_reassigned = F.pmod(F.xxhash64("rssdid", "date"), F.lit(4)) == 0
    skewed = panel.withColumn(
        "date", F.when(is_reassigned, crowded_date).otherwise(F.col("date"))
    )
    hot_key_df = make_dataframe(
        spark, [("hot", "900", crowded_date, 160, 8, 4)], CORE_PANEL_SCHEMA
    )
    duplicates = hot_key_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(90_000)))
    ).drop("n")
    metrics = models.capital_shortfall_classifier(
        skewed.select(*CORE_PANEL_SCHEMA.names).union(duplicates)
    ).measures.first()
    assert metrics.auc > 0.7 and metrics.mse < 0.95 * metrics.base_rate_mse
