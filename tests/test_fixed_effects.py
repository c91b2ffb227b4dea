import numpy as np
import pandas as pd

from ledgerpanel.operators.fixed_effects import two_way_effects
from ledgerpanel.queries import steps, system
from tests.tables import MAR, make_dataframe, quarter_end

SCHEMA = "unique_id string, ds date, y double"


def assert_is_least_squares_fit(
    result_pdf: pd.DataFrame, input_pdf: pd.DataFrame, entity_effect_col: str
):
    dummies = pd.get_dummies(input_pdf[["unique_id", "ds"]].astype(str)).to_numpy(float)
    fitted_pdf = input_pdf.assign(
        fitted=dummies @ np.linalg.lstsq(dummies, input_pdf.y, rcond=None)[0]
    )
    expected = fitted_pdf.groupby(["unique_id", "ds"])[["y", "fitted"]].mean()
    np.testing.assert_allclose(
        result_pdf.set_index(["unique_id", "ds"]).sort_index()[["y", "fitted"]],
        expected,
        atol=1e-6,
    )
    np.testing.assert_allclose(
        result_pdf[entity_effect_col] + result_pdf.date_effect, result_pdf.fitted
    )
    assert result_pdf.groupby("unique_id")[entity_effect_col].nunique().max() == 1
    assert result_pdf.groupby("ds").date_effect.nunique().max() == 1


def test_edge_case_panel_fit_matches_dense_regression(spark, odd_dir):
    input_pdf = steps.clip_upper(spark, odd_dir).toPandas()
    assert_is_least_squares_fit(
        system.leverage_bank_and_date_effects(spark, odd_dir).toPandas(),
        input_pdf,
        "bank_effect",
    )


def test_fits_sparsely_connected_and_disconnected_components(spark, at_any_size):
    rng = np.random.default_rng(5)
    rows = [
        (str(bank_id), quarter_end(bank_id + offset), rng.normal(bank_id))
        for bank_id in range(6)
        for offset in (0, 1, 1, 2)
    ]
    rows += [("island", MAR, 4.0), ("island", MAR, 6.0)]
    result_pdf = two_way_effects(
        make_dataframe(spark, rows, SCHEMA), "unique_id", "ds", "y"
    ).toPandas()
    assert_is_least_squares_fit(
        result_pdf,
        pd.DataFrame(rows, columns=["unique_id", "ds", "y"]),
        "entity_effect",
    )


def test_constant_values_have_zero_date_effects(spark, at_any_size):
    rows = [
        (bank_id, quarter_end(quarter), 0.1)
        for bank_id in "abc"
        for quarter in range(7)
    ]
    result_pdf = two_way_effects(
        make_dataframe(spark, rows, SCHEMA), "unique_id", "ds", "y"
    ).toPandas()
    np.testing.assert_allclose(result_pdf.date_effect, 0, atol=1e-12)


def test_empty_panel_returns_no_rows(spark, empty_dir):
    assert system.leverage_bank_and_date_effects(spark, empty_dir).count() == 0
