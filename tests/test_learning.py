"""Tests for ML models: accuracy on the post-cutoff holdout period and absence of data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from martwright.definitions import render_definition
from martwright.learning import buyers, conversion, forecast
from martwright.sources.schemas import RAW_SCHEMAS
from tests.expected import compute_expected, query
from tests.shop import at, event, rows, write_sources


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, large):
    predictions = buyers.learn_repurchase(spark, large).toPandas()
    assert area_under_curve(predictions.probability, predictions.bought_again) >= 0.80
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.08


def test_top_predicted_decile_captures_large_revenue_share(spark, large):
    predictions = buyers.learn_customer_value(spark, large).toPandas()
    top_decile = predictions.nlargest(len(predictions) // 10, "predicted_revenue")
    assert top_decile.actual_revenue.sum() >= 0.4 * predictions.actual_revenue.sum()
    assert (
        0.5
        <= predictions.predicted_revenue.sum() / predictions.actual_revenue.sum()
        <= 2
    )


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, large):
    predictions = conversion.learn_session_conversion(spark, large).toPandas()
    assert area_under_curve(predictions.probability, predictions.converted) >= 0.68
    assert abs(predictions.probability.mean() - predictions.converted.mean()) <= 0.05


def test_forecast_outperforms_recent_mean_baseline(spark, large):
    predictions = forecast.learn_revenue_forecast(spark, large).toPandas()
    errors = predictions[["forecast_revenue", "baseline_revenue"]].sub(
        predictions.actual_revenue, axis=0
    )
    assert errors.forecast_revenue.abs().sum() < errors.baseline_revenue.abs().sum()


@pytest.mark.parametrize(
    ("job", "cutoff", "predicted"),
    [
        (buyers.learn_repurchase, buyers.CUTOFF, "probability"),
        (buyers.learn_customer_value, buyers.CUTOFF, "predicted_revenue"),
        (conversion.learn_session_conversion, conversion.CUTOFF, "probability"),
        (forecast.learn_revenue_forecast, forecast.CUTOFF, "forecast_revenue"),
    ],
    ids=["repurchase", "value", "conversion", "forecast"],
)
def test_predictions_have_no_temporal_leakage(
    spark, samples, tmp_path, job, cutoff, predicted
):
    source = str(samples / "sf0.01")
    full_pdf = job(spark, source).toPandas()
    truncated_pdf = job(
        spark, copy_sources_until_cutoff(source, tmp_path, cutoff)
    ).toPandas()
    join_keys = list(truncated_pdf.columns[: truncated_pdf.columns.get_loc(predicted)])
    joined_pdf = truncated_pdf.merge(full_pdf, on=join_keys, how="left")
    assert len(joined_pdf) > 100
    assert list(joined_pdf[f"{predicted}_x"]) == pytest.approx(
        list(joined_pdf[f"{predicted}_y"])
    )


def copy_sources_until_cutoff(source: str, output_dir: Path, cutoff) -> str:
    """Copy the raw tables, keeping pre-cutoff orders and events plus each visitor's next event."""
    is_first_event = f"""1 = row_number() OVER (
        PARTITION BY anonymous_id, event_timestamp < '{cutoff}'
        ORDER BY event_timestamp, event_id)"""
    conditions = {
        "raw_orders": f"""order_id IN (SELECT order_id FROM ({render_definition("stg_orders")})
                                       WHERE order_timestamp < '{cutoff}')""",
        "raw_web_events": f"""event_id IN (
            SELECT event_id FROM ({render_definition("stg_web_events")})
            QUALIFY event_timestamp < '{cutoff}' OR {is_first_event})""",
    }
    for table in RAW_SCHEMAS:
        filtered = query(
            source, f"SELECT * FROM {table} WHERE {conditions.get(table, 'true')}"
        )
        pq.write_table(filtered, output_dir / f"{table}.parquet")
    return str(output_dir)


def test_scores_all_pre_cutoff_buyers_with_correct_labels(spark, awkward):
    orders = compute_expected("purchases", awkward).to_pandas()
    pre_cutoff_emails = orders[
        orders.order_timestamp < "2026-01-31"
    ].customer_email.unique()
    holdout = orders[
        orders.order_timestamp.between("2026-01-31", "2026-05-01", inclusive="left")
    ]
    revenue_by_email = holdout.groupby("customer_email").net_amount.sum()

    value_pdf = buyers.learn_customer_value(spark, awkward).toPandas()
    assert dict(
        zip(value_pdf.customer_email, value_pdf.actual_revenue)
    ) == pytest.approx(
        {email: revenue_by_email.get(email, 0.0) for email in pre_cutoff_emails}
    )
    assert (
        np.isfinite(value_pdf.predicted_revenue).all()
        and (value_pdf.predicted_revenue >= 0).all()
    )

    repurchase_df = buyers.learn_repurchase(spark, awkward).where(
        "probability BETWEEN 0 AND 1"
    )
    assert dict(rows(repurchase_df, "customer_email", "bought_again")) == {
        email: email in revenue_by_email for email in pre_cutoff_emails
    }


def test_scores_all_holdout_sessions_with_correct_labels(spark, awkward):
    sessions = compute_expected("fct_web_sessions", awkward).to_pandas()
    holdout = sessions[sessions.session_start >= "2026-01-01"]
    scored_df = conversion.learn_session_conversion(spark, awkward)
    actual = rows(
        scored_df.where("probability BETWEEN 0 AND 1"), "anonymous_id", "converted"
    )
    assert actual and actual == sorted(zip(holdout.anonymous_id, holdout.converted))


def test_conversion_model_uses_rare_landing_pages_and_normalizes_urls(spark, tmp_path):
    page_visits = {f"https://example.com/part{n}/usual": 8 for n in range(20)}
    page_visits["https://example.com/part0/offer"] = page_visits[
        "https://example.com/rarest/"
    ] = 7
    events = []
    for page, visit_count in page_visits.items():
        events.append(
            event(f"{page} later", page, at(days=400), url=f"{page}?from=mail")
        )
        for visit in (f"{page} {n}" for n in range(visit_count)):
            events.append(
                event(visit, visit, at(), url=page.removeprefix("https://example.com"))
            )
            if visit_count == 7:
                events.append(
                    event(f"{visit} buys", visit, at(minutes=1), "checkout_complete")
                )
    source = write_sources(tmp_path, raw_web_events=events)
    scored_df = conversion.learn_session_conversion(spark, source)
    predicted_positives = rows(scored_df.where("probability > 0.5"), "anonymous_id")
    assert predicted_positives == [
        (page,) for page in sorted(page_visits) if page_visits[page] == 7
    ]
