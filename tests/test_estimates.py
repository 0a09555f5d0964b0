"""Compare sketches and iterative algorithms with exact results on edge-case and sample data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from martwright.definitions import render_definition
from martwright.reports import estimates
from martwright.web.pages import page_conversion_probability
from tests.expected import compute_expected, query
from tests.shop import rows


@pytest.fixture(params=["awkward", "sf0.1"])
def source(request, awkward, samples) -> str:
    return awkward if request.param == "awkward" else str(samples / request.param)


def exact(source: str, definition_name: str, sql: str) -> list[tuple]:
    """Run a reference query with the named SQL definition available as the CTE ``t``."""
    table = query(source, f"WITH t AS ({render_definition(definition_name)}) {sql}")
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_close_counts(estimated: dict, expected: dict) -> None:
    assert estimated.keys() == expected.keys()
    for key, count in expected.items():
        assert abs(estimated[key] - count) <= max(2, 0.05 * count), key


def test_approx_active_visitors_are_within_tolerance(spark, source):
    actual = rows(estimates.approx_active_visitors(spark, source))
    expected = exact(
        source,
        "stg_web_events",
        """, seen AS (SELECT DISTINCT event_timestamp::DATE AS day, anonymous_id FROM t
                      WHERE anonymous_id IS NOT NULL AND event_timestamp IS NOT NULL)
        SELECT last, span, count(DISTINCT anonymous_id)
        FROM (SELECT DISTINCT day AS last, unnest([1, 7, 30]) AS span FROM seen)
        JOIN seen ON day <= last AND day > last - span
        GROUP BY ALL""",
    )
    assert_close_counts(
        {
            (day, window): n
            for day, *counts in actual
            for window, n in zip((1, 7, 30), counts)
        },
        {(day, window): n for day, window, n in expected},
    )


def test_sketch_rollup_has_approx_buyer_counts_and_exact_order_counts(spark, source):
    actual = rows(estimates.approx_buyer_rollup(spark, source))
    expected = exact(
        source,
        "sales",
        """SELECT grain, date_trunc(grain, date_day)::DATE, region, count(*),
                  count(DISTINCT customer_email)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM t)
        WHERE date_day IS NOT NULL AND customer_email IS NOT NULL
        GROUP BY ALL""",
    )
    assert_close_counts(
        {row[:4]: row[4] for row in actual}, {row[:4]: row[4] for row in expected}
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    result_df = estimates.approx_order_value_quantiles(spark, source)
    actual = {row[:2]: row[2:] for row in rows(result_df)}
    groups = exact(
        source,
        "sales",
        """SELECT date_trunc('month', date_day)::DATE, tier, list(net_amount ORDER BY net_amount)
        FROM t WHERE date_day IS NOT NULL AND net_amount IS NOT NULL GROUP BY ALL""",
    )
    assert len(actual) == len(groups)
    for month, tier, amounts in groups:
        count, *quantiles = actual[month, tier]
        assert count == len(amounts)
        tol = 0.005 * count + 1
        for level, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tol <= level * count <= max_rank + tol
            )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, source):
    actual = {
        row[:2]: row[2] for row in rows(estimates.approx_heavy_hitters(spark, source))
    }
    expected = exact(
        source,
        "stg_web_events",
        """SELECT kind, item, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT
        FROM (SELECT unnest(['anonymous_id', 'email', 'path']) AS kind,
                     unnest([anonymous_id, customer_email, regexp_extract(page_url, '[^?#]*')]) item
              FROM t)
        WHERE item IS NOT NULL GROUP BY kind, item""",
    )
    assert actual
    for kind, item, count, total in expected:
        estimate = actual.pop((kind, item), None)
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
    assert not actual


def test_page_conversion_probabilities_match_exact_markov_chain_solution(spark, source):
    transitions = [
        tuple(row.values())
        for row in compute_expected("moves_to_purchase", source).to_pylist()
    ]
    path_index = {
        path: i for i, path in enumerate(sorted({row[0] for row in transitions}))
    }
    coefficients, purchases, totals = np.zeros((len(path_index),) * 2), *np.zeros(
        (2, len(path_index))
    )
    for path, next_path, to_purchase, count in transitions:
        totals[path_index[path]] += count
        purchases[path_index[path]] += count * to_purchase
        if next_path is not None:
            coefficients[path_index[path], path_index[next_path]] -= count
    probabilities = np.linalg.solve(coefficients + np.diag(totals), purchases)

    actual = rows(page_conversion_probability(spark, source))
    assert [row[:2] for row in actual] == list(zip(path_index, totals))
    assert [row[2] for row in actual] == pytest.approx(probabilities, abs=1e-10)
