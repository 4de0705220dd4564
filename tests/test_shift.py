"""Tests for distribution shift between splits on high-cardinality numeric features."""

import numpy as np
import pandas as pd
import pytest

from demandcast.operators import shift


def test_distances_are_exact_without_sorting_all_values(spark, monkeypatch):
    rng = np.random.default_rng(3)
    is_score = np.arange(20_000) % 4 == 0
    features = {
        "moved": rng.normal(0.3 * is_score, 1),
        "wider": rng.normal(0, 1 + is_score),
        "edges": np.where(
            is_score, rng.uniform(0.99, 2.01, 20_000), 1 + rng.random(20_000) ** 2
        ),
    }
    features_pdf = pd.DataFrame(features)
    sorted_row_counts = []
    original_running_totals = shift.with_running_totals

    def spy_running_totals(counts_df, *args, **kwargs):
        sorted_row_counts.append(counts_df.count())
        return original_running_totals(counts_df, *args, **kwargs)

    monkeypatch.setattr(shift, "with_running_totals", spy_running_totals)
    panel_df = spark.createDataFrame(
        features_pdf.assign(split=np.where(is_score, "score", "train"))
    )
    actual = {
        row.feature: row[1:]
        for row in shift.compare_splits(panel_df, list(features)).collect()
    }
    for name, values in features_pdf.round(shift.DECIMALS).items():
        train = np.sort(values[~is_score])
        score = np.sort(values[is_score])
        cdf_diffs = train.searchsorted(values, "right") / len(
            train
        ) - score.searchsorted(values, "right") / len(score)
        unseen_rate = ((score < train[0]) | (score > train[-1])).mean()
        assert actual[name] == (
            "number",
            pytest.approx(abs(cdf_diffs).max(), abs=1e-12),
            pytest.approx(unseen_rate, abs=1e-12),
        )
    assert sorted_row_counts[0] < features_pdf.size / 4
