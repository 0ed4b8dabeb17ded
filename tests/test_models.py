"""Held-out quality of the models and shape of their outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavekit.operators import models
from wavekit.operators.submissions import latest_raw
from wavekit.sources.waves import read_waves
from wavekit.spec import AGE_BAND_LABELS

LATER = ("2021", "2022", "2023", "2024")


def test_age_imputation_beats_majority(spark, sf01):
    acc, majority = models.age_model_accuracy(read_waves(spark, sf01, waves=LATER))
    assert acc >= majority + 0.10


def test_age_model_uses_all_answers_in_few_passes(spark, sf01):
    """Every pass reads all rows, so few of them must be enough for a good model."""
    units = models.age_units(read_waves(spark, sf01, waves=LATER)).where("labelled")
    model = models.fit_age_model(units.where(~models.holdout_flag()))
    assert 0 < model.stages[-1].summary.totalIterations <= 50
    test = model.transform(units.where(models.holdout_flag()))
    right = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert right >= 0.53


def test_age_imputation_output(spark, sf01):
    waves = read_waves(spark, sf01, waves=LATER)
    out = models.age_band_imputation(waves)
    latest = latest_raw(waves, ("Age",))
    unlabelled = latest.where(F.col("Age").isNull() | ~F.col("Age").isin(*AGE_BAND_LABELS))
    assert latest.where("Age IS NULL").count() > 0
    assert out.count() == unlabelled.count()
    assert {r[0] for r in out.select("predicted_age").distinct().collect()} <= set(AGE_BAND_LABELS)


def test_pay_model_fit(spark, sf01):
    assert models.pay_model_r2(read_waves(spark, sf01)) >= 0.10


def test_pay_model_covers_every_unit(spark, sf01):
    waves = read_waves(spark, sf01)
    out = models.compensation_model(waves)
    assert out.count() == models.pay_units(waves).count()
    assert out.where(~(F.col("predicted_pay") > 0)).count() == 0


def test_segments_cover_every_unit(spark, sf001):
    waves = read_waves(spark, sf001)
    seg = models.respondent_segments(waves, k=4)
    assert seg.select("SurveyYear", "ResponseId").distinct().count() == seg.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))
