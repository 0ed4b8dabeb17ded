"""wavekit: Spark-native ETL and analytics for multi-wave survey exports."""

from wavekit.spec import DEFAULT_SPEC, SurveySpec

__all__ = ["DEFAULT_SPEC", "SurveySpec"]
