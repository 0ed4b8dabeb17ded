"""Runnable jobs: each takes a session and the folder holding the survey tables.

Every job reads whole tables (``wave_YYYY``, ``codebook``, ``archives``) from
``tables_dir`` and returns a DataFrame; jobs whose purpose is to publish also
write their table first.  These are the entry points a scheduler calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators import (
    answers,
    approx,
    comments,
    models,
    pay,
    privacy,
    profile,
    recommend,
    renames,
    reports,
    stacks,
    submissions,
    tidy,
    usage,
    versions,
    weighting,
)
from wavekit.operators.conform import harmonize
from wavekit.plans.publish import publish
from wavekit.sources.waves import read_codebook, read_waves
from wavekit.spec import DEFAULT_SPEC

HARMONIZED_TABLE = "harmonized_responses"
USAGE_TABLE = "explode_language_data"
FIRST_CHOICE_TABLE = "Primary_language_data"
RELEASE_TABLE = "public_responses"


def harmonized(spark: SparkSession, tables_dir: str, spec=DEFAULT_SPEC) -> DataFrame:
    """The harmonized rows of all waves (ids validated first)."""
    return harmonize(read_waves(spark, tables_dir, spec), spec)


def harmonize_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform, clean and union all waves; publish the harmonized table."""
    return publish(harmonized(spark, tables_dir), HARMONIZED_TABLE)


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per cohort and language/database pair; published and sorted."""
    return reports.order_usage(publish(reports.usage_counts(harmonized(spark, tables_dir)), USAGE_TABLE))


def first_choice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first-choice stacks per cohort with stack counts; published."""
    report = reports.first_choice_stacks(harmonized(spark, tables_dir))
    return reports.order_report(publish(report, FIRST_CHOICE_TABLE))


def first_choice_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-choice report counting respondents instead of stacks."""
    return reports.first_choice_respondents(harmonized(spark, tables_dir))


def merged_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the merged harmonized table."""
    return harmonized(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------- profiling

def schema_drift_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored column names each wave has."""
    return profile.schema_drift(spark, read_waves(spark, tables_dir))


def profile_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_waves(read_waves(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(read_waves(spark, tables_dir))


def years_code_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_domain(read_waves(spark, tables_dir), "YearsCode")


def experience_band_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.experience_band_mapping(read_waves(spark, tables_dir))


def age_band_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.age_band_mapping(read_waves(spark, tables_dir))


def missing_answers_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_answers_profile(read_waves(spark, tables_dir))


def country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.country_variants(read_waves(spark, tables_dir))


def codebook_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.codebook_coverage(spark, read_codebook(spark, tables_dir), read_waves(spark, tables_dir))


def column_rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that vanished after a wave against the new ones, by what they hold."""
    return renames.column_rename_candidates(read_waves(spark, tables_dir))


def codebook_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.codebook_changes(read_codebook(spark, tables_dir))


# ------------------------------------------------------------ submissions

def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.duplicate_responses(read_waves(spark, tables_dir))


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.latest_responses(read_waves(spark, tables_dir))


def response_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each respondent's answers, when it was valid and what changed."""
    return versions.response_history(read_waves(spark, tables_dir))


def wave_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.wave_quality_summary(read_waves(spark, tables_dir))


def late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.late_submissions(read_waves(spark, tables_dir))


def daily_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.daily_submissions(read_waves(spark, tables_dir))


# --------------------------------------------------------- harmonized usage

def first_choice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.first_choice_counts(harmonized(spark, tables_dir))


def usage_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_fanout(harmonized(spark, tables_dir))


def usage_report_by_devtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_report_by_devtype(harmonized(spark, tables_dir))


def respondents_per_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.respondents_per_wave(harmonized(spark, tables_dir))


def country_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.country_respondents(harmonized(spark, tables_dir))


def language_share_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_share_by_wave(harmonized(spark, tables_dir))


def language_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_share_trend(usage.language_share_by_wave(harmonized(spark, tables_dir)))


def language_rank_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_rank_by_wave(usage.language_share_by_wave(harmonized(spark, tables_dir)))


def language_pivot_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_pivot_by_wave(usage.language_share_by_wave(harmonized(spark, tables_dir)))


def top_languages_by_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return usage.top_languages_by_country(harmonized(spark, tables_dir), k)


def language_database_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_database_pairs(harmonized(spark, tables_dir))


def technology_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.technology_lift(harmonized(spark, tables_dir))


def language_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.language_similarity(harmonized(spark, tables_dir))


def devtype_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.devtype_language_matrix(harmonized(spark, tables_dir))


def experience_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.experience_distribution(harmonized(spark, tables_dir))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.age_distribution(harmonized(spark, tables_dir))


def cohort_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.cohort_rollup(harmonized(spark, tables_dir))


def employment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.employment_mix(harmonized(spark, tables_dir))


def edlevel_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.edlevel_by_age(harmonized(spark, tables_dir))


def multiselect_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.multiselect_item_counts(read_waves(spark, tables_dir))


def items_per_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.items_per_respondent(read_waves(spark, tables_dir))


def want_vs_have_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.want_vs_have_languages(read_waves(spark, tables_dir))


# ------------------------------------------------------------------ pay

def compensation_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.compensation_by_experience(read_waves(spark, tables_dir))


def compensation_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.compensation_by_country(read_waves(spark, tables_dir))


def approx_compensation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.approx_compensation_quantiles(read_waves(spark, tables_dir))


def language_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay of each language's users, relative to peers of equal country and experience."""
    return pay.language_pay_premium(read_waves(spark, tables_dir))


# ------------------------------------------------- answers, weights, privacy

def tidy_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondent, question and item of all waves' latest answers, with the question's wording."""
    return tidy.tidy_answers(read_codebook(spark, tables_dir), read_waves(spark, tables_dir))


def survey_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents' weights that give all waves the same mix of countries and ages."""
    return weighting.survey_weights(read_waves(spark, tables_dir))


def language_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's yearly change in share: how much comes from who answered, how much from changed use."""
    return weighting.language_change_drivers(read_waves(spark, tables_dir))


def reidentification_risk(spark: SparkSession, tables_dir: str, personal=privacy.PERSONAL_ANSWERS) -> DataFrame:
    """How many respondents each combination of personal answers singles out."""
    return privacy.reidentification_risk(read_waves(spark, tables_dir), personal)


def public_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Responses in which at least ``k`` people look the same; published as a table."""
    return publish(privacy.public_release(read_waves(spark, tables_dir), k), RELEASE_TABLE)


def language_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Languages for each respondent that people with similar ones use."""
    return recommend.language_recommendations(read_waves(spark, tables_dir), k)


def language_destinations(spark: SparkSession, tables_dir: str, d: float = 0.85) -> DataFrame:
    """Where each language's users want to go, and where that leads in the long run."""
    return recommend.language_destinations(read_waves(spark, tables_dir), d)


def comment_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Words typical of the comments of people who found the survey easy, or difficult."""
    return comments.comment_keywords(read_waves(spark, tables_dir, waves=("2023", "2024")), k)


# ------------------------------------------------------------ estimates

def approx_language_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_language_users(harmonized(spark, tables_dir))


def approx_top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_languages(harmonized(spark, tables_dir))


def stratified_respondent_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    units = submissions.latest_responses(read_waves(spark, tables_dir))
    return approx.stratified_sample(units, fraction, seed)


def remote_work_by_orgsize(spark: SparkSession, tables_dir: str) -> DataFrame:
    waves = read_waves(spark, tables_dir, waves=("2022", "2023"))
    return answers.answer_mix(waves, "OrgSize", "RemoteWork")


def ai_adoption_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    waves = read_waves(spark, tables_dir, waves=("2023", "2024"))
    return answers.answer_mix(waves, "YearsCodePro", "AIToolUse", band_first=True)


# --------------------------------------------------------- stacks and models

def frequent_stacks(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    return stacks.frequent_stacks(harmonized(spark, tables_dir), min_support)


def stack_association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.05, min_confidence: float = 0.6
) -> DataFrame:
    return stacks.stack_association_rules(harmonized(spark, tables_dir), min_support, min_confidence)


def technology_components(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return stacks.technology_components(harmonized(spark, tables_dir), share)


def respondent_segments(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return models.respondent_segments(read_waves(spark, tables_dir), k)


def age_band_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    waves = read_waves(spark, tables_dir, waves=("2021", "2022", "2023", "2024"))
    return models.age_band_imputation(waves)


def compensation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.compensation_model(read_waves(spark, tables_dir))


def country_key_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per wave and normalised country key (variants together)."""
    return profile.country_key_respondents(harmonized(spark, tables_dir))


def language_want_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of respondents wanting each language, and its year-over-year change."""
    return usage.language_want_trend(read_waves(spark, tables_dir))


def codebook_selector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codebook selectors against the ';' lists actually stored, per wave and question."""
    return profile.codebook_selector_check(read_codebook(spark, tables_dir), read_waves(spark, tables_dir))
