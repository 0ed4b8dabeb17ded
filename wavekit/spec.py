"""The survey specification: everything survey-specific lives here.

Operators take a :class:`SurveySpec` rather than hard-coding column names, so a
new wave, a renamed question or a different binning is a change of data, not
of code.  :data:`DEFAULT_SPEC` describes the five yearly developer-survey waves
(2020-2024) and the 12-column harmonized contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 12-column harmonized contract, in order.  ResponseId is a non-null
# 32-bit integer; the answers are nullable text; SurveyYear names the wave.
CONTRACT = T.StructType(
    [
        T.StructField("ResponseId", T.IntegerType(), False),
        T.StructField("Age", T.StringType(), True),
        T.StructField("Employment", T.StringType(), True),
        T.StructField("EdLevel", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("YearsCode", T.StringType(), True),
        T.StructField("YearsCodePro", T.StringType(), True),
        T.StructField("DevType", T.StringType(), True),
        T.StructField("LanguageHaveWorkedWith", T.StringType(), True),
        T.StructField("DatabaseHaveWorkedWith", T.StringType(), True),
        T.StructField("WebframeHaveWorkedWith", T.StringType(), True),
        T.StructField("SurveyYear", T.StringType(), False),
    ]
)

# Column names of the 2020 export that later waves renamed (old -> new).
RENAMES_2020 = {
    "Respondent": "ResponseId",
    "LanguageWorkedWith": "LanguageHaveWorkedWith",
    "DatabaseWorkedWith": "DatabaseHaveWorkedWith",
    "WebframeWorkedWith": "WebframeHaveWorkedWith",
    "LanguageDesireNextYear": "LanguageWantToWorkWith",
}

# Years-of-coding phrases with a numeric meaning (the plural "years" form is
# the one the cleaning recognises).
EXPERIENCE_PHRASES = {"Less than 1 years": 0.5, "More than 50 years": 51.0}

# Experience bands: inclusive [low, high] ranges, first match wins; anything
# numeric outside them gets EXPERIENCE_DEFAULT.
EXPERIENCE_BINS = (
    (0.0, 1.0, "Less than 1 year"),
    (1.0, 10.0, "1-10 years"),
    (11.0, 20.0, "11-20 years"),
    (21.0, 30.0, "21-30 years"),
    (31.0, 40.0, "31-40 years"),
    (41.0, 50.0, "41-50 years"),
)
EXPERIENCE_DEFAULT = "More than 50 years"

# Age bands for waves that stored age in years: (low, high, label); None is an
# open end.  Ranges are inclusive and the first match wins; numbers in no
# range keep their raw text.
AGE_BINS = (
    (None, 18.0, "Under 18 years old"),
    (18.0, 24.5, "18-24 years old"),
    (25.0, 34.5, "25-34 years old"),
    (35.0, 44.0, "35-44 years old"),
    (45.0, 54.0, "45-54 years old"),
    (55.0, 64.0, "55-64 years old"),
    (65.0, None, "65 years or older"),
)

# The seven age band labels used by the waves that ask for a band.
AGE_BAND_LABELS = (
    "Under 18 years old",
    "18-24 years old",
    "25-34 years old",
    "35-44 years old",
    "45-54 years old",
    "55-64 years old",
    "65 years or older",
)


@dataclass(frozen=True)
class SurveySpec:
    """Contract, renames, tokens and bins of one multi-wave survey."""

    waves: tuple[str, ...] = ("2020", "2021", "2022", "2023", "2024")
    contract: T.StructType = CONTRACT
    id_column: str = "ResponseId"
    wave_column: str = "SurveyYear"
    time_column: str = "SubmittedAt"
    # wave -> {stored name: contract name}
    renames: dict = field(default_factory=lambda: {"2020": dict(RENAMES_2020)})
    na_tokens: tuple[str, ...] = ("NA",)
    # answers whose whole-value NA token becomes NULL in the harmonized table
    nullify_columns: tuple[str, ...] = (
        "DevType",
        "LanguageHaveWorkedWith",
        "DatabaseHaveWorkedWith",
        "WebframeHaveWorkedWith",
        "EdLevel",
        "Employment",
    )
    experience_columns: tuple[str, ...] = ("YearsCode", "YearsCodePro")
    experience_phrases: dict = field(default_factory=lambda: dict(EXPERIENCE_PHRASES))
    experience_bins: tuple = EXPERIENCE_BINS
    experience_default: str = EXPERIENCE_DEFAULT
    age_column: str = "Age"
    # waves whose Age is a number of years, to be binned
    numeric_age_waves: tuple[str, ...] = ("2020",)
    age_bins: tuple = AGE_BINS
    list_separator: str = ";"
    multiselect_columns: tuple[str, ...] = (
        "DevType",
        "LanguageHaveWorkedWith",
        "DatabaseHaveWorkedWith",
        "WebframeHaveWorkedWith",
    )
    cohort: tuple[str, ...] = ("SurveyYear", "Country", "Age")
    language_column: str = "LanguageHaveWorkedWith"
    database_column: str = "DatabaseHaveWorkedWith"
    webframe_column: str = "WebframeHaveWorkedWith"
    devtype_column: str = "DevType"
    response_member: str = "survey_results_public.csv"
    codebook_member: str = "survey_results_schema.csv"

    @property
    def contract_columns(self) -> list[str]:
        return self.contract.fieldNames()

    def renames_for(self, wave: str) -> dict:
        return dict(self.renames.get(str(wave), {}))

    def stored_name(self, wave: str, name: str) -> str:
        """The name a contract (later-wave) column has in the given wave."""
        for old, new in self.renames_for(wave).items():
            if new == name:
                return old
        return name


DEFAULT_SPEC = SurveySpec()
