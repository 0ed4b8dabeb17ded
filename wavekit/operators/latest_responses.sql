-- Each respondent's latest submission per wave, harmonized.
SELECT ResponseId, Age, Employment, EdLevel, Country, YearsCode, YearsCodePro, DevType,
       LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, SurveyYear, SubmittedAt
FROM harmonized
QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1
