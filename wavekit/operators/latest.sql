-- Each respondent's latest raw row per wave (rows equal in id and time are copies).
SELECT * FROM raw_waves
QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1
