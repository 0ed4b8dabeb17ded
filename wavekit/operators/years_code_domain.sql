-- Distinct raw years-of-coding answers per wave, NULL included.
SELECT DISTINCT SurveyYear, YearsCode FROM raw_waves
