-- Rows and respondents per wave and pair of experience bands.
SELECT SurveyYear, YearsCode, YearsCodePro, COUNT(*) AS rows, COUNT(DISTINCT ResponseId) AS respondents
FROM harmonized GROUP BY ALL
