-- Distinct respondents per cohort with country, wave and overall subtotals.
SELECT CAST(CASE GROUPING(SurveyYear, Country, Age) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       SurveyYear, Country, Age, COUNT(DISTINCT (SurveyYear, ResponseId)) AS respondents
FROM harmonized
GROUP BY ROLLUP (SurveyYear, Country, Age)
