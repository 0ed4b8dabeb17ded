-- Education mix within each wave and age value.
WITH e AS (
  SELECT SurveyYear, Age, EdLevel, COUNT(DISTINCT ResponseId) AS respondents FROM harmonized GROUP BY ALL
), a AS (
  SELECT SurveyYear, Age, COUNT(DISTINCT ResponseId) AS n FROM harmonized GROUP BY ALL
)
SELECT e.SurveyYear, e.Age, e.EdLevel, e.respondents, e.respondents / a.n AS share
FROM e JOIN a ON e.SurveyYear = a.SurveyYear AND e.Age IS NOT DISTINCT FROM a.Age
