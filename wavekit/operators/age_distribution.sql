-- Respondents per wave and cleaned age, with the share of the wave.
WITH a AS (
  SELECT SurveyYear, Age, COUNT(DISTINCT ResponseId) AS respondents FROM harmonized GROUP BY ALL
), w AS (
  SELECT SurveyYear, COUNT(DISTINCT ResponseId) AS n FROM harmonized GROUP BY ALL
)
SELECT a.SurveyYear, a.Age, a.respondents, a.respondents / w.n AS share FROM a JOIN w USING (SurveyYear)
