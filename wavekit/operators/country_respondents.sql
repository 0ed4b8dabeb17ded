-- Respondents per wave and raw country, share and dense rank.
WITH c AS (
  SELECT SurveyYear, Country, COUNT(DISTINCT ResponseId) AS respondents FROM harmonized GROUP BY ALL
), w AS (
  SELECT SurveyYear, COUNT(DISTINCT ResponseId) AS n FROM harmonized GROUP BY ALL
)
SELECT c.SurveyYear, c.Country, c.respondents, c.respondents / w.n AS share,
       CAST(dense_rank() OVER (PARTITION BY c.SurveyYear ORDER BY c.respondents DESC) AS INTEGER) AS rank
FROM c JOIN w USING (SurveyYear)
