-- Work arrangement by company size, one latest answer per respondent.
WITH c AS (
  SELECT SurveyYear, OrgSize, RemoteWork, COUNT(*) AS respondents FROM latest
  WHERE SurveyYear IN ('2022', '2023') GROUP BY ALL
)
SELECT SurveyYear, OrgSize, RemoteWork, respondents,
       respondents / SUM(respondents) OVER (PARTITION BY SurveyYear, OrgSize) AS share
FROM c
