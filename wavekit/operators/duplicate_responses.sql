-- Ids occurring in two or more rows of a wave.
SELECT SurveyYear, ResponseId, COUNT(*) AS rows, COUNT(DISTINCT SubmittedAt) AS versions,
       MIN(SubmittedAt) AS first_submitted, MAX(SubmittedAt) AS last_submitted
FROM raw_waves
GROUP BY SurveyYear, ResponseId
HAVING COUNT(*) >= 2
