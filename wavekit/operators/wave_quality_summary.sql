-- Rows, respondents, exact repeats and resubmitters per wave.
WITH per_id AS (
  SELECT SurveyYear, ResponseId, COUNT(*) AS rows, COUNT(DISTINCT SubmittedAt) AS versions
  FROM raw_waves GROUP BY ALL
)
SELECT SurveyYear, SUM(rows)::BIGINT AS rows, COUNT(*) AS respondents,
       (SUM(rows) - SUM(versions))::BIGINT AS exact_repeats,
       COUNT(*) FILTER (WHERE versions >= 2) AS resubmitted
FROM per_id GROUP BY SurveyYear
