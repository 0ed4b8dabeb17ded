-- Rows and respondents per wave and UTC day, with running rows.
WITH d AS (
  SELECT SurveyYear, CAST(timezone('UTC', SubmittedAt) AS DATE) AS day,
         COUNT(*) AS rows, COUNT(DISTINCT ResponseId) AS respondents
  FROM raw_waves GROUP BY ALL
)
SELECT SurveyYear, day, rows, respondents,
       SUM(rows) OVER (PARTITION BY SurveyYear ORDER BY day)::BIGINT AS cumulative_rows
FROM d
