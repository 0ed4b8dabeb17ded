-- Rows received at or after 10 June 00:00 UTC of the wave's year.
WITH t AS (
  SELECT SurveyYear, ResponseId,
         epoch_us(SubmittedAt) - epoch_us(make_timestamp(CAST(SurveyYear AS INTEGER), 6, 10, 0, 0, 0)) AS after_us
  FROM raw_waves
)
SELECT SurveyYear, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE after_us >= 0) AS late_rows,
       COUNT(DISTINCT ResponseId) FILTER (WHERE after_us >= 0) AS late_respondents,
       CAST(floor(MAX(after_us) FILTER (WHERE after_us >= 0) / 86400000000) AS INTEGER) AS max_days_late
FROM t GROUP BY SurveyYear
