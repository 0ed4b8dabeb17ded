-- Exact pay quartiles per wave and raw country.
WITH pays AS (
  SELECT *, TRY_CAST(CompYearly AS BIGINT) AS pay FROM latest
  WHERE regexp_full_match(CompYearly, '[0-9]+')
)
SELECT SurveyYear, Country, COUNT(*) AS n,
       quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM pays WHERE pay IS NOT NULL GROUP BY ALL
