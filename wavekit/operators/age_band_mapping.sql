-- Raw age answers per wave with the cleaned value and row count.
WITH counted AS (
  SELECT SurveyYear, Age AS raw_value, COUNT(*) AS rows FROM raw_waves GROUP BY ALL
), num AS (
  SELECT *, CASE WHEN regexp_full_match(raw_value, '[0-9]+(\.[0-9]+)?')
                 THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE) END AS n
  FROM counted
)
SELECT SurveyYear, raw_value,
       CASE WHEN SurveyYear <> '2020' THEN raw_value
            WHEN n IS NULL THEN NULL
            WHEN n < 18 THEN 'Under 18 years old'
            WHEN n BETWEEN 18 AND 24.5 THEN '18-24 years old'
            WHEN n BETWEEN 25 AND 34.5 THEN '25-34 years old'
            WHEN n BETWEEN 35 AND 44 THEN '35-44 years old'
            WHEN n BETWEEN 45 AND 54 THEN '45-54 years old'
            WHEN n BETWEEN 55 AND 64 THEN '55-64 years old'
            WHEN n >= 65 THEN '65 years or older'
            ELSE raw_value END AS cleaned,
       rows
FROM num
