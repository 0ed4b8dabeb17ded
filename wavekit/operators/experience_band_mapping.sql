-- Raw years answers per wave and question, with their band and row count.
WITH answers AS (
  SELECT SurveyYear, 'YearsCode' AS question, YearsCode AS raw_value FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'YearsCodePro', YearsCodePro FROM raw_waves
)
SELECT SurveyYear, question, raw_value,
       CASE WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) IS NULL THEN NULL
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 0 AND 1 THEN 'Less than 1 year'
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 1 AND 10 THEN '1-10 years'
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 11 AND 20 THEN '11-20 years'
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 21 AND 30 THEN '21-30 years'
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 31 AND 40 THEN '31-40 years'
              WHEN (CASE WHEN raw_value IN ('NA', '') THEN NULL
              WHEN raw_value = 'Less than 1 years' THEN 0.5
              WHEN raw_value = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(raw_value, '[0-9.]+') THEN CAST(TRY_CAST(raw_value AS FLOAT) AS DOUBLE)
         END) BETWEEN 41 AND 50 THEN '41-50 years'
              ELSE 'More than 50 years' END AS band,
       COUNT(*) AS rows
FROM answers
GROUP BY SurveyYear, question, raw_value
