-- AI tool use by professional-experience band, one latest answer per respondent.
WITH c AS (
  SELECT SurveyYear, CASE WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) IS NULL THEN NULL
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 0 AND 1 THEN 'Less than 1 year'
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 1 AND 10 THEN '1-10 years'
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 11 AND 20 THEN '11-20 years'
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 21 AND 30 THEN '21-30 years'
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 31 AND 40 THEN '31-40 years'
              WHEN (CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END) BETWEEN 41 AND 50 THEN '41-50 years'
              ELSE 'More than 50 years' END AS band, AIToolUse, COUNT(*) AS respondents
  FROM latest WHERE SurveyYear IN ('2023', '2024') GROUP BY ALL
)
SELECT SurveyYear, band, AIToolUse, respondents,
       respondents / SUM(respondents) OVER (PARTITION BY SurveyYear, band) AS share
FROM c
