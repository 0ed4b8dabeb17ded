-- The harmonized survey: five waves renamed to the 12-column contract,
-- experience and 2020 ages binned, whole-value NA nulled in six answers;
-- SubmittedAt is kept for latest-submission logic.
WITH raw AS (
  SELECT CAST(Respondent AS INTEGER) AS ResponseId, Age, Employment, EdLevel, Country,
         YearsCode, YearsCodePro, DevType, LanguageWorkedWith AS LanguageHaveWorkedWith,
         DatabaseWorkedWith AS DatabaseHaveWorkedWith, WebframeWorkedWith AS WebframeHaveWorkedWith,
         '2020' AS SurveyYear, SubmittedAt
  FROM wave_2020
  UNION ALL
  SELECT CAST(ResponseId AS INTEGER), Age, Employment, EdLevel, Country, YearsCode, YearsCodePro,
         DevType, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, '2021', SubmittedAt
  FROM wave_2021
  UNION ALL
  SELECT CAST(ResponseId AS INTEGER), Age, Employment, EdLevel, Country, YearsCode, YearsCodePro,
         DevType, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, '2022', SubmittedAt
  FROM wave_2022
  UNION ALL
  SELECT CAST(ResponseId AS INTEGER), Age, Employment, EdLevel, Country, YearsCode, YearsCodePro,
         DevType, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, '2023', SubmittedAt
  FROM wave_2023
  UNION ALL
  SELECT CAST(ResponseId AS INTEGER), Age, Employment, EdLevel, Country, YearsCode, YearsCodePro,
         DevType, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, '2024', SubmittedAt
  FROM wave_2024
), num AS (
  SELECT *,
         CASE WHEN YearsCode IN ('NA', '') THEN NULL
              WHEN YearsCode = 'Less than 1 years' THEN 0.5
              WHEN YearsCode = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCode, '[0-9.]+') THEN CAST(TRY_CAST(YearsCode AS FLOAT) AS DOUBLE)
         END AS yc,
         CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END AS ycp,
         CASE WHEN regexp_full_match(Age, '[0-9]+(\.[0-9]+)?')
              THEN CAST(TRY_CAST(Age AS FLOAT) AS DOUBLE) END AS age_n
  FROM raw
)
SELECT ResponseId,
       CASE WHEN SurveyYear <> '2020' THEN Age
            WHEN age_n IS NULL THEN NULL
            WHEN age_n < 18 THEN 'Under 18 years old'
            WHEN age_n BETWEEN 18 AND 24.5 THEN '18-24 years old'
            WHEN age_n BETWEEN 25 AND 34.5 THEN '25-34 years old'
            WHEN age_n BETWEEN 35 AND 44 THEN '35-44 years old'
            WHEN age_n BETWEEN 45 AND 54 THEN '45-54 years old'
            WHEN age_n BETWEEN 55 AND 64 THEN '55-64 years old'
            WHEN age_n >= 65 THEN '65 years or older'
            ELSE Age END AS Age,
       CASE WHEN Employment = 'NA' THEN NULL ELSE Employment END AS Employment,
       CASE WHEN EdLevel = 'NA' THEN NULL ELSE EdLevel END AS EdLevel,
       Country,
       CASE WHEN yc IS NULL THEN NULL
              WHEN yc BETWEEN 0 AND 1 THEN 'Less than 1 year'
              WHEN yc BETWEEN 1 AND 10 THEN '1-10 years'
              WHEN yc BETWEEN 11 AND 20 THEN '11-20 years'
              WHEN yc BETWEEN 21 AND 30 THEN '21-30 years'
              WHEN yc BETWEEN 31 AND 40 THEN '31-40 years'
              WHEN yc BETWEEN 41 AND 50 THEN '41-50 years'
              ELSE 'More than 50 years' END AS YearsCode,
       CASE WHEN ycp IS NULL THEN NULL
              WHEN ycp BETWEEN 0 AND 1 THEN 'Less than 1 year'
              WHEN ycp BETWEEN 1 AND 10 THEN '1-10 years'
              WHEN ycp BETWEEN 11 AND 20 THEN '11-20 years'
              WHEN ycp BETWEEN 21 AND 30 THEN '21-30 years'
              WHEN ycp BETWEEN 31 AND 40 THEN '31-40 years'
              WHEN ycp BETWEEN 41 AND 50 THEN '41-50 years'
              ELSE 'More than 50 years' END AS YearsCodePro,
       CASE WHEN DevType = 'NA' THEN NULL ELSE DevType END AS DevType,
       CASE WHEN LanguageHaveWorkedWith = 'NA' THEN NULL ELSE LanguageHaveWorkedWith END AS LanguageHaveWorkedWith,
       CASE WHEN DatabaseHaveWorkedWith = 'NA' THEN NULL ELSE DatabaseHaveWorkedWith END AS DatabaseHaveWorkedWith,
       CASE WHEN WebframeHaveWorkedWith = 'NA' THEN NULL ELSE WebframeHaveWorkedWith END AS WebframeHaveWorkedWith,
       SurveyYear,
       SubmittedAt
FROM num
