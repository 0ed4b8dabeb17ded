-- Rows entering and leaving the four-way item expansion, per wave.
WITH r AS (
  SELECT SurveyYear,
         DevType IS NOT NULL AND LanguageHaveWorkedWith IS NOT NULL
           AND DatabaseHaveWorkedWith IS NOT NULL AND WebframeHaveWorkedWith IS NOT NULL AS eligible,
         CAST(len(string_split(DevType, ';')) AS BIGINT) * len(string_split(LanguageHaveWorkedWith, ';'))
           * len(string_split(DatabaseHaveWorkedWith, ';')) * len(string_split(WebframeHaveWorkedWith, ';')) AS product
  FROM harmonized
)
SELECT SurveyYear, COUNT(*) AS rows, COUNT(*) FILTER (WHERE eligible) AS eligible_rows,
       COALESCE(SUM(product) FILTER (WHERE eligible), 0)::BIGINT AS expanded_rows,
       MAX(product) FILTER (WHERE eligible)::BIGINT AS max_product
FROM r GROUP BY SurveyYear
