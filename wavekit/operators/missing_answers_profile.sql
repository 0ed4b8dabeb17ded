-- NULL, NA-token and blank counts per wave and answer.
WITH answers AS (
  SELECT SurveyYear, 'Age' AS question, Age AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'Employment' AS question, Employment AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'EdLevel' AS question, EdLevel AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'Country' AS question, Country AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'YearsCode' AS question, YearsCode AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'YearsCodePro' AS question, YearsCodePro AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'DevType' AS question, DevType AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'LanguageHaveWorkedWith' AS question, LanguageHaveWorkedWith AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'DatabaseHaveWorkedWith' AS question, DatabaseHaveWorkedWith AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, 'WebframeHaveWorkedWith' AS question, WebframeHaveWorkedWith AS v FROM raw_waves
)
SELECT SurveyYear, question, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE v = 'NA') AS na_count,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '\s*')) AS blank_count,
       (COUNT(*) FILTER (WHERE v IS NULL) + COUNT(*) FILTER (WHERE v = 'NA')) / COUNT(*) AS missing_share
FROM answers
GROUP BY SurveyYear, question
