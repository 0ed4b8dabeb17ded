-- Rows by number of listed items, per wave and question.
WITH lists AS (
  SELECT SurveyYear, ResponseId, 'Employment' AS question, Employment AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, ResponseId, 'DevType' AS question, DevType AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, ResponseId, 'LanguageHaveWorkedWith' AS question, LanguageHaveWorkedWith AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, ResponseId, 'LanguageWantToWorkWith' AS question, LanguageWantToWorkWith AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, ResponseId, 'DatabaseHaveWorkedWith' AS question, DatabaseHaveWorkedWith AS v FROM raw_waves
  UNION ALL
  SELECT SurveyYear, ResponseId, 'WebframeHaveWorkedWith' AS question, WebframeHaveWorkedWith AS v FROM raw_waves
)
SELECT SurveyYear, question, CAST(len(string_split(v, ';')) AS INTEGER) AS n_items, COUNT(*) AS rows
FROM lists WHERE v IS NOT NULL AND v <> 'NA' GROUP BY ALL
