-- Rows listing each item and distinct respondents, per wave and question.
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
), items AS (
  SELECT SurveyYear, ResponseId, question, unnest(list_distinct(string_split(v, ';'))) AS item
  FROM lists WHERE v IS NOT NULL AND v <> 'NA'
)
SELECT SurveyYear, question, item, COUNT(*) AS rows, COUNT(DISTINCT ResponseId) AS respondents
FROM items GROUP BY ALL
