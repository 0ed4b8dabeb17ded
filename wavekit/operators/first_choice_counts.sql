-- Respondents per wave, question and first listed item.
WITH firsts AS (
  SELECT SurveyYear, ResponseId, 'DevType' AS question, split_part(DevType, ';', 1) AS first_item FROM harmonized
  UNION ALL SELECT SurveyYear, ResponseId, 'LanguageHaveWorkedWith', split_part(LanguageHaveWorkedWith, ';', 1) FROM harmonized
  UNION ALL SELECT SurveyYear, ResponseId, 'DatabaseHaveWorkedWith', split_part(DatabaseHaveWorkedWith, ';', 1) FROM harmonized
  UNION ALL SELECT SurveyYear, ResponseId, 'WebframeHaveWorkedWith', split_part(WebframeHaveWorkedWith, ';', 1) FROM harmonized
)
SELECT SurveyYear, question, first_item, COUNT(DISTINCT ResponseId) AS respondents
FROM firsts WHERE first_item IS NOT NULL GROUP BY ALL
