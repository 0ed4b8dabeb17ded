-- Respondents per wave holding both a language item and a database item.
WITH l AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS x(item)
), d AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS database
  FROM harmonized h, unnest(string_split(h.DatabaseHaveWorkedWith, ';')) AS x(item)
)
SELECT l.SurveyYear, l.language, d.database, COUNT(*) AS respondents
FROM l JOIN d ON l.SurveyYear = d.SurveyYear AND l.ResponseId = d.ResponseId
GROUP BY ALL
