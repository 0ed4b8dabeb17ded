-- Respondents per wave holding both a role item and a language item.
WITH r AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS devtype
  FROM harmonized h, unnest(string_split(h.DevType, ';')) AS x(item)
), l AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS x(item)
)
SELECT r.SurveyYear, r.devtype, l.language, COUNT(*) AS respondents
FROM r JOIN l USING (SurveyYear, ResponseId) GROUP BY ALL
