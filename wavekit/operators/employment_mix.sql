-- Respondents per wave, country and employment status item.
WITH e AS (
  SELECT DISTINCT h.SurveyYear, h.Country, h.ResponseId, x.item AS employment
  FROM harmonized h, unnest(string_split(h.Employment, ';')) AS x(item)
)
SELECT SurveyYear, Country, employment, COUNT(*) AS respondents FROM e GROUP BY ALL
