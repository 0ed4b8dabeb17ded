-- The five most used language items per wave and country.
WITH held AS (
  SELECT DISTINCT h.SurveyYear, h.Country, h.ResponseId, l.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS l(item)
), per AS (
  SELECT SurveyYear, Country, language, COUNT(*) AS respondents FROM held GROUP BY ALL
), ranked AS (
  SELECT SurveyYear, Country,
         CAST(row_number() OVER (PARTITION BY SurveyYear, Country ORDER BY respondents DESC, language) AS INTEGER) AS rank,
         language, respondents
  FROM per
)
SELECT * FROM ranked WHERE rank <= 5
