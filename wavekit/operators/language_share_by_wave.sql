-- Share of answering respondents holding each language item.
WITH held AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, l.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS l(item)
), per AS (
  SELECT SurveyYear, language, COUNT(*) AS respondents FROM held GROUP BY ALL
), ans AS (
  SELECT SurveyYear, COUNT(DISTINCT ResponseId) AS answered FROM harmonized
  WHERE LanguageHaveWorkedWith IS NOT NULL GROUP BY ALL
)
SELECT p.SurveyYear, p.language, p.respondents, a.answered, p.respondents / a.answered AS share
FROM per p JOIN ans a USING (SurveyYear)
