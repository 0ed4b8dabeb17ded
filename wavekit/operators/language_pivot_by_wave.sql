-- Each language item's share in every wave side by side.
WITH held AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, l.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS l(item)
), per AS (
  SELECT SurveyYear, language, COUNT(*) AS respondents FROM held GROUP BY ALL
), ans AS (
  SELECT SurveyYear, COUNT(DISTINCT ResponseId) AS answered FROM harmonized
  WHERE LanguageHaveWorkedWith IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT p.SurveyYear, p.language, p.respondents, p.respondents / a.answered AS share
  FROM per p JOIN ans a USING (SurveyYear)
)
SELECT language,
       MAX(share) FILTER (WHERE SurveyYear = '2020') AS share_2020,
       MAX(share) FILTER (WHERE SurveyYear = '2021') AS share_2021,
       MAX(share) FILTER (WHERE SurveyYear = '2022') AS share_2022,
       MAX(share) FILTER (WHERE SurveyYear = '2023') AS share_2023,
       MAX(share) FILTER (WHERE SurveyYear = '2024') AS share_2024
FROM shares GROUP BY language
