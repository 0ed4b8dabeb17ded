-- Year-over-year change of each language item's share.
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
SELECT s.SurveyYear, s.language, s.share, p.share AS prev_share, s.share - p.share AS change
FROM shares s LEFT JOIN shares p
  ON p.language = s.language AND CAST(p.SurveyYear AS INTEGER) = CAST(s.SurveyYear AS INTEGER) - 1
