-- Share of respondents wanting each language item and its change from the year before.
WITH items AS (
  SELECT DISTINCT SurveyYear, ResponseId, unnest(string_split(LanguageWantToWorkWith, ';')) AS language
  FROM raw_waves WHERE LanguageWantToWorkWith <> 'NA'
), per AS (
  SELECT SurveyYear, language, COUNT(*) AS respondents FROM items GROUP BY ALL
), ans AS (
  SELECT SurveyYear, COUNT(DISTINCT ResponseId) AS answered FROM items GROUP BY ALL
), shares AS (
  SELECT p.SurveyYear, p.language, p.respondents, p.respondents / a.answered AS share
  FROM per p JOIN ans a USING (SurveyYear)
)
SELECT s.SurveyYear, s.language, s.respondents, s.share, p.share AS prev_share, s.share - p.share AS change
FROM shares s LEFT JOIN shares p
  ON p.language = s.language AND CAST(p.SurveyYear AS INTEGER) = CAST(s.SurveyYear AS INTEGER) - 1
