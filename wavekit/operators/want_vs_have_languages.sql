-- Respondents using, wanting or both, per language item.
WITH items AS (
  SELECT SurveyYear, ResponseId, 1 AS u, 0 AS w, unnest(string_split(LanguageHaveWorkedWith, ';')) AS language
  FROM raw_waves WHERE LanguageHaveWorkedWith <> 'NA'
  UNION ALL
  SELECT SurveyYear, ResponseId, 0, 1, unnest(string_split(LanguageWantToWorkWith, ';'))
  FROM raw_waves WHERE LanguageWantToWorkWith <> 'NA'
), per AS (
  SELECT SurveyYear, ResponseId, language, MAX(u) AS u, MAX(w) AS w FROM items GROUP BY ALL
)
SELECT SurveyYear, language, SUM(u)::BIGINT AS used, SUM(w)::BIGINT AS wanted,
       SUM(u * w)::BIGINT AS used_and_wanted,
       CASE WHEN SUM(u) > 0 THEN SUM(u * w) / SUM(u) END AS admired
FROM per GROUP BY ALL
