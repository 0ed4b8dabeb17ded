-- For each respondent the 5 unused languages with the largest summed similarity to the used ones.
WITH held AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS x(item)
), n AS (
  SELECT SurveyYear, language, COUNT(*) AS n FROM held GROUP BY ALL
), near AS (
  SELECT a.SurveyYear, a.language AS used, b.language, COUNT(*) / (ANY_VALUE(na.n) + ANY_VALUE(nb.n) - COUNT(*)) AS jaccard
  FROM held a JOIN held b ON a.SurveyYear = b.SurveyYear AND a.ResponseId = b.ResponseId AND a.language <> b.language
  JOIN n na ON na.SurveyYear = a.SurveyYear AND na.language = a.language
  JOIN n nb ON nb.SurveyYear = b.SurveyYear AND nb.language = b.language
  GROUP BY a.SurveyYear, a.language, b.language
), units AS (
  SELECT * FROM harmonized
  QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1
), own AS (
  SELECT DISTINCT u.SurveyYear, u.ResponseId, x.item AS used
  FROM units u, unnest(string_split(u.LanguageHaveWorkedWith, ';')) AS x(item)
), scores AS (
  SELECT o.SurveyYear, o.ResponseId, near.language, round(SUM(jaccard), 9) AS score
  FROM own o JOIN near ON near.SurveyYear = o.SurveyYear AND near.used = o.used
  GROUP BY ALL
)
SELECT SurveyYear, ResponseId, row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY score DESC, language) AS rank,
       language, score
FROM scores s
WHERE score > 0 AND NOT EXISTS (
  FROM own o WHERE o.SurveyYear = s.SurveyYear AND o.ResponseId = s.ResponseId AND o.used = s.language)
QUALIFY rank <= 5
