-- Jaccard similarity of language items by their holders, per wave.
WITH l AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS x(item)
), n AS (
  SELECT SurveyYear, language, COUNT(*) AS n FROM l GROUP BY ALL
), pairs AS (
  SELECT a.SurveyYear, a.language AS language_a, b.language AS language_b, COUNT(*) AS both_
  FROM l a JOIN l b ON a.SurveyYear = b.SurveyYear AND a.ResponseId = b.ResponseId AND a.language < b.language
  GROUP BY ALL
)
SELECT p.SurveyYear, p.language_a, p.language_b, p.both_ AS both,
       na.n + nb.n - p.both_ AS either, p.both_ / (na.n + nb.n - p.both_) AS jaccard
FROM pairs p
JOIN n na ON na.SurveyYear = p.SurveyYear AND na.language = p.language_a
JOIN n nb ON nb.SurveyYear = p.SurveyYear AND nb.language = p.language_b
