-- First-choice stacks per cohort; each count is the number of distinct
-- respondents of the cohort whose first choice is that language, framework
-- or database.
WITH kept AS (
  SELECT SurveyYear, Country, Age, ResponseId,
         split_part(LanguageHaveWorkedWith, ';', 1) AS L,
         split_part(WebframeHaveWorkedWith, ';', 1) AS W,
         split_part(DatabaseHaveWorkedWith, ';', 1) AS D
  FROM harmonized
  WHERE Age IS NOT NULL AND LanguageHaveWorkedWith IS NOT NULL
    AND WebframeHaveWorkedWith IS NOT NULL AND DatabaseHaveWorkedWith IS NOT NULL
), stacks AS (
  SELECT DISTINCT SurveyYear, Country, Age, L, W, D FROM kept
), lc AS (
  SELECT SurveyYear, Country, Age, L, COUNT(DISTINCT ResponseId) AS n FROM kept GROUP BY ALL
), wc AS (
  SELECT SurveyYear, Country, Age, W, COUNT(DISTINCT ResponseId) AS n FROM kept GROUP BY ALL
), dc AS (
  SELECT SurveyYear, Country, Age, D, COUNT(DISTINCT ResponseId) AS n FROM kept GROUP BY ALL
)
SELECT s.SurveyYear, s.Country, s.Age, s.L AS LanguageHaveWorkedWith, lc.n AS LANG_COUNT,
       s.W AS WebframeHaveWorkedWith, wc.n AS WEB_COUNT, s.D AS DatabaseHaveWorkedWith,
       dc.n AS DB_COUNT
FROM stacks s
JOIN lc ON s.SurveyYear = lc.SurveyYear AND s.Country IS NOT DISTINCT FROM lc.Country
       AND s.Age = lc.Age AND s.L = lc.L
JOIN wc ON s.SurveyYear = wc.SurveyYear AND s.Country IS NOT DISTINCT FROM wc.Country
       AND s.Age = wc.Age AND s.W = wc.W
JOIN dc ON s.SurveyYear = dc.SurveyYear AND s.Country IS NOT DISTINCT FROM dc.Country
       AND s.Age = dc.Age AND s.D = dc.D
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,
         6 NULLS FIRST, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST
