-- Per cohort and language: databases used with it, the most used one, and first-choice stacks.
WITH pairs AS (
  SELECT h.SurveyYear, h.Country, h.Age, h.ResponseId, l.item AS lang, d.item AS db
  FROM harmonized h,
       unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS l(item),
       unnest(string_split(h.DatabaseHaveWorkedWith, ';')) AS d(item)
  WHERE h.DevType IS NOT NULL AND h.WebframeHaveWorkedWith IS NOT NULL
), used AS (
  SELECT SurveyYear, Country, Age, lang, db, COUNT(DISTINCT ResponseId) AS n FROM pairs GROUP BY ALL
), top AS (
  SELECT *, COUNT(*) OVER (PARTITION BY SurveyYear, Country, Age, lang) AS databases FROM used
  QUALIFY row_number() OVER (PARTITION BY SurveyYear, Country, Age, lang ORDER BY n DESC, db) = 1
), stacks AS (
  SELECT DISTINCT SurveyYear, Country, Age, split_part(LanguageHaveWorkedWith, ';', 1) AS lang,
         split_part(WebframeHaveWorkedWith, ';', 1) AS w, split_part(DatabaseHaveWorkedWith, ';', 1) AS d
  FROM harmonized
  WHERE Age IS NOT NULL AND LanguageHaveWorkedWith IS NOT NULL AND WebframeHaveWorkedWith IS NOT NULL
    AND DatabaseHaveWorkedWith IS NOT NULL
), firsts AS (
  SELECT SurveyYear, Country, Age, lang, COUNT(*) AS stacks FROM stacks GROUP BY ALL
)
SELECT coalesce(t.SurveyYear, f.SurveyYear) AS SurveyYear, coalesce(t.Country, f.Country) AS Country, coalesce(t.Age, f.Age) AS Age,
       coalesce(t.lang, f.lang) AS LanguageHaveWorkedWith, coalesce(databases, 0) AS databases, db AS top_database,
       n AS top_database_users, coalesce(stacks, 0) AS first_choice_stacks
FROM top t FULL JOIN firsts f ON t.SurveyYear = f.SurveyYear AND t.Country IS NOT DISTINCT FROM f.Country
  AND t.Age IS NOT DISTINCT FROM f.Age AND t.lang = f.lang
