-- Support, confidence and lift of language-database pairings per wave.
WITH l AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS language
  FROM harmonized h, unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS x(item)
), d AS (
  SELECT DISTINCT h.SurveyYear, h.ResponseId, x.item AS database
  FROM harmonized h, unnest(string_split(h.DatabaseHaveWorkedWith, ';')) AS x(item)
), both_ AS (
  SELECT DISTINCT l.SurveyYear, l.ResponseId FROM l JOIN d USING (SurveyYear, ResponseId)
), n AS (
  SELECT SurveyYear, COUNT(*) AS N FROM both_ GROUP BY ALL
), nl AS (
  SELECT l.SurveyYear, l.language, COUNT(*) AS n_l FROM l JOIN both_ USING (SurveyYear, ResponseId) GROUP BY ALL
), nd AS (
  SELECT d.SurveyYear, d.database, COUNT(*) AS n_d FROM d JOIN both_ USING (SurveyYear, ResponseId) GROUP BY ALL
), nld AS (
  SELECT l.SurveyYear, l.language, d.database, COUNT(*) AS n_ld
  FROM l JOIN d USING (SurveyYear, ResponseId) GROUP BY ALL
)
SELECT nld.SurveyYear, nld.language, nld.database, nld.n_ld,
       nld.n_ld / n.N AS support, nld.n_ld / nl.n_l AS confidence,
       nld.n_ld * n.N / (nl.n_l * nd.n_d) AS lift
FROM nld JOIN n USING (SurveyYear)
JOIN nl USING (SurveyYear, language)
JOIN nd USING (SurveyYear, database)
