-- Rank of each language item per wave and its move from the year before.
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
), ranked AS (
  SELECT SurveyYear, language, respondents,
         CAST(rank() OVER (PARTITION BY SurveyYear ORDER BY respondents DESC) AS INTEGER) AS rank
  FROM shares
)
SELECT r.SurveyYear, r.language, r.respondents, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p
  ON p.language = r.language AND CAST(p.SurveyYear AS INTEGER) = CAST(r.SurveyYear AS INTEGER) - 1
