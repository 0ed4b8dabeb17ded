-- The 20 words most typical of the comments of each group of respondents.
WITH rows AS (
  SELECT '2023' AS SurveyYear, ResponseId, SurveyEase, Comments, SubmittedAt FROM wave_2023
  UNION ALL SELECT '2024', ResponseId, SurveyEase, Comments, SubmittedAt FROM wave_2024
), units AS (
  SELECT * FROM (FROM rows QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1)
  WHERE SurveyEase <> 'NA' AND Comments <> 'NA'
), words AS (
  SELECT SurveyYear, SurveyEase,
         unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(Comments)), '[\p{L}\p{M}\p{Nd}]+'))) AS word
  FROM units
), used AS (
  SELECT SurveyYear, SurveyEase, word, COUNT(*) AS users, SUM(COUNT(*)) OVER (PARTITION BY SurveyYear, word) AS both_
  FROM words GROUP BY SurveyYear, SurveyEase, word
), sizes AS (
  SELECT SurveyYear, SurveyEase, COUNT(*) AS n1, SUM(COUNT(*)) OVER (PARTITION BY SurveyYear) - COUNT(*) AS n2
  FROM units GROUP BY SurveyYear, SurveyEase
), scored AS (
  SELECT SurveyYear, SurveyEase, word, users,
         round((users / n1 - (both_ - users) / n2)
               / sqrt(both_ / (n1 + n2) * (1 - both_ / (n1 + n2)) * (1 / n1 + 1 / n2)), 9) AS score
  FROM used JOIN sizes USING (SurveyYear, SurveyEase)
  WHERE n2 > 0 AND both_ < n1 + n2
)
SELECT SurveyYear, SurveyEase, row_number() OVER (PARTITION BY SurveyYear, SurveyEase ORDER BY score DESC, word) AS rank,
       word, users, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
