-- Median pay of each language's users relative to peers of equal country and experience.
WITH parsed AS (
  SELECT SurveyYear, LanguageHaveWorkedWith, lower(trim(nfc_normalize(Country))) AS country_key, TRY_CAST(CompYearly AS BIGINT) AS pay,
         CASE WHEN YearsCodePro IN ('NA', '') THEN NULL
              WHEN YearsCodePro = 'Less than 1 years' THEN 0.5
              WHEN YearsCodePro = 'More than 50 years' THEN 51.0
              WHEN regexp_full_match(YearsCodePro, '[0-9.]+') THEN CAST(TRY_CAST(YearsCodePro AS FLOAT) AS DOUBLE)
         END AS years
  FROM latest WHERE regexp_full_match(CompYearly, '[0-9]+')
), peers AS (
  SELECT *, CASE WHEN years IS NULL THEN NULL
                 WHEN years BETWEEN 0 AND 1 THEN 'a'
                 WHEN years BETWEEN 1 AND 10 THEN 'b'
                 WHEN years BETWEEN 11 AND 20 THEN 'c'
                 WHEN years BETWEEN 21 AND 30 THEN 'd'
                 WHEN years BETWEEN 31 AND 40 THEN 'e'
                 WHEN years BETWEEN 41 AND 50 THEN 'f'
                 ELSE 'g' END AS band
  FROM parsed WHERE pay > 0
), relative AS (
  SELECT SurveyYear, LanguageHaveWorkedWith,
         pay / median(pay) OVER (PARTITION BY SurveyYear, band, country_key) AS relative
  FROM peers
  QUALIFY COUNT(*) OVER (PARTITION BY SurveyYear, band, country_key) > 1
), items AS (
  SELECT SurveyYear, relative, unnest(list_distinct(string_split(LanguageHaveWorkedWith, ';'))) AS language
  FROM relative WHERE LanguageHaveWorkedWith <> 'NA'
)
SELECT SurveyYear, language, COUNT(*) AS n, median(relative) AS relative_pay FROM items GROUP BY SurveyYear, language
