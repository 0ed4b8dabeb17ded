-- Each language's yearly change in share, split into changed respondents and changed use.
WITH units AS (
  SELECT CAST(SurveyYear AS INTEGER) AS year,
         (lower(trim(nfc_normalize(Country))),
          CASE WHEN Age IN ('Under 18 years old', '18-24 years old', '25-34 years old', '35-44 years old', '45-54 years old',
                            '55-64 years old', '65 years or older') THEN Age ELSE 'other' END) AS cell,
         list_distinct(string_split(LanguageHaveWorkedWith, ';')) AS held
  FROM (FROM harmonized QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1)
  WHERE LanguageHaveWorkedWith IS NOT NULL
), cells AS (
  SELECT year, cell, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year) AS w FROM units GROUP BY year, cell
), languages AS (
  SELECT DISTINCT year, unnest(held) AS language FROM units
), compared AS (
  SELECT DISTINCT b.year, l.language FROM cells a JOIN cells b ON b.year = a.year + 1
  JOIN languages l ON l.year IN (a.year, b.year)
), rates AS (
  SELECT c.year, c.cell, l.language, c.w, COUNT(*) FILTER (WHERE list_contains(u.held, l.language)) / c.n AS r
  FROM cells c JOIN units u ON u.year = c.year AND u.cell = c.cell
  JOIN (SELECT DISTINCT language FROM languages) l ON TRUE
  GROUP BY c.year, c.cell, l.language, c.w, c.n
), parts AS (
  SELECT coalesce(b.year, a.year + 1) AS year, coalesce(b.language, a.language) AS language,
         b.w AS w, a.w AS w0, b.r AS r, a.r AS r0
  FROM rates a FULL JOIN rates b ON b.year = a.year + 1 AND b.cell = a.cell AND b.language = a.language
)
SELECT CAST(p.year AS VARCHAR) AS SurveyYear, p.language,
       SUM(coalesce(w * r, 0)) AS share, SUM(coalesce(w0 * r0, 0)) AS prev_share,
       round(SUM(CASE WHEN w0 IS NULL THEN w * r WHEN w IS NULL THEN -w0 * r0 ELSE (w - w0) * (r + r0) / 2 END), 9) AS mix_change,
       round(SUM(CASE WHEN w0 IS NULL OR w IS NULL THEN 0 ELSE (r - r0) * (w + w0) / 2 END), 9) AS use_change
FROM parts p JOIN compared c ON c.year = p.year AND c.language = p.language
GROUP BY p.year, p.language
