-- Every version of each respondent's cleaned answers, its period, and the answers that changed.
WITH versions AS (
  SELECT DISTINCT ON (SurveyYear, ResponseId, SubmittedAt) * FROM harmonized
), numbered AS (
  SELECT *, row_number() OVER w AS version, lead(SubmittedAt) OVER w AS valid_to,
         lag(Age) OVER w AS a, lag(Country) OVER w AS c, lag(DatabaseHaveWorkedWith) OVER w AS d, lag(DevType) OVER w AS t,
         lag(EdLevel) OVER w AS e, lag(Employment) OVER w AS m, lag(LanguageHaveWorkedWith) OVER w AS l,
         lag(WebframeHaveWorkedWith) OVER w AS f, lag(YearsCode) OVER w AS y, lag(YearsCodePro) OVER w AS p
  FROM versions WINDOW w AS (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt)
)
SELECT ResponseId, Age, Employment, EdLevel, Country, YearsCode, YearsCodePro, DevType,
       LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, SurveyYear,
       version, SubmittedAt AS valid_from, valid_to,
       CASE WHEN version = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN Age IS DISTINCT FROM a THEN 'Age' END,
         CASE WHEN Country IS DISTINCT FROM c THEN 'Country' END,
         CASE WHEN DatabaseHaveWorkedWith IS DISTINCT FROM d THEN 'DatabaseHaveWorkedWith' END,
         CASE WHEN DevType IS DISTINCT FROM t THEN 'DevType' END,
         CASE WHEN EdLevel IS DISTINCT FROM e THEN 'EdLevel' END,
         CASE WHEN Employment IS DISTINCT FROM m THEN 'Employment' END,
         CASE WHEN LanguageHaveWorkedWith IS DISTINCT FROM l THEN 'LanguageHaveWorkedWith' END,
         CASE WHEN WebframeHaveWorkedWith IS DISTINCT FROM f THEN 'WebframeHaveWorkedWith' END,
         CASE WHEN YearsCode IS DISTINCT FROM y THEN 'YearsCode' END,
         CASE WHEN YearsCodePro IS DISTINCT FROM p THEN 'YearsCodePro' END
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM numbered
