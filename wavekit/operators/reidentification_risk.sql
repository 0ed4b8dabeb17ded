-- For each wave and set of personal answers, the groups of respondents that they form.
WITH units AS (
  SELECT * FROM harmonized
  QUALIFY row_number() OVER (PARTITION BY SurveyYear, ResponseId ORDER BY SubmittedAt DESC) = 1
), groups AS (
  SELECT SurveyYear, COUNT(*) AS n,
         array_to_string(list_filter([
           CASE WHEN grouping(Country) = 0 THEN 'Country' END, CASE WHEN grouping(Age) = 0 THEN 'Age' END,
           CASE WHEN grouping(EdLevel) = 0 THEN 'EdLevel' END, CASE WHEN grouping(Employment) = 0 THEN 'Employment' END,
           CASE WHEN grouping(DevType) = 0 THEN 'DevType' END], lambda x: x IS NOT NULL), ',') AS answers
  FROM units GROUP BY SurveyYear, CUBE (Country, Age, EdLevel, Employment, DevType)
)
SELECT SurveyYear, answers, CAST(SUM(n) AS BIGINT) AS respondents, COUNT(*) AS groups,
       COUNT(*) FILTER (WHERE n = 1) AS singled_out, MAX(n) AS largest_group
FROM groups WHERE answers <> '' GROUP BY SurveyYear, answers
