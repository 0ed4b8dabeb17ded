-- Respondents per cohort, role, language and database item.
SELECT h.SurveyYear, h.Country, h.Age, d.item AS DevType, l.item AS LanguageHaveWorkedWith,
       b.item AS DatabaseHaveWorkedWith, COUNT(DISTINCT h.ResponseId) AS respondents
FROM harmonized h,
     unnest(string_split(h.DevType, ';')) AS d(item),
     unnest(string_split(h.LanguageHaveWorkedWith, ';')) AS l(item),
     unnest(string_split(h.DatabaseHaveWorkedWith, ';')) AS b(item)
WHERE h.WebframeHaveWorkedWith IS NOT NULL
GROUP BY ALL
