-- Rows, respondents and respondents answering the language question.
SELECT SurveyYear, COUNT(*) AS rows, COUNT(DISTINCT ResponseId) AS respondents,
       COUNT(DISTINCT ResponseId) FILTER (WHERE LanguageHaveWorkedWith IS NOT NULL) AS answered_language
FROM harmonized GROUP BY SurveyYear
