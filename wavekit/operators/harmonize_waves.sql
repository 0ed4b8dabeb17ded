-- The harmonized rows, repeats kept.
SELECT ResponseId, Age, Employment, EdLevel, Country, YearsCode, YearsCodePro, DevType,
       LanguageHaveWorkedWith, DatabaseHaveWorkedWith, WebframeHaveWorkedWith, SurveyYear
FROM harmonized
