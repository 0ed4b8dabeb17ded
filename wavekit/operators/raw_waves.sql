-- Every raw row of the five waves under later-wave names; answers a wave
-- lacks are NULL.
  SELECT '2020' AS SurveyYear,
         CAST(Respondent AS BIGINT) AS ResponseId,
         Age AS Age,
         Employment AS Employment,
         EdLevel AS EdLevel,
         Country AS Country,
         YearsCode AS YearsCode,
         YearsCodePro AS YearsCodePro,
         DevType AS DevType,
         OrgSize AS OrgSize,
         CAST(NULL AS VARCHAR) AS RemoteWork,
         LanguageWorkedWith AS LanguageHaveWorkedWith,
         LanguageDesireNextYear AS LanguageWantToWorkWith,
         DatabaseWorkedWith AS DatabaseHaveWorkedWith,
         WebframeWorkedWith AS WebframeHaveWorkedWith,
         CompYearly AS CompYearly,
         CAST(NULL AS VARCHAR) AS AIToolUse,
         SubmittedAt
  FROM wave_2020
UNION ALL
  SELECT '2021' AS SurveyYear,
         CAST(ResponseId AS BIGINT) AS ResponseId,
         Age AS Age,
         Employment AS Employment,
         EdLevel AS EdLevel,
         Country AS Country,
         YearsCode AS YearsCode,
         YearsCodePro AS YearsCodePro,
         DevType AS DevType,
         OrgSize AS OrgSize,
         CAST(NULL AS VARCHAR) AS RemoteWork,
         LanguageHaveWorkedWith AS LanguageHaveWorkedWith,
         LanguageWantToWorkWith AS LanguageWantToWorkWith,
         DatabaseHaveWorkedWith AS DatabaseHaveWorkedWith,
         WebframeHaveWorkedWith AS WebframeHaveWorkedWith,
         CompYearly AS CompYearly,
         CAST(NULL AS VARCHAR) AS AIToolUse,
         SubmittedAt
  FROM wave_2021
UNION ALL
  SELECT '2022' AS SurveyYear,
         CAST(ResponseId AS BIGINT) AS ResponseId,
         Age AS Age,
         Employment AS Employment,
         EdLevel AS EdLevel,
         Country AS Country,
         YearsCode AS YearsCode,
         YearsCodePro AS YearsCodePro,
         DevType AS DevType,
         OrgSize AS OrgSize,
         RemoteWork AS RemoteWork,
         LanguageHaveWorkedWith AS LanguageHaveWorkedWith,
         LanguageWantToWorkWith AS LanguageWantToWorkWith,
         DatabaseHaveWorkedWith AS DatabaseHaveWorkedWith,
         WebframeHaveWorkedWith AS WebframeHaveWorkedWith,
         CompYearly AS CompYearly,
         CAST(NULL AS VARCHAR) AS AIToolUse,
         SubmittedAt
  FROM wave_2022
UNION ALL
  SELECT '2023' AS SurveyYear,
         CAST(ResponseId AS BIGINT) AS ResponseId,
         Age AS Age,
         Employment AS Employment,
         EdLevel AS EdLevel,
         Country AS Country,
         YearsCode AS YearsCode,
         YearsCodePro AS YearsCodePro,
         DevType AS DevType,
         OrgSize AS OrgSize,
         RemoteWork AS RemoteWork,
         LanguageHaveWorkedWith AS LanguageHaveWorkedWith,
         LanguageWantToWorkWith AS LanguageWantToWorkWith,
         DatabaseHaveWorkedWith AS DatabaseHaveWorkedWith,
         WebframeHaveWorkedWith AS WebframeHaveWorkedWith,
         CompYearly AS CompYearly,
         AIToolUse AS AIToolUse,
         SubmittedAt
  FROM wave_2023
UNION ALL
  SELECT '2024' AS SurveyYear,
         CAST(ResponseId AS BIGINT) AS ResponseId,
         Age AS Age,
         Employment AS Employment,
         EdLevel AS EdLevel,
         Country AS Country,
         YearsCode AS YearsCode,
         YearsCodePro AS YearsCodePro,
         DevType AS DevType,
         CAST(NULL AS VARCHAR) AS OrgSize,
         RemoteWork AS RemoteWork,
         LanguageHaveWorkedWith AS LanguageHaveWorkedWith,
         LanguageWantToWorkWith AS LanguageWantToWorkWith,
         DatabaseHaveWorkedWith AS DatabaseHaveWorkedWith,
         WebframeHaveWorkedWith AS WebframeHaveWorkedWith,
         CompYearly AS CompYearly,
         AIToolUse AS AIToolUse,
         SubmittedAt
  FROM wave_2024
