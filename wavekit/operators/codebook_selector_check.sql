-- Codebook selectors against the ';' lists stored in each wave's text columns.
WITH stats AS (
  SELECT '2020' AS wave, 'MainBranch' AS qname, COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA' AND contains("MainBranch", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'Employment' AS qname, COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA' AND contains("Employment", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'EdLevel' AS qname, COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA' AND contains("EdLevel", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'Country' AS qname, COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA' AND contains("Country", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'Age' AS qname, COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA' AND contains("Age", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'YearsCode' AS qname, COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA' AND contains("YearsCode", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'YearsCodePro' AS qname, COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA' AND contains("YearsCodePro", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'DevType' AS qname, COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA' AND contains("DevType", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'OrgSize' AS qname, COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA' AND contains("OrgSize", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'LanguageWorkedWith' AS qname, COUNT(*) FILTER (WHERE "LanguageWorkedWith" IS NOT NULL AND "LanguageWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageWorkedWith" IS NOT NULL AND "LanguageWorkedWith" <> 'NA' AND contains("LanguageWorkedWith", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'LanguageDesireNextYear' AS qname, COUNT(*) FILTER (WHERE "LanguageDesireNextYear" IS NOT NULL AND "LanguageDesireNextYear" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageDesireNextYear" IS NOT NULL AND "LanguageDesireNextYear" <> 'NA' AND contains("LanguageDesireNextYear", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'DatabaseWorkedWith' AS qname, COUNT(*) FILTER (WHERE "DatabaseWorkedWith" IS NOT NULL AND "DatabaseWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DatabaseWorkedWith" IS NOT NULL AND "DatabaseWorkedWith" <> 'NA' AND contains("DatabaseWorkedWith", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'WebframeWorkedWith' AS qname, COUNT(*) FILTER (WHERE "WebframeWorkedWith" IS NOT NULL AND "WebframeWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "WebframeWorkedWith" IS NOT NULL AND "WebframeWorkedWith" <> 'NA' AND contains("WebframeWorkedWith", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'CompYearly' AS qname, COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA' AND contains("CompYearly", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2020' AS wave, 'Comments' AS qname, COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA' AND contains("Comments", ';')) AS list_rows FROM wave_2020
  UNION ALL
  SELECT '2021' AS wave, 'MainBranch' AS qname, COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA' AND contains("MainBranch", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'Employment' AS qname, COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA' AND contains("Employment", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'EdLevel' AS qname, COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA' AND contains("EdLevel", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'Country' AS qname, COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA' AND contains("Country", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'Age' AS qname, COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA' AND contains("Age", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'YearsCode' AS qname, COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA' AND contains("YearsCode", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'YearsCodePro' AS qname, COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA' AND contains("YearsCodePro", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'DevType' AS qname, COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA' AND contains("DevType", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'OrgSize' AS qname, COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA' AND contains("OrgSize", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'LanguageHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA' AND contains("LanguageHaveWorkedWith", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'LanguageWantToWorkWith' AS qname, COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA' AND contains("LanguageWantToWorkWith", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'DatabaseHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA' AND contains("DatabaseHaveWorkedWith", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'WebframeHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA' AND contains("WebframeHaveWorkedWith", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'CompYearly' AS qname, COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA' AND contains("CompYearly", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2021' AS wave, 'Comments' AS qname, COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA' AND contains("Comments", ';')) AS list_rows FROM wave_2021
  UNION ALL
  SELECT '2022' AS wave, 'Comments' AS qname, COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA' AND contains("Comments", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'CompYearly' AS qname, COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA' AND contains("CompYearly", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'WebframeHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA' AND contains("WebframeHaveWorkedWith", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'DatabaseHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA' AND contains("DatabaseHaveWorkedWith", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'LanguageWantToWorkWith' AS qname, COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA' AND contains("LanguageWantToWorkWith", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'LanguageHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA' AND contains("LanguageHaveWorkedWith", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'OrgSize' AS qname, COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA' AND contains("OrgSize", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'DevType' AS qname, COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA' AND contains("DevType", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'YearsCodePro' AS qname, COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA' AND contains("YearsCodePro", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'YearsCode' AS qname, COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA' AND contains("YearsCode", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'Age' AS qname, COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA' AND contains("Age", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'Country' AS qname, COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA' AND contains("Country", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'EdLevel' AS qname, COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA' AND contains("EdLevel", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'RemoteWork' AS qname, COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA' AND contains("RemoteWork", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'Employment' AS qname, COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA' AND contains("Employment", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2022' AS wave, 'MainBranch' AS qname, COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA' AND contains("MainBranch", ';')) AS list_rows FROM wave_2022
  UNION ALL
  SELECT '2023' AS wave, 'MainBranch' AS qname, COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA' AND contains("MainBranch", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'Employment' AS qname, COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA' AND contains("Employment", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'RemoteWork' AS qname, COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA' AND contains("RemoteWork", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'EdLevel' AS qname, COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA' AND contains("EdLevel", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'Country' AS qname, COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA' AND contains("Country", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'Age' AS qname, COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA' AND contains("Age", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'YearsCode' AS qname, COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA' AND contains("YearsCode", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'YearsCodePro' AS qname, COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA' AND contains("YearsCodePro", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'DevType' AS qname, COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA' AND contains("DevType", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'OrgSize' AS qname, COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "OrgSize" IS NOT NULL AND "OrgSize" <> 'NA' AND contains("OrgSize", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'LanguageHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA' AND contains("LanguageHaveWorkedWith", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'LanguageWantToWorkWith' AS qname, COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA' AND contains("LanguageWantToWorkWith", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'DatabaseHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA' AND contains("DatabaseHaveWorkedWith", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'WebframeHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA' AND contains("WebframeHaveWorkedWith", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'CompYearly' AS qname, COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA' AND contains("CompYearly", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'AIToolUse' AS qname, COUNT(*) FILTER (WHERE "AIToolUse" IS NOT NULL AND "AIToolUse" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "AIToolUse" IS NOT NULL AND "AIToolUse" <> 'NA' AND contains("AIToolUse", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'SurveyEase' AS qname, COUNT(*) FILTER (WHERE "SurveyEase" IS NOT NULL AND "SurveyEase" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "SurveyEase" IS NOT NULL AND "SurveyEase" <> 'NA' AND contains("SurveyEase", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2023' AS wave, 'Comments' AS qname, COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA' AND contains("Comments", ';')) AS list_rows FROM wave_2023
  UNION ALL
  SELECT '2024' AS wave, 'MainBranch' AS qname, COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "MainBranch" IS NOT NULL AND "MainBranch" <> 'NA' AND contains("MainBranch", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'Employment' AS qname, COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Employment" IS NOT NULL AND "Employment" <> 'NA' AND contains("Employment", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'RemoteWork' AS qname, COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "RemoteWork" IS NOT NULL AND "RemoteWork" <> 'NA' AND contains("RemoteWork", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'EdLevel' AS qname, COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "EdLevel" IS NOT NULL AND "EdLevel" <> 'NA' AND contains("EdLevel", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'Country' AS qname, COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Country" IS NOT NULL AND "Country" <> 'NA' AND contains("Country", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'Age' AS qname, COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Age" IS NOT NULL AND "Age" <> 'NA' AND contains("Age", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'YearsCode' AS qname, COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCode" IS NOT NULL AND "YearsCode" <> 'NA' AND contains("YearsCode", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'YearsCodePro' AS qname, COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "YearsCodePro" IS NOT NULL AND "YearsCodePro" <> 'NA' AND contains("YearsCodePro", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'DevType' AS qname, COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DevType" IS NOT NULL AND "DevType" <> 'NA' AND contains("DevType", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'LanguageHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageHaveWorkedWith" IS NOT NULL AND "LanguageHaveWorkedWith" <> 'NA' AND contains("LanguageHaveWorkedWith", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'LanguageWantToWorkWith' AS qname, COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "LanguageWantToWorkWith" IS NOT NULL AND "LanguageWantToWorkWith" <> 'NA' AND contains("LanguageWantToWorkWith", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'DatabaseHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "DatabaseHaveWorkedWith" IS NOT NULL AND "DatabaseHaveWorkedWith" <> 'NA' AND contains("DatabaseHaveWorkedWith", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'WebframeHaveWorkedWith' AS qname, COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "WebframeHaveWorkedWith" IS NOT NULL AND "WebframeHaveWorkedWith" <> 'NA' AND contains("WebframeHaveWorkedWith", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'CompYearly' AS qname, COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "CompYearly" IS NOT NULL AND "CompYearly" <> 'NA' AND contains("CompYearly", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'AIToolUse' AS qname, COUNT(*) FILTER (WHERE "AIToolUse" IS NOT NULL AND "AIToolUse" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "AIToolUse" IS NOT NULL AND "AIToolUse" <> 'NA' AND contains("AIToolUse", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'SurveyEase' AS qname, COUNT(*) FILTER (WHERE "SurveyEase" IS NOT NULL AND "SurveyEase" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "SurveyEase" IS NOT NULL AND "SurveyEase" <> 'NA' AND contains("SurveyEase", ';')) AS list_rows FROM wave_2024
  UNION ALL
  SELECT '2024' AS wave, 'Comments' AS qname, COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA') AS answered_rows,
         COUNT(*) FILTER (WHERE "Comments" IS NOT NULL AND "Comments" <> 'NA' AND contains("Comments", ';')) AS list_rows FROM wave_2024
), sel AS (
  SELECT DISTINCT wave, qname, selector FROM codebook
)
SELECT s.wave, s.qname, sel.selector, s.answered_rows, s.list_rows,
       sel.selector = 'MAVR' OR s.list_rows = 0 AS consistent
FROM stats s JOIN sel ON s.wave = sel.wave AND s.qname = sel.qname
