-- One row per respondent, question and item of the latest answers, with the question's wording.
WITH answers AS (
  SELECT '2020' AS SurveyYear, Respondent AS ResponseId, stored, answer
  FROM (UNPIVOT (SELECT * EXCLUDE SubmittedAt FROM wave_2020
                 QUALIFY row_number() OVER (PARTITION BY Respondent ORDER BY SubmittedAt DESC) = 1)
        ON COLUMNS(* EXCLUDE Respondent) INTO NAME stored VALUE answer)
  UNION ALL
  SELECT '2021' AS SurveyYear, ResponseId AS ResponseId, stored, answer
  FROM (UNPIVOT (SELECT * EXCLUDE SubmittedAt FROM wave_2021
                 QUALIFY row_number() OVER (PARTITION BY ResponseId ORDER BY SubmittedAt DESC) = 1)
        ON COLUMNS(* EXCLUDE ResponseId) INTO NAME stored VALUE answer)
  UNION ALL
  SELECT '2022' AS SurveyYear, ResponseId AS ResponseId, stored, answer
  FROM (UNPIVOT (SELECT * EXCLUDE SubmittedAt FROM wave_2022
                 QUALIFY row_number() OVER (PARTITION BY ResponseId ORDER BY SubmittedAt DESC) = 1)
        ON COLUMNS(* EXCLUDE ResponseId) INTO NAME stored VALUE answer)
  UNION ALL
  SELECT '2023' AS SurveyYear, ResponseId AS ResponseId, stored, answer
  FROM (UNPIVOT (SELECT * EXCLUDE SubmittedAt FROM wave_2023
                 QUALIFY row_number() OVER (PARTITION BY ResponseId ORDER BY SubmittedAt DESC) = 1)
        ON COLUMNS(* EXCLUDE ResponseId) INTO NAME stored VALUE answer)
  UNION ALL
  SELECT '2024' AS SurveyYear, ResponseId AS ResponseId, stored, answer
  FROM (UNPIVOT (SELECT * EXCLUDE SubmittedAt FROM wave_2024
                 QUALIFY row_number() OVER (PARTITION BY ResponseId ORDER BY SubmittedAt DESC) = 1)
        ON COLUMNS(* EXCLUDE ResponseId) INTO NAME stored VALUE answer)
), entries AS (
  SELECT wave, qname, question, selector FROM codebook
  QUALIFY row_number() OVER (PARTITION BY wave, qname ORDER BY qid) = 1
)
SELECT a.SurveyYear, a.ResponseId,
       CASE WHEN a.SurveyYear <> '2020' THEN stored
            WHEN stored = 'LanguageWorkedWith' THEN 'LanguageHaveWorkedWith'
            WHEN stored = 'DatabaseWorkedWith' THEN 'DatabaseHaveWorkedWith'
            WHEN stored = 'WebframeWorkedWith' THEN 'WebframeHaveWorkedWith'
            WHEN stored = 'LanguageDesireNextYear' THEN 'LanguageWantToWorkWith'
            ELSE stored END AS question,
       unnest(CASE WHEN e.selector = 'MAVR' THEN list_distinct(string_split(answer, ';')) ELSE [answer] END) AS item,
       e.question AS question_text
FROM answers a LEFT JOIN entries e ON e.wave = a.SurveyYear AND e.qname = a.stored
WHERE answer <> 'NA'
