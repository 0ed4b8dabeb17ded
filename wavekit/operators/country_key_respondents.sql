-- Distinct respondents per wave and normalised country key.
SELECT SurveyYear, lower(trim(nfc_normalize(Country))) AS country_key,
       COUNT(DISTINCT ResponseId) AS respondents
FROM harmonized
GROUP BY ALL
