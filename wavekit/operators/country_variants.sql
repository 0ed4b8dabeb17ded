-- Raw country spellings sharing a normalised key with another spelling.
WITH counted AS (
  SELECT Country AS raw_value, COUNT(*) AS rows FROM raw_waves
  WHERE Country IS NOT NULL GROUP BY Country
), keyed AS (
  SELECT lower(trim(nfc_normalize(raw_value))) AS country_key, raw_value, rows FROM counted
)
SELECT country_key, raw_value, rows FROM keyed
QUALIFY COUNT(*) OVER (PARTITION BY country_key) > 1
