-- Codebook question names against stored column names, per wave.
WITH book AS (
  SELECT DISTINCT wave, qname AS name FROM codebook
), tab AS (
  SELECT substr(table_name, 6) AS wave, column_name AS name
  FROM information_schema.columns
  WHERE table_name IN ('wave_2020', 'wave_2021', 'wave_2022', 'wave_2023', 'wave_2024')
)
SELECT COALESCE(b.wave, t.wave) AS wave, COALESCE(b.name, t.name) AS name,
       b.name IS NOT NULL AS in_codebook, t.name IS NOT NULL AS in_table
FROM book b FULL OUTER JOIN tab t ON b.wave = t.wave AND b.name = t.name
