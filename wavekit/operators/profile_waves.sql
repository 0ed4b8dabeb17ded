-- Rows and stored columns of each wave.
WITH counts AS (
  SELECT '2020' AS wave, COUNT(*) AS rows FROM wave_2020
  UNION ALL SELECT '2021', COUNT(*) FROM wave_2021
  UNION ALL SELECT '2022', COUNT(*) FROM wave_2022
  UNION ALL SELECT '2023', COUNT(*) FROM wave_2023
  UNION ALL SELECT '2024', COUNT(*) FROM wave_2024
), widths AS (
  SELECT substr(table_name, 6) AS wave, CAST(COUNT(*) AS INTEGER) AS columns
  FROM information_schema.columns
  WHERE table_name IN ('wave_2020', 'wave_2021', 'wave_2022', 'wave_2023', 'wave_2024')
  GROUP BY table_name
)
SELECT c.wave, c.rows, w.columns FROM counts c JOIN widths w USING (wave)
