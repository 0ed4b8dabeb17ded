-- Presence of every stored column name in each wave.
WITH cols AS (
  SELECT substr(table_name, 6) AS wave, column_name
  FROM information_schema.columns
  WHERE table_name IN ('wave_2020', 'wave_2021', 'wave_2022', 'wave_2023', 'wave_2024')
)
SELECT column_name,
       CASE WHEN bool_or(wave = '2020') THEN 'Y' ELSE 'N/A' END AS y2020,
       CASE WHEN bool_or(wave = '2021') THEN 'Y' ELSE 'N/A' END AS y2021,
       CASE WHEN bool_or(wave = '2022') THEN 'Y' ELSE 'N/A' END AS y2022,
       CASE WHEN bool_or(wave = '2023') THEN 'Y' ELSE 'N/A' END AS y2023,
       CASE WHEN bool_or(wave = '2024') THEN 'Y' ELSE 'N/A' END AS y2024
FROM cols
GROUP BY column_name
ORDER BY column_name
