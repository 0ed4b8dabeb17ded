SELECT COUNT(*) AS rows FROM harmonized
