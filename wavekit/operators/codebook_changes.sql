-- Questions added, removed or reworded between consecutive waves.
WITH pairs(from_wave, to_wave) AS (
  VALUES ('2020', '2021'), ('2021', '2022'), ('2022', '2023'), ('2023', '2024')
), texts AS (
  SELECT wave, qname, list_sort(list_distinct(list(question))) AS t FROM codebook GROUP BY ALL
), a AS (
  SELECT p.from_wave, p.to_wave, x.qname, x.t FROM pairs p JOIN texts x ON x.wave = p.from_wave
), b AS (
  SELECT p.from_wave, p.to_wave, x.qname, x.t FROM pairs p JOIN texts x ON x.wave = p.to_wave
), j AS (
  SELECT COALESCE(a.from_wave, b.from_wave) AS from_wave, COALESCE(a.to_wave, b.to_wave) AS to_wave,
         COALESCE(a.qname, b.qname) AS qname,
         CASE WHEN a.qname IS NULL THEN 'added' WHEN b.qname IS NULL THEN 'removed'
              WHEN a.t <> b.t THEN 'reworded' END AS change
  FROM a FULL OUTER JOIN b ON a.from_wave = b.from_wave AND a.qname = b.qname
)
SELECT * FROM j WHERE change IS NOT NULL
