-- Distinct raw KMA rows over all six columns.
SELECT DISTINCT category, fcstValue, nx, ny, timezone('UTC', baseTimestamp) AS baseTimestamp,
       timezone('UTC', fcstTimestamp) AS fcstTimestamp
FROM kma_fc_long
