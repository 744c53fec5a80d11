-- Keys with at least two distinct non-null values for one category.
SELECT timezone('UTC', baseTimestamp) AS baseTimestamp, timezone('UTC', fcstTimestamp) AS fcstTimestamp, nx, ny,
       category, count(*) AS n_rows, count(DISTINCT fcstValue) AS n_values,
       min(fcstValue) AS min_value, max(fcstValue) AS max_value
FROM kma_fc_long
GROUP BY baseTimestamp, fcstTimestamp, nx, ny, category
HAVING count(DISTINCT fcstValue) >= 2
