-- The ten grids with the most raw rows and their share of all rows.
WITH c AS (SELECT nx, ny, count(*) AS n_rows FROM kma_fc_long GROUP BY nx, ny)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, nx ASC NULLS FIRST, ny ASC NULLS FIRST) AS INTEGER) AS rank,
       nx, ny, n_rows, n_rows / (SELECT count(*) FROM kma_fc_long) AS share
FROM c
QUALIFY rank <= 10
