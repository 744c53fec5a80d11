-- One row per item of each valid KMA forecast document directly under kma/ultrashort/, whatever the ledger.
WITH candidates AS (
  SELECT path, body FROM landed_files
  WHERE regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') ),
{sql:parts/kma_forecast_items}
SELECT * FROM kma_rows
