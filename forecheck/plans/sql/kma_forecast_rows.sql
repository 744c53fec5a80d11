-- One row per item of each valid pending KMA forecast document not yet in the ledger.
-- Valid: a JSON object whose response.body.items.item is an array and every item has
-- baseDate/fcstDate (YYYYMMDD) and baseTime/fcstTime (HHMM) forming real times; read at +09:00.
WITH candidates AS (
  SELECT path, body FROM landed_files
  WHERE regexp_matches(path, '^[^/]+/kma/ultrashort/[^/]+$') AND path NOT IN (SELECT path FROM load_ledger)),
{sql:parts/kma_forecast_items}
SELECT * FROM kma_rows
