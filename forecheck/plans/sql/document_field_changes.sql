-- Fields whose types differ from those of the feed's latest earlier day with documents.
WITH landed_files AS (SELECT * FROM revised_files),
named AS ({sql:landing_catalog}),
docs AS (
  SELECT n.path, n.feed, n.fetched_at, f.body FROM named n JOIN landed_files f ON f.path = n.path
  WHERE n.feed <> 'unknown' AND n.folder <> 'invalid'),
{sql:parts/document_validity},
nodes AS (
  SELECT d.feed, date_trunc('day', d.fetched_at) AS day, t.fullkey, t.type
  FROM docs d JOIN validity v ON v.path = d.path AND v.valid, json_tree(d.body) t
  WHERE t.type <> 'NULL' AND t.fullkey <> '$'),
types AS (
  SELECT feed, day, replace(regexp_replace(fullkey, '\[[0-9]+\]', '[]', 'g')[3:], '"', '') AS field,
    list_sort(list(DISTINCT CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                                      WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END)) AS types
  FROM nodes GROUP BY 1, 2, 3),
days AS (
  SELECT feed, day, lag(day) OVER (PARTITION BY feed ORDER BY day) AS before FROM (SELECT DISTINCT feed, day FROM types)),
new AS (SELECT t.* FROM types t JOIN days d ON d.feed = t.feed AND d.day = t.day AND d.before IS NOT NULL),
old AS (SELECT t.feed, d.day, t.field, t.types FROM types t JOIN days d ON d.feed = t.feed AND d.before = t.day),
compared AS (
  SELECT feed, day, field, coalesce(o.types, []) AS old_types, coalesce(n.types, []) AS new_types
  FROM new n FULL JOIN old o USING (feed, day, field))
SELECT feed, day, field,
  CASE WHEN len(old_types) = 0 THEN 'appeared' WHEN len(new_types) = 0 THEN 'vanished' ELSE 'retyped' END AS change,
  old_types, new_types
FROM compared WHERE old_types <> new_types
