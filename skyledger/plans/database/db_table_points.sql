-- with: db
SELECT instance, ts, schema, table_name, p.name, p.type, p.interval_ms, p.value FROM table_points
