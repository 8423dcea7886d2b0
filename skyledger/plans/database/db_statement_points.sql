-- with: db
SELECT instance, ts, rank, query, p.name, p.type, p.value FROM stmt_points
