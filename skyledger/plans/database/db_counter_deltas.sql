WITH w AS (
  SELECT *,
    lag(rows_inserted) OVER k AS p_ins, lag(rows_updated) OVER k AS p_upd, lag(rows_deleted) OVER k AS p_del,
    lag(seq_scan) OVER k AS p_seq, lag(idx_scan) OVER k AS p_idx
  FROM db_table_stats WINDOW k AS (PARTITION BY instance, schemaname, table_name ORDER BY snapshot_ts)
)
SELECT instance, schemaname, table_name, snapshot_ts,
  CASE WHEN rows_inserted < p_ins THEN rows_inserted ELSE rows_inserted - p_ins END AS inserted,
  CASE WHEN rows_updated < p_upd THEN rows_updated ELSE rows_updated - p_upd END AS updated,
  CASE WHEN rows_deleted < p_del THEN rows_deleted ELSE rows_deleted - p_del END AS deleted,
  CASE WHEN seq_scan < p_seq THEN seq_scan ELSE seq_scan - p_seq END AS seq_scans,
  CASE WHEN idx_scan < p_idx THEN idx_scan ELSE idx_scan - p_idx END AS idx_scans
FROM w
