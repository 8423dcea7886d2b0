-- with: series
SELECT resource_id, service, kind, name, version, region, metric_key FROM inventory
