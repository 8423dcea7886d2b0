SELECT r.resource_id AS bucket, coalesce(sum(o.size), 0)::BIGINT AS size_bytes, count(o.bucket)::BIGINT AS objects
FROM cloud_resources r LEFT JOIN bucket_objects o ON o.bucket = r.resource_id
WHERE r.service = 's3' GROUP BY r.resource_id
