SELECT 'aws.dynamodb.ItemCount.describe' AS name, 'gauge' AS type, coalesce(item_count, 0)::DOUBLE AS value,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ts, name AS "table"
FROM cloud_resources WHERE service = 'dynamodb'
UNION ALL
SELECT 'aws.dynamodb.TableSizeBytes.describe', 'gauge', coalesce(size_bytes, 0)::DOUBLE,
  TIMESTAMPTZ '2027-01-01 00:00:00+00', name
FROM cloud_resources WHERE service = 'dynamodb'
