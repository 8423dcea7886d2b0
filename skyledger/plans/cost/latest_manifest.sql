SELECT bucket,
  arg_max(key, (modified, key)) AS key,
  max(modified) AS modified,
  arg_max(size, (modified, key)) AS size,
  count(*) AS manifests
FROM bucket_objects
WHERE ends_with(lower(key), 'manifest.json')
GROUP BY bucket
