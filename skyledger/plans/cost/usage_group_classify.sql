-- with: billing
SELECT g.service, g.usage_type, g.usage_group
FROM usage_groups g JOIN (SELECT DISTINCT service, usage_type FROM kept_named) k
  ON k.service = g.service AND k.usage_type IS NOT DISTINCT FROM g.usage_type
