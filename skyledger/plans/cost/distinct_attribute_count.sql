-- with: billing
SELECT (SELECT count(DISTINCT service) FROM records) AS services, (SELECT count(DISTINCT log_group) FROM log_events) AS log_groups
