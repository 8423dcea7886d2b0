-- with: billing
SELECT service, service_name, items FROM names
