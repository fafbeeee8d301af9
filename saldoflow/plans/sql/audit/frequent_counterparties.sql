SELECT name_key, count(*) AS line_estimate, sum(count(*)) OVER ()::BIGINT AS total_lines
FROM named_lines
WHERE name_key IS NOT NULL
GROUP BY name_key
QUALIFY line_estimate * 500 >= total_lines
