SELECT series, name AS variable_name,
       CASE WHEN json_type(unit) = 'VARCHAR' THEN json_extract_string(unit, '$') ELSE '' END AS unit,
       count(*) AS responses, sum(len(items))::BIGINT AS elements,
       sum(len(list_filter(items, lambda item: coalesce(json_type(item), 'NULL') = 'NULL')))::BIGINT AS null_elements,
       sum(strays)::BIGINT AS other_elements, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({{body_arrays}})
GROUP BY 1, 2, 3
