-- Every array in the two series of every body, with its number of elements that are no number or null.
SELECT *, len(list_filter(items, lambda item: json_type(item) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'))) AS strays
FROM (
    SELECT response_id, fetched_at, series, member.key AS name, json_extract(member.value, '$[*]') AS items,
           try_cast(units AS MAP(VARCHAR, JSON))[member.key] AS unit
    FROM (
        SELECT response_id, fetched_at, unnest(['hourly', 'daily']) AS series,
               unnest(json_extract(content, ['$.hourly', '$.daily'])) AS members,
               unnest(json_extract(content, ['$.hourly_units', '$.daily_units'])) AS units
        FROM ({{parsed_responses}})
    ), json_each(members) AS member
    WHERE json_type(members) = 'OBJECT' AND member.type = 'ARRAY'
)
