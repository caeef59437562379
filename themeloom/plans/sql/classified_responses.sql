SELECT *,
       CASE WHEN http_status != 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (document ->> 'flag') IS NOT NULL
                 AND try_cast((document -> 'flag')::TEXT AS DOUBLE) IS DISTINCT FROM 0 THEN 'auth_error'
            WHEN try_cast((document -> 'status_code')::TEXT AS DOUBLE) IS DISTINCT FROM 0 THEN 'api_error'
            ELSE 'ok' END AS outcome
FROM (SELECT *, try_cast(body AS JSON) AS document FROM feed_responses)
