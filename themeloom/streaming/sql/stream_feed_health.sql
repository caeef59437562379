-- uses: classified_responses
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, endpoint,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'auth_error') AS n_auth_error,
       count(*) FILTER (outcome = 'api_error') AS n_api_error,
       1 - n_ok / count(*) AS failure_share
FROM classified_responses
GROUP BY 1, 2
