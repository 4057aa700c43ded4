SELECT *, if(json_valid(body), body, NULL)::JSON AS doc,
       coalesce(http_status = 200 AND 'Success' IN (doc ->> 'Status', doc ->> 'status'), false)
           AS ok,
       epoch_us(started_at) AS start_us,
       start_us + round(seconds * 1e6)::BIGINT AS end_us
FROM (SELECT DISTINCT * FROM load_log)
