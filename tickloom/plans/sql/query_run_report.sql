SELECT DISTINCT run_id, query_no AS id, query_name AS name, repeat_no AS repeat,
       printf('%.6f', seconds) AS seconds,
       if(error IS NULL, result_rows::VARCHAR, 'ERROR: ' || left(error, 200)) AS result_rows
FROM query_runs
