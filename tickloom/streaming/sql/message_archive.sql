SELECT topic, partition_no, make_timestamp(sent_us)::DATE AS record_date, count(*) AS messages,
       sum(size)::BIGINT AS value_bytes,
       coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
       count(*) - count(msg_value) AS null_values,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM (SELECT DISTINCT * FROM {{sized_messages}})
GROUP BY topic, partition_no, record_date
