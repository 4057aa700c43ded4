SELECT topic, partition_no, below + 1 AS first_offset, msg_offset - 1 AS last_offset,
       try(msg_offset - 1 - below) AS missing
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS below
      FROM deliveries)
WHERE msg_offset::HUGEINT - below > 1
