WITH valid AS (
    SELECT *, decode(msg_value, 'replace') AS text, if(json_valid(text), text, NULL)::JSON AS parsed
    FROM messages
)
SELECT * EXCLUDE (text, parsed),
       if(json_type(parsed) = 'OBJECT' AND list_unique(json_keys(parsed)) = len(json_keys(parsed)),
          parsed, NULL) AS doc
FROM valid
