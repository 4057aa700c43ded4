WITH occurrences AS {{word_occurrences}}
SELECT * FROM {{spelling_groups}}
