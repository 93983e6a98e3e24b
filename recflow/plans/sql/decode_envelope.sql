-- Messages as topic, value text and broker time.
-- A value that is not valid UTF-8 is read with each stray byte replaced by U+FFFD.
SELECT topic,
       CASE WHEN value IS NULL THEN NULL
            ELSE COALESCE(try(decode(value)),
                          regexp_replace(replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x5C', '\'),
                                         '\\x[0-9A-F][0-9A-F]', '�', 'g')) END AS value,
       "timestamp"
FROM messages
