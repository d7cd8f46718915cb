-- One record per group of equal (key, value, timestamp): the copy with the smallest (partition, offset).
WITH g AS (
    SELECT key, value, timestamp, min({'p': partition, 'o': "offset", 't': topic}) AS first
    FROM sample_messages
    GROUP BY key, value, timestamp
)
SELECT key, value, first.t AS topic, first.p AS partition, first.o AS "offset", timestamp FROM g
