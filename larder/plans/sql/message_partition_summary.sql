SELECT "topic", "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM order_messages GROUP BY ALL
