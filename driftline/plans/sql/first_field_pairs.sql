-- Each message as (text before the first comma, 1).
SELECT DISTINCT topic, slot, msg_offset, split_part(line, ',', 1) AS key, 1 AS one FROM sensor_lines
