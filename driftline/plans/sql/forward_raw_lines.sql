-- The raw line of every distinct message.
SELECT line AS value FROM (SELECT DISTINCT topic, slot, msg_offset, line FROM sensor_lines)
