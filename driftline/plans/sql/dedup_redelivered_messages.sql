-- Each message identity once; copies are exact.
SELECT DISTINCT topic, slot, msg_offset, arrived, msg_key, line FROM sensor_lines
